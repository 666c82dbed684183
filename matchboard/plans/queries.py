"""Named jobs over a data folder holding ``match_log``, ``roster`` and ``asset_files``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame, applying the
dashboard's defaults: every roster player, no period filter, ``min_games = 5``,
the roster's slot-1 player as the main player. Jobs that publish tables write
them under the session's shared checkpoint folder (see ``session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from matchboard.operators import combinations, domains, form, profile, quality, rates
from matchboard.operators import games as games_ops
from matchboard.plans import  tables
from matchboard.plans.ordered import materialize
from matchboard.session import new_work_folder

MIN_GAMES = 5
# Period of the period filter's example run: March 2025 as typed, no season.
EXAMPLE_YEAR = 2025
EXAMPLE_MONTH = "March"
# Hero of the single-hero views' example runs.
EXAMPLE_HERO = "Brakka"
# History page defaults: the view starts at 10 rows; the paging example asks
# for 25 rows after the first 10; the end-to-end page shows 50.
RECENT_PAGE = 25
RECENT_OFFSET = 10
HISTORY_PAGE = 50


# Scans and cleaning


def read_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_log(spark, data_dir)


def normalize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.matches(spark, data_dir)


def decided_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_ops.decided(tables.matches(spark, data_dir))


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of March 2025 as typed (no season given)."""
    return games_ops.in_period(tables.matches(spark, data_dir), year=EXAMPLE_YEAR, month=EXAMPLE_MONTH)


def player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.games(spark, data_dir)


# Snapshots


# Win rates and counts


def winrate_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.winrate_by(tables.games(spark, data_dir), "map_name", MIN_GAMES)


def winrate_by_gamemode(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.winrate_by(tables.games(spark, data_dir), "gamemode", MIN_GAMES)


def winrate_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.winrate_by(tables.games(spark, data_dir), "side", MIN_GAMES)


def winrate_by_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.winrate_by(tables.games(spark, data_dir), "hero", MIN_GAMES)


def winrate_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.winrate_by(tables.games(spark, data_dir), "role", MIN_GAMES)


def plays_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.plays_by(tables.games(spark, data_dir), "map_name")


def plays_by_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.plays_by(tables.games(spark, data_dir), "hero")


def plays_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.plays_by(tables.games(spark, data_dir), "role")


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.summary(tables.games(spark, data_dir))


def compare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate by hero of the slot-1 player beside the slot-2 and slot-3 players."""
    entries = tables.roster(spark, data_dir)
    main = entries[0].player
    others = [e.player for e in entries[1:3]]
    return rates.compare(
        tables.games(spark, data_dir),
        main,
        others,
        lambda g: rates.winrate_by(g, "hero", MIN_GAMES),
    )


def gamemode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.share_by(tables.games(spark, data_dir), "gamemode")


def side_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.share_by(tables.games(spark, data_dir), "side", only=rates.KNOWN_SIDES)


def all_dimension_winrates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.all_dimension_winrates(tables.games(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.season_summary(tables.games(spark, data_dir))


def monthly_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.monthly_winrate(tables.games(spark, data_dir))


def activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.activity_by_month(tables.games(spark, data_dir))


def winrate_by_season_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.winrate_by_season_map(tables.games(spark, data_dir), MIN_GAMES)


def map_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.map_share_by_season(tables.games(spark, data_dir))


def hero_map_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.hero_map_winrate(tables.games(spark, data_dir), MIN_GAMES)


def map_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.map_rotation(tables.games(spark, data_dir))


def hero_pick_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.hero_pick_trend(tables.games(spark, data_dir))


# Map-by-side views and the heatmap


# Picks and the scorecard


# Line-ups


# Play-order statistics

TREND_COLUMNS = ["player", "game_num", "sheet_row", "match_id", "played_at", "wins", "winrate"]


# Match history


# Picker values


def period_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.period_values(tables.matches(spark, data_dir))


def player_hero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    player = tables.main_player(spark, data_dir)
    return domains.heroes_seen(tables.matches(spark, data_dir), player=player)


def period_hero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.heroes_played(tables.games(spark, data_dir))


def roster_hero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.heroes_seen(tables.matches(spark, data_dir))


# Images


# Data quality


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.log_validation(tables.raw_log(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean and the quarantined tables; returns the quarantined rows."""
    players = tables.roster(spark, data_dir)
    root = new_work_folder(spark, "quarantine")
    _, quarantined_path = quality.write_quarantine(tables.raw_log(spark, data_dir, players), players, root)
    return spark.read.parquet(quarantined_path).select(*quality.QUARANTINE_COLUMNS)


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_matches(tables.matches(spark, data_dir))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_entries(tables.matches(spark, data_dir))


def hero_role_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hero_role_consistency(tables.games(spark, data_dir))


# Profiles at scale


def approx_top_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_top_values(tables.raw_log(spark, data_dir), "map_name")


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_ids(tables.matches(spark, data_dir))


# Form


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.play_sessions(tables.games(spark, data_dir))


def form_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.form_stretches(tables.games(spark, data_dir))


def fair_hero_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.fair_hero_ranking(tables.games(spark, data_dir))


# Combinations


def hero_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return combinations.hero_combinations(tables.matches(spark, data_dir), MIN_GAMES)


# Models


# End-to-end views
