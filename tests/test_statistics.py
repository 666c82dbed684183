"""Golden cases and properties of the win-rate, count and line-up statistics."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import ROSTER, export, game
from matchboard.operators import  rates
from matchboard.operators.clean import normalize_log
from matchboard.operators.games import player_games
from matchboard.plans import queries


def games_of(spark, rows):
    return player_games(normalize_log(export(spark, rows), ROSTER))


def test_threshold_is_inclusive_and_ties_go_to_smaller_key(spark):
    rows = [game(map_name="Beta", p1=("Striker", "Vex")) for _ in range(5)]
    rows += [game(map_name="Alpha ", p1=("Striker", "Vex")) for _ in range(5)]
    rows += [game(map_name="Gamma", outcome="Lose", p1=("Striker", "Vex")) for _ in range(4)]
    got = rates.winrate_by(games_of(spark, rows), "map_name", 5).orderBy("position").collect()
    assert [(r.map_name, r.games, r.position) for r in got] == [("Alpha", 5, 1), ("Beta", 5, 2)]


def test_case_and_unicode_form_stay_distinct(spark):
    rows = [game(map_name=m, p1=("Striker", "Vex")) for m in ["Café", "Café", "café", "Café"]]
    got = {r.map_name: r.games for r in rates.plays_by(games_of(spark, rows), "map_name").collect()}
    assert got == {"Café": 2, "Café": 1, "café": 1}


def test_only_wins_or_only_losses(spark):
    rows = [game(p1=("Striker", "Vex")) for _ in range(3)] + [game(outcome="Lose", p2=("Tank", "Orm")) for _ in range(2)]
    got = {r.player: (r.wins, r.losses, r.games, r.winrate) for r in rates.summary(games_of(spark, rows)).collect()}
    assert got == {"Ana": (3, 0, 3, 1.0), "Ben": (0, 2, 2, 0.0)}


def test_shares_sum_to_one(spark, small_dir):
    for df in (queries.gamemode_share(spark, small_dir), queries.side_share(spark, small_dir)):
        sums = df.groupBy("player").agg(F.sum("share").alias("s")).collect()
        assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_all_dimensions_filtered_equal_single_dimension_jobs(spark, small_dir):
    wide = queries.all_dimension_winrates(spark, small_dir).where("games >= 5")
    for dim in rates.DIMENSIONS:
        single = getattr(queries, f"winrate_by_{'map' if dim == 'map_name' else dim}")(spark, small_dir)
        left = {(r.player, r.value, r.wins, r.losses) for r in wide.where(F.col("dimension") == dim).collect()}
        right = {(r.player, r[dim], r.wins, r.losses) for r in single.collect()}
        assert left == right


def test_comparison_equals_union_of_single_player_runs(spark, small_dir):
    both = queries.compare_players(spark, small_dir)
    players = [r.player for r in both.select("player").distinct().collect()]
    games = queries.player_games(spark, small_dir)
    for p in players:
        alone = rates.winrate_by(games.where(F.col("player") == p), "hero", 5)
        assert {tuple(r) for r in alone.collect()} == {
            tuple(r)[:-1] for r in both.where(F.col("player") == p).collect()
        }


def test_season_totals_add_up_to_summary(spark, small_dir):
    games = queries.player_games(spark, small_dir)
    seasons = rates.season_summary(games).groupBy("player").agg(F.sum("games").alias("g"))
    undated = games.where(F.col("season").isNull()).groupBy("player").count()
    total = {r.player: r.games for r in rates.summary(games).collect()}
    per = {r.player: r.g for r in seasons.collect()}
    for r in undated.collect():
        per[r.player] = per.get(r.player, 0) + r["count"]
    assert per == total


def test_padded_names_of_a_hero_and_a_map_count_together(spark):
    rows = [game(map_name=m, outcome=o, p1=("Striker", "Vex ")) for m, o in [("Dock", "Win"), (" Dock", "Lose"), ("Dock ", "Win"), (" ", "Win"), (None, "Win")]]
    rows += [game(map_name="Dock", p1=("Striker", " "))]
    got = rates.hero_map_winrate(games_of(spark, rows), 3).collect()
    assert [tuple(r) for r in got] == [("Ana", "Vex", "Dock", 2, 1, 3, 2 / 3)]
