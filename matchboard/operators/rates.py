"""Win rates, play counts, shares and summaries per player and dimension.

All of these are partial + final aggregates: each task pre-aggregates its rows
before the shuffle, so a key holding a large share of the rows (one map, one
player) never sends its rows to a single task. Rankings (``position``) are
windows over the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchboard.functions.text import key
from matchboard.operators.games import LOSE, WIN

DIMENSIONS = ("map_name", "gamemode", "side", "hero", "role")
KNOWN_SIDES = ("Attack", "Defense", "Attack Attack")


def wins_expr() -> Column:
    return F.count_if(F.col("outcome") == WIN).alias("wins")


def losses_expr() -> Column:
    return F.count_if(F.col("outcome") == LOSE).alias("losses")


def with_rate(df: DataFrame) -> DataFrame:
    """Adds ``games = wins + losses`` and ``winrate = wins / games``."""
    games = F.col("wins") + F.col("losses")
    return df.withColumn("games", games).withColumn(
        "winrate", F.try_divide(F.col("wins").cast("double"), F.col("games"))
    )


def rank_within(df: DataFrame, by: Sequence[str], *order: Column, name: str = "position") -> DataFrame:
    """1-based ``row_number`` within ``by`` in the given order, as bigint."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def keyed(games: DataFrame, dim: str) -> DataFrame:
    """Rows with ``dim`` replaced by its stripped key; null or blank keys dropped."""
    return games.withColumn(dim, key(dim)).where(F.col(dim).isNotNull())


def rate_table(games: DataFrame, by: Sequence[str]) -> DataFrame:
    """wins, losses, games and winrate per ``by`` group."""
    return with_rate(games.groupBy(*by).agg(wins_expr(), losses_expr()))


def winrate_by(
    games: DataFrame,
    dim: str,
    min_games: int = 5,
    by: Sequence[str] = ("player",),
) -> DataFrame:
    """Win rate per ``by`` and stripped ``dim`` key, keeping groups with at least
    ``min_games`` decided games; ranked by win rate, ties by key (code points)."""
    rates = rate_table(keyed(games, dim), [*by, dim]).where(F.col("games") >= min_games)
    ranked = rank_within(rates, by, F.col("winrate").desc(), F.col(dim).asc())
    return ranked.select(*by, dim, "wins", "losses", "games", "winrate", "position")


def plays_by(games: DataFrame, dim: str, by: Sequence[str] = ("player",)) -> DataFrame:
    """Games per ``by`` and stripped ``dim`` key, most played first, no threshold."""
    counts = keyed(games, dim).groupBy(*by, dim).agg(F.count(F.lit(1)).alias("games"))
    ranked = rank_within(counts, by, F.col("games").desc(), F.col(dim).asc())
    return ranked.select(*by, dim, "games", "position")


def summary(games: DataFrame) -> DataFrame:
    """Each player's decided games, wins, losses and win rate; no key cleaning."""
    return rate_table(games, ["player"]).select("player", "wins", "losses", "games", "winrate")


def share_by(games: DataFrame, dim: str, only: Sequence[str] | None = None) -> DataFrame:
    """Games per player and ``dim`` value and the share of the player's total.

    Without ``only`` the key is stripped and blank keys dropped; with ``only``
    just those exact values are kept, in numerator and denominator alike.
    """
    if only is None:
        rows = keyed(games, dim)
    else:
        rows = games.where(F.col(dim).isin(*only))
    counts = rows.groupBy("player", dim).agg(F.count(F.lit(1)).alias("games"))
    total = F.sum("games").over(Window.partitionBy("player"))
    return counts.withColumn("share", F.col("games") / total).select("player", dim, "games", "share")


def compare(
    games: DataFrame,
    main: str,
    others: Sequence[str],
    stat,
) -> DataFrame:
    """One statistic for a main player beside the same statistic for others.

    ``stat`` maps a games table to a per-player result; one scan serves every
    player and each player's rows are computed over that player's own games.
    """
    chosen = games.where(F.col("player").isin(main, *others))
    return stat(chosen).withColumn("is_primary", F.col("player") == F.lit(main))


def all_dimension_winrates(games: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Win rates of every player on every value of every dimension, in one pass.

    Each game row is expanded to one (dimension, value) row per dimension and a
    single aggregation counts them all, so the log is scanned once.
    """
    stacked = games.select(
        "player",
        "outcome",
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), key(d).alias("value")) for d in dims])
        ),
    ).where(F.col("value").isNotNull())
    rates = rate_table(stacked, ["player", "dimension", "value"])
    return rates.select("player", "dimension", "value", "wins", "losses", "games", "winrate")


def season_summary(games: DataFrame) -> DataFrame:
    """Games, wins, losses and win rate per player and season as typed."""
    rates = rate_table(games.where(F.col("season").isNotNull()), ["player", "season"])
    return rates.select("player", "season", "wins", "losses", "games", "winrate")


def monthly_winrate(games: DataFrame) -> DataFrame:
    """Win rate per player and typed (year, month) pair; no threshold."""
    rows = games.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    rates = rate_table(rows, ["player", "year", "month"])
    return rates.select("player", "year", "month", "wins", "losses", "games", "winrate")


def activity_by_month(games: DataFrame) -> DataFrame:
    """Decided games and wins per player per calendar month of the play date."""
    rows = games.where(F.col("played_at").isNotNull()).withColumn(
        "month_start", F.trunc(F.to_date("played_at"), "month")
    )
    counts = rows.groupBy("player", "month_start").agg(
        F.count(F.lit(1)).alias("games"), wins_expr()
    )
    return counts.withColumn("winrate", F.col("wins") / F.col("games")).select(
        "player", "month_start", "games", "wins", "winrate"
    )


def winrate_by_season_map(games: DataFrame, min_games: int = 5) -> DataFrame:
    """winrate_by map for every season at once (season as typed, nulls dropped)."""
    rows = games.where(F.col("season").isNotNull())
    return winrate_by(rows, "map_name", min_games, by=("player", "season"))


def map_share_by_season(games: DataFrame) -> DataFrame:
    """Each player's games per map within each season, as shares of that season."""
    rows = keyed(games.where(F.col("season").isNotNull()), "map_name")
    counts = rows.groupBy("player", "season", "map_name").agg(F.count(F.lit(1)).alias("games"))
    total = F.sum("games").over(Window.partitionBy("player", "season"))
    return counts.withColumn("share", F.col("games") / total).select(
        "player", "season", "map_name", "games", "share"
    )


def hero_map_winrate(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Win rate per player, hero and stripped map with at least ``min_games``.

    Games are counted by the names as typed, so only the few different names are stripped."""
    by = ["player", "hero", "map_name"]
    typed = games.groupBy(*by).agg(wins_expr(), losses_expr())
    counts = keyed(keyed(typed, "hero"), "map_name").groupBy(*by).agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    rates = with_rate(counts)
    return rates.where(F.col("games") >= min_games).select(
        "player", "hero", "map_name", "wins", "losses", "games", "winrate"
    )


def map_rotation(games: DataFrame) -> DataFrame:
    """Per player and season (as typed, nulls dropped): how many distinct stripped
    maps were played, the most played one (ties to the smallest name) and its
    share of the season's games with a map, to see rotation between seasons.

    Counting goes (player, season, map) first, so no exact distinct count over
    raw rows is needed and a hot map costs one row per task in the shuffle.
    """
    per_map = (
        keyed(games.where(F.col("season").isNotNull()), "map_name")
        .groupBy("player", "season", "map_name")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    per_season = per_map.groupBy("player", "season").agg(
        F.count(F.lit(1)).alias("maps"),
        F.sum("games").alias("games"),
        F.min_by(F.struct("map_name", "games"), F.struct((-F.col("games")).alias("g"), F.col("map_name"))).alias("_top"),
    )
    return per_season.select(
        "player",
        "season",
        F.col("maps").cast("bigint"),
        F.col("games").cast("bigint"),
        F.col("_top.map_name").alias("top_map"),
        (F.col("_top.games") / F.col("games")).alias("top_share"),
    )


def hero_pick_trend(games: DataFrame) -> DataFrame:
    """Each hero's picks per calendar month of the play date over all players,
    and its share of that month's picks, to follow which heroes are in favour."""
    rows = games.where(F.col("played_at").isNotNull()).withColumn(
        "month_start", F.trunc(F.to_date("played_at"), "month")
    )
    picks = rows.groupBy("month_start", "hero").agg(F.count(F.lit(1)).alias("picks"))
    total = F.sum("picks").over(Window.partitionBy("month_start"))
    return picks.select("month_start", "hero", "picks", (F.col("picks") / total).alias("share"))
