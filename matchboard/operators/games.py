"""Decided matches, period filters and the per-player ``games`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchboard.functions.text import key, strip
from matchboard.schema import MATCH_SCALAR_COLUMNS

WIN = "Win"
LOSE = "Lose"
ABSENT = "not present"


def decided(matches: DataFrame) -> DataFrame:
    """Matches whose outcome is exactly 'Win' or 'Lose' (case-sensitive, unstripped)."""
    return matches.where(F.col("outcome").isin(WIN, LOSE))


def in_period(
    matches: DataFrame,
    season: str | None = None,
    year: int | None = None,
    month: str | None = None,
) -> DataFrame:
    """Restrict to a season if one is given (then year and month are ignored);
    otherwise to an optional year and an optional month, compared exactly."""
    if season is not None and season != "":
        return matches.where(F.col("season") == F.lit(season))
    if year is not None:
        matches = matches.where(F.col("year") == F.lit(int(year)))
    if month is not None:
        matches = matches.where(F.col("month") == F.lit(month))
    return matches


def player_games(matches: DataFrame, players: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per roster player per decided match that player played.

    A player counts when their role is present (not null, not exactly
    'not present', tested as typed) and their hero is non-blank after stripping.
    Role and hero come out stripped; everything else as in ``matches``. Columns
    named in ``keep`` are passed through at the end.
    """
    exploded = decided(matches).select(*MATCH_SCALAR_COLUMNS, *keep, F.inline("lineup"))
    kept = exploded.where(
        F.col("role").isNotNull() & (F.col("role") != ABSENT) & key("hero").isNotNull()
    )
    if players is not None:
        kept = kept.where(F.col("player").isin(*players))
    return kept.select(
        "sheet_row",
        "player",
        "match_id",
        "played_at",
        "season",
        "year",
        "month",
        "map_name",
        "gamemode",
        "side",
        "outcome",
        strip("role").alias("role"),
        strip("hero").alias("hero"),
        *keep,
    )
