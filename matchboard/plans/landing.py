"""The dashboard's first view, read from the newest snapshot at start-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchboard.operators.games import player_games
from matchboard.operators.rates import winrate_by
from matchboard.sources.match_log import RosterEntry
from matchboard.sources.snapshot import read_snapshot


def landing_winrate(
    spark: SparkSession,
    snapshot_root: str,
    roster: Sequence[RosterEntry],
    min_games: int = 5,
) -> DataFrame:
    """The main (slot-1) player's win rate by map over the newest complete
    snapshot, all periods. No snapshot yet gives an empty result."""
    main = min(roster, key=lambda e: e.slot).player
    games = player_games(read_snapshot(spark, snapshot_root), players=[main])
    return winrate_by(games.where(F.col("player") == F.lit(main)), "map_name", min_games)
