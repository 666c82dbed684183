"""Loading the three input tables of a data folder and the cleaned matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchboard.operators.clean import normalize_log
from matchboard.operators.games import player_games
from matchboard.sources.match_log import (
    RosterEntry,
    log_schema,
    read_asset_files,
    read_match_log,
    read_roster,
    roster_entries,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_log(spark: SparkSession, data_dir: str, players: Sequence[RosterEntry] = ()) -> DataFrame:
    """The export with its declared columns and all that ``players`` name."""
    return read_match_log(spark, table_path(data_dir, "match_log"), schema=log_schema(players))


def roster(spark: SparkSession, data_dir: str) -> list[RosterEntry]:
    return roster_entries(read_roster(spark, table_path(data_dir, "roster")))


def assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_asset_files(spark, table_path(data_dir, "asset_files"))


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """normalize_log over the folder's export and roster."""
    players = roster(spark, data_dir)
    return normalize_log(raw_log(spark, data_dir, players), players)


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_games over the folder's cleaned matches."""
    return player_games(matches(spark, data_dir))


def main_player(spark: SparkSession, data_dir: str) -> str:
    """The roster's slot-1 player, the dashboard's default selection."""
    entries = roster(spark, data_dir)
    if not entries:
        raise ValueError("the roster is empty")
    return entries[0].player
