"""Cleaning the raw export into typed ``matches`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchboard.functions.dates import parse_played_at
from matchboard.functions.numbers import integral
from matchboard.functions.text import strip
from matchboard.schema import LINEUP, MATCHES_SCHEMA
from matchboard.sources.match_log import RosterEntry, roster_entries


def _optional(raw: DataFrame, name: str) -> Column:
    """The column if the export has it, else a null text column."""
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def lineup_column(raw: DataFrame, roster: Sequence[RosterEntry]) -> Column:
    """One {player, role, hero} element per roster player in slot order, cells as typed."""
    elements = [
        F.struct(
            F.lit(e.player).alias("player"),
            _optional(raw, e.role_column).alias("role"),
            _optional(raw, e.hero_column).alias("hero"),
        )
        for e in roster
    ]
    return F.array(*elements).cast(LINEUP)


def normalize_log(
    raw: DataFrame,
    roster: DataFrame | Sequence[RosterEntry],
    keep: Sequence[str] = (),
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Typed matches from the raw export (after null spellings became null).

    Coerces id and year to whole numbers and the date to a zone-free timestamp,
    with bad values as null; strips the side; keeps season, month, map, mode and
    outcome as typed; folds the roster's column pairs into ``lineup``. Columns
    the export lacks read as null. One output row per input row. Columns named
    in ``keep`` are passed through after the matches columns. ``date_formats`` are
    date patterns to read besides the usual spellings, such as ``M/d/yyyy``.
    """
    entries = roster_entries(roster)
    # The stripped id, date and year cells are a projection of their own: each is
    # read several times by the parsing below, and Spark keeps a projection
    # separate rather than copy an expensive expression into several places, so
    # each cell is stripped once per row even when a filter on the parsed value
    # is pushed down.
    staged = raw.select(
        "*",
        strip(_optional(raw, "match_id")).alias("_id_text"),
        strip(_optional(raw, "date")).alias("_date_text"),
        strip(_optional(raw, "year")).alias("_year_text"),
    )
    typed = staged.select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"),
        integral("_id_text", "bigint", stripped=True).alias("match_id"),
        parse_played_at("_date_text", stripped=True, formats=date_formats).alias("played_at"),
        _optional(raw, "season").alias("season"),
        integral("_year_text", "int", stripped=True).alias("year"),
        _optional(raw, "month").alias("month"),
        _optional(raw, "map_name").alias("map_name"),
        _optional(raw, "gamemode").alias("gamemode"),
        strip(_optional(raw, "attack_def")).alias("side"),
        _optional(raw, "win_lose").alias("outcome"),
        lineup_column(raw, entries).alias("lineup"),
        *keep,
    )
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MATCHES_SCHEMA.fields], *keep)
