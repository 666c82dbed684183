"""Scans of the raw match-log export and of its two small configuration tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchboard.functions.text import null_spelling_to_null
from matchboard.schema import ASSET_FILES_SCHEMA, MATCH_LOG_SCHEMA, ROSTER_SCHEMA, SHEET_HEADERS


@dataclass(frozen=True)
class RosterEntry:
    """One configured player and the export columns holding their role and hero."""

    player: str
    slot: int
    role_column: str
    hero_column: str


def sheet_roster(players: Sequence[str]) -> list[RosterEntry]:
    """The players, in slot order, with the columns that a headed sheet has for them."""
    return [RosterEntry(name, slot, f"{name} Role", f"{name} Hero") for slot, name in enumerate(players, start=1)]


def log_schema(roster: Sequence[RosterEntry]) -> T.StructType:
    """The declared columns of the export and every other column that the roster names."""
    named = [c for e in roster for c in (e.role_column, e.hero_column)]
    known = set(MATCH_LOG_SCHEMA.fieldNames())
    return T.StructType([*MATCH_LOG_SCHEMA, *[T.StructField(c, T.StringType()) for c in dict.fromkeys(named) if c not in known]])


def read_match_log(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = MATCH_LOG_SCHEMA,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan the export with its declared all-text schema and turn null spellings
    into nulls. Nothing else changes: no stripping, case folding or normalizing.

    ``fmt`` is ``parquet`` for a table export or ``csv`` for a headed sheet export. CSV columns
    are found by their stripped header, in any order; ``headers`` maps a sheet's own headers
    to column names (``SHEET_HEADERS`` if not given). A column that the sheet lacks is null, but
    its rows are numbered if it doesn't number them; a sheet without any known column is an error.
    """
    if fmt == "csv":
        sheet = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        names = [(SHEET_HEADERS if headers is None else headers).get(c.strip(), c.strip()) for c in sheet.columns]
        if not set(names) & set(schema.fieldNames()):
            raise ValueError(f"no column of the match log in {path}, only {[c.strip() for c in sheet.columns]}")
        sheet = sheet.toDF(*[f"_{i}" for i in range(len(names))])
        held = {name: F.col(f"_{i}") for i, name in reversed(list(enumerate(names)))}
        held.setdefault("sheet_row", F.monotonically_increasing_id() + 1)
        raw = sheet.select(*[held.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    else:
        raw = spark.read.schema(schema).format(fmt).load(path)
    return clean_null_spellings(raw)


def clean_null_spellings(raw: DataFrame) -> DataFrame:
    """Null every string cell that is exactly a null spelling; other columns unchanged."""
    return raw.select(
        *[
            null_spelling_to_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in raw.schema.fields
        ]
    )


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The configured players with their slot and export column names."""
    return spark.read.schema(ROSTER_SCHEMA).parquet(path)


def read_asset_files(spark: SparkSession, path: str) -> DataFrame:
    """The listing of image files: ``kind/filename`` paths with sizes."""
    return spark.read.schema(ASSET_FILES_SCHEMA).parquet(path)


def roster_entries(roster: DataFrame | Sequence[RosterEntry]) -> list[RosterEntry]:
    """The roster in slot order, as plain values for building column expressions.

    The roster decides which export columns a plan reads, so it must be known
    when the plan is built. It can only name columns that one sheet has.
    """
    if not isinstance(roster, DataFrame):
        return sorted(roster, key=lambda e: e.slot)
    rows = roster.select("player", "slot", "role_column", "hero_column").orderBy("slot").collect()
    return [RosterEntry(r.player, int(r.slot), r.role_column, r.hero_column) for r in rows]
