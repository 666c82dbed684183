"""Importing the sheet that a team keeps by hand, by its column headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchboard.operators.clean import normalize_log
from matchboard.sources.match_log import log_schema, read_match_log, sheet_roster


def import_sheet(
    spark: SparkSession,
    path: str,
    players: Sequence[str],
    headers: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Typed matches from a headed CSV sheet, whatever the order of its columns.

    ``players`` are the roster in slot order; their cells are under ``<player> Role`` and
    ``<player> Hero``. ``headers`` maps the other headers to column names (``SHEET_HEADERS`` if not
    given) and ``date_formats`` are date patterns to read besides the usual spellings, such as
    ``M/d/yyyy``. Headers may be padded. Columns that the sheet lacks are null, unknown ones are
    ignored, and a sheet without any known column is an error.
    """
    roster = sheet_roster(players)
    return normalize_log(read_match_log(spark, path, "csv", log_schema(roster), headers), roster, date_formats=date_formats)
