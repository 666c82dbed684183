"""The sheets of many teams, each with its own roster, loaded in one scan.

The sheets lie in folders ``team=<number>``. Only their header lines are read one by one. Each
row then finds its cells through its team's header, so that one plan serves any number of teams.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchboard.functions.text import null_spelling_to_null
from matchboard.operators.clean import normalize_log
from matchboard.schema import LINEUP, MATCH_COLUMNS, SHEET_HEADERS

CSV = {"header": True, "escape": '"', "multiLine": True}


def sheet_columns(spark: SparkSession, path: str, headers: Mapping[str, str] = SHEET_HEADERS) -> list[str]:
    """The columns of a headed CSV sheet by stripped header, known ones under their column name."""
    names = [c.strip() for c in spark.read.options(**CSV).csv(path).columns]
    return [headers.get(name, name) for name in names]


def load_team_sheets(
    spark: SparkSession,
    root: str,
    rosters: Mapping[int, Sequence[str]],
    required: Sequence[str] = ("win_lose",),
    headers: Mapping[str, str] = SHEET_HEADERS,
    date_formats: Sequence[str] = (),
) -> tuple[DataFrame, dict[int, str]]:
    """Typed matches of all teams with their ``team``, and why the sheets left out can't be used.

    ``rosters`` has each team's players in slot order; their cells are under ``<player> Role`` and
    ``<player> Hero``. A sheet that can't be read or lacks a ``required`` column is left out. Other
    missing columns are null, and the order of the columns doesn't matter. The headers go to every
    task, so rows aren't gathered by team.
    """
    usable, problems = [], {}
    for team, players in rosters.items():
        try:
            columns = sheet_columns(spark, f"{root}/team={team}", headers)
        except AnalysisException as error:
            problems[team] = f"can't be read: {error.getCondition()}"
            continue
        missing = [c for c in required if c not in columns]
        if missing:
            problems[team] = f"lacks {', '.join(missing)}"
        else:
            usable.append((team, columns, list(players)))
    teams = spark.createDataFrame(usable, "team int, columns array<string>, players array<string>")

    texts = [f"_{i}" for i in range(max((len(columns) for _, columns, _ in usable), default=1))]
    schema = ", ".join(f"{c} string" for c in texts) + ", team int"
    if usable:
        sheets = spark.read.schema(schema).options(basePath=root, **CSV).csv([f"{root}/team={team}" for team, _, _ in usable])
    else:
        sheets = spark.createDataFrame([], schema)
    rows = sheets.select("team", F.array(*[null_spelling_to_null(F.col(c)) for c in texts]).alias("cells")).join(F.broadcast(teams), "team")

    def cell(name: Column) -> Column:
        return F.get("cells", (F.array_position("columns", name) - 1).cast("int"))

    def lineup(player: Column) -> Column:
        parts = [cell(F.concat(player, F.lit(f" {part}"))).alias(part.lower()) for part in ("Role", "Hero")]
        return F.struct(player.alias("player"), *parts)

    named = [cell(F.lit(c)).alias(c) for c in dict.fromkeys(headers.values())]
    raw = rows.select("team", F.transform("players", lineup).cast(LINEUP).alias("team_lineup"), *named)
    typed = normalize_log(raw, [], keep=["team", "team_lineup"], date_formats=date_formats)
    return typed.withColumn("lineup", F.col("team_lineup")).select("team", *MATCH_COLUMNS), problems
