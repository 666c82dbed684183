"""Data-quality reports on the raw export and the cleaned snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchboard.functions.dates import parse_played_at
from matchboard.functions.numbers import integral
from matchboard.functions.text import content_digest, key, strip
from matchboard.operators.games import LOSE, WIN
from matchboard.operators.rates import KNOWN_SIDES
from matchboard.operators.clean import normalize_log
from matchboard.plans.ordered import previous_max, running
from matchboard.schema import MATCH_COLUMNS
from matchboard.sources.snapshot import gathered_by_season
from matchboard.sources.versions import new_version

# Validation checks in report order.
CHECKS = (
    "id_missing",
    "id_invalid",
    "date_missing",
    "date_invalid",
    "year_invalid",
    "outcome_undecided",
    "side_unknown",
    "map_missing",
    "id_repeated",
)
# Problems that set a row aside, in the order they are listed.
QUARANTINE_REASONS = ("id_invalid", "date_invalid", "year_invalid")


def _problems(raw: DataFrame) -> dict[str, F.Column]:
    """Per-row failure flags of the cleaning rules, from raw (null-spelling-free) cells."""
    mid = F.col("match_id")
    date = F.col("date")
    year = F.col("year")
    return {
        "id_missing": mid.isNull(),
        "id_invalid": mid.isNotNull() & integral(mid).isNull(),
        "date_missing": date.isNull(),
        "date_invalid": date.isNotNull() & parse_played_at(date).isNull(),
        "year_invalid": year.isNotNull() & integral(year, "int").isNull(),
        "outcome_undecided": ~F.coalesce(F.col("win_lose").isin(WIN, LOSE), F.lit(False)),
        "side_unknown": ~F.coalesce(strip("attack_def").isin(*KNOWN_SIDES), F.lit(False)),
        "map_missing": key("map_name").isNull(),
    }


def log_validation(raw: DataFrame) -> DataFrame:
    """Rows failing each cleaning rule, the row total and the failing share.

    The row-level checks are one global aggregate; ``id_repeated`` (rows whose
    valid id occurs more than once) aggregates per id first, pre-aggregated
    before its shuffle.
    """
    flags = _problems(raw)
    counts = raw.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(flag).alias(name) for name, flag in flags.items()]
    )
    row_checks = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check"), F.col(name).alias("failed"), F.col("total").alias("total"))
                    for name in flags
                ]
            )
        )
    )
    per_id = raw.groupBy(integral("match_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_id.agg(
        F.lit("id_repeated").alias("check"),
        F.coalesce(F.sum(F.when(F.col("_id").isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("failed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total"),
    )
    both = row_checks.unionByName(repeated)
    return both.select(
        "check",
        F.col("failed").cast("bigint"),
        F.col("total").cast("bigint"),
        F.try_divide(F.col("failed").cast("double"), F.col("total")).alias("share"),
    )


def flag_rows(raw: DataFrame, roster) -> DataFrame:
    """Cleaned rows (as ``normalize_log``) with ``reasons`` (problems in report
    order; empty when fit) and the raw id, date and year cells they came from,
    in one pass over the export."""
    flags = _problems(raw)
    reasons = F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in QUARANTINE_REASONS]), lambda r: r.isNotNull()
    )
    flagged_raw = raw.select(
        "*",
        reasons.alias("reasons"),
        F.col("match_id").alias("raw_match_id"),
        F.col("date").alias("raw_date"),
        F.col("year").alias("raw_year"),
    )
    return normalize_log(flagged_raw, roster, keep=QUARANTINE_COLUMNS[1:])


QUARANTINE_COLUMNS = ["sheet_row", "reasons", "raw_match_id", "raw_date", "raw_year"]


def write_quarantine(raw: DataFrame, roster, root: str) -> tuple[str, str]:
    """Write the clean rows to ``root/clean`` and the quarantined rows to
    ``root/quarantined``, each as a new complete version; returns both folders.

    The flags are computed once and frozen with the clean table, so the two
    tables always split the same rows even if the export changes meanwhile.
    Clean rows are gathered by season, in parts of Spark's advisory size, so no task
    sorts a whole large file by season.
    """
    flagged_path = new_version(f"{root.rstrip('/')}/flagged")
    flag_rows(raw, roster).write.mode("errorifexists").parquet(flagged_path)
    spark = raw.sparkSession
    flagged = spark.read.parquet(flagged_path)
    fit = F.size("reasons") == 0
    clean_path = new_version(f"{root.rstrip('/')}/clean")
    gathered_by_season(flagged.where(fit)).write.mode("errorifexists").partitionBy("season").parquet(clean_path)
    quarantined_path = new_version(f"{root.rstrip('/')}/quarantined")
    flagged.where(~fit).select(*QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(quarantined_path)
    return clean_path, quarantined_path


def duplicate_matches(matches: DataFrame) -> DataFrame:
    """Valid match ids on two or more rows, their row span and whether all their
    cleaned cells (except the sheet row) agree. Repeated ids are found first, from that
    column alone, and only their rows are compared. Agreement is min == max of the
    row as a struct, a partial aggregate that needs no distinct."""
    rest = F.struct(*[c for c in MATCH_COLUMNS if c != "sheet_row"])
    repeated = matches.where("match_id is not null").groupBy("match_id").agg(F.count("*").alias("_n")).where("_n > 1").select("match_id")
    per_id = (
        matches.join(repeated, "match_id", "left_semi")
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("sheet_row").alias("first_row"),
            F.max("sheet_row").alias("last_row"),
            F.min(rest).alias("_lo"),
            F.max(rest).alias("_hi"),
        )
    )
    return per_id.select(
        "match_id", "rows", "first_row", "last_row", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def hero_role_consistency(games: DataFrame) -> DataFrame:
    """Each hero's usual role (most typed with it, ties to the smallest role) and
    how many of its rows carry another role."""
    pairs = games.groupBy("hero", "role").agg(F.count(F.lit(1)).alias("_n"))
    per_hero = pairs.groupBy("hero").agg(
        F.min_by(F.struct("role", "_n"), F.struct((-F.col("_n")).alias("n"), F.col("role"))).alias("_usual"),
        F.sum("_n").alias("games"),
    )
    return per_hero.select(
        "hero",
        F.col("_usual.role").alias("usual_role"),
        F.col("games").cast("bigint"),
        (F.col("games") - F.col("_usual._n")).cast("bigint").alias("other"),
        ((F.col("games") - F.col("_usual._n")) / F.col("games")).alias("other_share"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, columns: Sequence[str] = MATCH_COLUMNS) -> DataFrame:
    """Sheet rows added, removed or changed between two cleaned snapshots, with the
    changed column names in schema order. One full outer join on the sheet row. Lineups, the
    widest cells, are compared by digest."""
    compared = [c for c in columns if c != "sheet_row"]
    cell = lambda c: content_digest(c) if c == "lineup" else F.col(c)
    o = old.select("sheet_row", *[cell(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_in_old"))
    n = new.select("sheet_row", *[cell(c).alias(f"n_{c}") for c in compared], F.lit(True).alias("_in_new"))
    joined = o.join(n, ["sheet_row"], "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    out = joined.select(
        "sheet_row",
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(empty).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


LATE_DAYS = 3


def late_entries(matches: DataFrame, min_days: int = LATE_DAYS) -> DataFrame:
    """Rows typed into the sheet well after they were played: in entry order
    (match id, then sheet row), a row is late when at least two earlier-entered
    rows were played ``min_days`` days or more after it. ``latest_before`` is the
    second latest of their dates, so one mistyped date marks no row. Rows without a valid id or
    date are left out. Back-filled rows change earlier seasons' statistics,
    so they are worth a look before a refresh."""
    rows = matches.where(F.col("match_id").isNotNull() & F.col("played_at").isNotNull()).select(
        "sheet_row", "match_id", "played_at"
    )
    numbered = running(
        rows,
        by=[],
        order=[F.col("match_id").asc(), F.col("sheet_row").asc()],
        counter="entry_position",
        keep_block=True,
    )
    # A row raises the second latest date to the smaller of its own date and the latest before it.
    with_first = previous_max(numbered, "played_at", "entry_position", "_latest")
    reached = with_first.withColumn("_reached", F.when(F.col("_latest").isNotNull(), F.least("played_at", "_latest")))
    with_latest = previous_max(reached, "_reached", "entry_position", "latest_before")
    days = F.datediff(F.to_date("latest_before"), F.to_date("played_at"))
    return with_latest.where(days >= min_days).select(
        "sheet_row", "match_id", "played_at", "latest_before", days.cast("int").alias("days_late")
    )
