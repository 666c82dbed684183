"""Approximate profiles of the raw log that stay cheap at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_MAPS = 10
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_top_values(raw: DataFrame, column: str, k: int = TOP_MAPS) -> DataFrame:
    """The ``k`` most frequent non-null values of a raw column with their row counts.

    Counting is a partial aggregate: each task sends one count per value it saw,
    so a value holding a third of the rows costs no more than a rare one, and
    only the top ``k`` rows are kept by a bounded top-k sort. The counts are
    exact, which meets any error bound an estimate would have.
    """
    counts = raw.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.orderBy(F.col("rows_est").desc(), F.col(column).asc()).limit(k)


def approx_distinct_ids(matches: DataFrame) -> DataFrame:
    """Estimated distinct valid match ids and distinct typed hero spellings, from
    HyperLogLog++ sketches merged across tasks in one pass."""
    heroes = matches.select("match_id", F.explode_outer("lineup.hero").alias("hero"))
    est = heroes.agg(
        F.approx_count_distinct("match_id", DISTINCT_RSD).alias("match_id"),
        F.approx_count_distinct("hero", DISTINCT_RSD).alias("hero"),
    )
    return est.select(
        F.inline(
            F.array(
                F.struct(F.lit("match_id").alias("measure"), F.col("match_id").cast("bigint").alias("estimate")),
                F.struct(F.lit("hero").alias("measure"), F.col("hero").cast("bigint").alias("estimate")),
            )
        )
    )
