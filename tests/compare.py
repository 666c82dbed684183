"""Order-insensitive comparison of a Spark result with rows from DuckDB, and a look at the shuffle files Spark holds."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter


def normalize(value, digits: int = 9):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())


def difference(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in Spark: {only_left}\nonly in DuckDB: {only_right}"


def shuffle_files(spark) -> set[str]:
    """The shuffle files that Spark holds on this machine."""
    folders = [d.getPath() for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def left_shuffle_files(spark, before: set[str]) -> set[str]:
    """Shuffle files besides those of ``before`` that are still there after some seconds; Spark deletes them in the background."""
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    return left
