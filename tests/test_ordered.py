"""Play-order statistics checked against plain Python over the same rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from compare import left_shuffle_files, shuffle_files
from matchboard.plans.ordered import discard, materialize


def made_up_games(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        player = rnd.choice(["Ana", "Ana", "Ana", "Ben", "Cy"])  # one player holds most rows
        day = rnd.randint(1, 20)
        mid = rnd.choice([None, rnd.randint(1, 50)])
        rows.append((i + 1, player, mid, f"2025-01-{day:02d} 00:00:00", rnd.choice(["Win", "Lose"])))
    df = spark.createDataFrame(rows, "sheet_row long, player string, match_id long, played_at string, outcome string")
    return df.withColumn("played_at", F.col("played_at").cast("timestamp_ntz")), rows


def python_order(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[3], r[2] is None, r[2] or 0, r[0])):
        by.setdefault(r[1], []).append(r)
    return by


def test_written_tables_leave_no_shuffles_and_can_be_discarded(spark):
    before = shuffle_files(spark)
    table = materialize(spark.range(1000).repartition(4, "id"), "numbers")
    assert not left_shuffle_files(spark, before)
    assert table.count() == 1000
    folder = os.path.dirname(table.inputFiles()[0]).removeprefix("file://")
    with pytest.raises(KeyError):  # only tables that were written here can be deleted
        discard(spark.read.parquet(folder))
    assert os.path.isdir(folder)
    discard(table)
    assert not os.path.exists(folder)
