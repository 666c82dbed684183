"""Fill-in-the-middle texts against plain string slices, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from matchboard.llm.fill_in_middle import CodePoints, fill_in_middle, restored_text


def plain_version(doc_id, text, seed=1, fim=90, spm=20):
    text = text or ""
    draws = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or c % 100 >= fim or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(text), "plain", None, None, text
    if d % 100 < spm:
        return len(text), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_positions_of_every_character():
    text = "aé漢🙂b\n🙂🙂é" * 3
    starts = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    index = CodePoints(np.frombuffer(text.encode(), np.uint8))
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == starts.tolist()
    assert index.to_points(starts).tolist() == list(range(len(text) + 1))
    assert len(CodePoints(np.frombuffer(b"plain", np.uint8)).points) == 0


def test_equals_string_slices(spark):
    # Made-up rows: null, empty and very long texts, marks and parts of marks, repeated rows and a null id.
    pick = random.Random(3)
    rows = [(i, "".join(pick.choices("ab é漢🙂\n<PSM>", k=pick.randint(0, 40)))) for i in range(600)]
    rows += [(601, None), (602, ""), (603, "x<S>y"), (604, "<" * 9), (605, "é🙂a" * 900_000), (3, rows[3][1]), (None, "no id"), (-7, "<P")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit(0).alias("n"), F.lit("").alias("output"))
    got = fill_in_middle(docs.repartition(2))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    key = lambda row: (row[0] or 0, row[1])
    assert sorted([tuple(r) for r in got.collect()], key=key) == sorted([(i, *plain_version(i, text)) for i, text in rows], key=key)
    restored = sorted([tuple(r) for r in got.select("doc_id", restored_text()).collect()], key=lambda r: (r[0] or 0, r[1]))
    assert restored == sorted([(i, text or "") for i, text in rows], key=lambda r: (r[0] or 0, r[1]))
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_shares_and_seed(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some text to cut").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(docs, fim=50, spm=100).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "spm"} and abs(forms["plain"] - 1500) < 150
    assert fill_in_middle(docs, seed=2).exceptAll(fill_in_middle(docs, seed=1)).count() > 1500
