"""Exact deduplication with Spark expressions: a 128-bit content hash, then the bytes.

Texts are equal when they are identical without the ASCII white space
``[\\x20\\x09-\\x0D]``. Only hashes are grouped. The bytes of texts whose hash repeats are then
compared inside their group, by their smallest and largest value; a group that holds
different texts is split by text. The texts are joined with the repeated hashes by a sorted
merge at every size, as these hashes grow with the corpus. The few hashes that hold more than a
thousandth of all texts are dealt to many tasks, each of which finds its own smallest and
largest text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchboard.plans.ordered import materialize

# A hash is frequent above this share of all texts, so fewer than 1 / FREQUENT are; each is dealt to PARTS tasks.
FREQUENT = 0.001
PARTS = 64


def without_space(text: Column) -> Column:
    for code in (0x20, *range(0x09, 0x0E)):
        text = F.replace(text, F.lit(chr(code)), F.lit(""))
    return text


def _choose(rows: DataFrame, key: str) -> DataFrame:
    """One result row for each of ``rows``; rows with the same ``key`` are equal texts."""
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = rows.groupBy(key).agg(F.min(order).alias("best"), F.count("*").alias("group_size")).where("group_size > 1")
    best = groups.select(key, "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    grouped = F.col("group_size").isNotNull()
    return rows.join(materialize(best, "groups"), key, "left").select(
        "doc_id",
        F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(grouped, F.col("row") == F.col("keep_row")).otherwise(True).alias("kept"),
        "text_sha256",
        "chars",
    )


def _different_texts(texts: DataFrame, repeated: DataFrame, rows: int) -> DataFrame:
    """The hashes of ``repeated`` that different texts share."""
    frequent = repeated.where(F.col("count") > FREQUENT * rows).select("hash", F.lit(PARTS).alias("parts"))
    known = F.coalesce("parts", F.lit(1))
    dealt = texts.join(F.broadcast(frequent), "hash", "left").withColumn("part", F.pmod(F.xxhash64("doc_id", "chars"), known).cast("int"))
    wanted = repeated.join(F.broadcast(frequent), "hash", "left").select("hash", F.explode(F.sequence(F.lit(0), known - 1)).alias("part"))
    extremes = lambda smallest, largest: (F.min(smallest).alias("a"), F.max(largest).alias("b"))
    parts = dealt.join(wanted.hint("merge"), ["hash", "part"], "left_semi").groupBy("hash", "part").agg(*extremes("bare", "bare"))
    return parts.groupBy("hash").agg(*extremes("a", "b")).where("a <> b").select("hash")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Which row of each group of equal texts stays: the longest original text, then the smallest doc_id.

    ``docs`` has doc_id and text; other columns are ignored and null counts as empty. There
    is one row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 (of the
    text without white space) and chars (code points of the original). Exactly one row of a
    group is kept, also among repeated rows; a null doc_id comes after all others.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.select(F.col("doc_id").cast("long"), F.length(text).alias("chars"), without_space(text).alias("bare"))
    hashed = materialize(
        bare.select("doc_id", "chars", content_hash(F.col("bare")).cast("string").alias("hash"), F.sha2("bare", 256).alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()),
        "hashes",
    )
    repeated = materialize(hashed.groupBy("hash").count().where("count > 1"), "repeated")
    texts = bare.withColumn("hash", content_hash(F.col("bare")).cast("string"))
    collided = materialize(_different_texts(texts, repeated, hashed.count()), "collided")
    if collided.isEmpty():
        return _choose(hashed, "hash")
    split = texts.join(collided, "hash", "left_semi").withColumn("text_sha256", F.sha2("bare", 256))
    split = materialize(split.withColumn("row", F.monotonically_increasing_id()), "split")
    return _choose(hashed.join(collided, "hash", "left_anti"), "hash").unionByName(_choose(split, "bare"))
