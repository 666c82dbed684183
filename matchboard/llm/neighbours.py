"""Exact nearest neighbours: every query is compared with every vector.

Queries are handed to all tasks, some at a time, and each task reads its share of the vectors.
A matrix product bounds the distances of many pairs from below. Pairs that may be among a
query's nearest are then measured component by component, so rounding loses no neighbour,
however near to each other or far out vectors lie. The best of all tasks are ranked.

The work grows with the number of queries times the number of vectors.

Equal vectors are one entry with the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchboard.plans.ordered import materialize

QUERY_BYTES = 1 << 25
QUERIES = 256
ENTRIES = 8192
FIRST = 1024
MEASURED = 1 << 16


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors with finite components, not all 0, in the most common dimension."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.where("vec_id is not null and size(embedding) > 0").select(F.col("vec_id").cast("long"), "embedding")
    rows = rows.where(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(size))


def _entries(rows: DataFrame, k: int) -> DataFrame:
    """Distinct vectors: entry, embedding and ids, the k + 1 smallest vec_ids. Large groups are cut down in parts first."""
    part = Window.partitionBy("embedding", F.pmod("vec_id", F.lit(64))).orderBy("vec_id")
    few = rows.distinct().withColumn("n", F.row_number().over(part)).where(F.col("n") <= k + 1)
    groups = few.groupBy("embedding").agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids"))
    return groups.select(F.col("ids")[0].alias("entry"), "embedding", "ids")


def _distances(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Euclidean distances of the rows ``i`` of ``a`` from the rows ``j`` of ``b``."""
    cuts = [slice(at, at + MEASURED) for at in range(0, len(i), MEASURED)]
    return np.concatenate([np.zeros(0), *(np.sqrt(((a[i[cut]] - b[j[cut]]) ** 2).sum(axis=1)) for cut in cuts)])


def _search(queries: Broadcast, keep: int):
    """For every query: the ``keep`` nearest of a task's entries; equal distances go by entry."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asked = queries.value
        slack = 4 * (asked.shape[1] + 8) * np.finfo(np.float64).eps  # above the rounding error of a product, as a share of both squares
        squares = (asked**2).sum(axis=1)
        padded = np.column_stack([asked, np.ones(len(asked))])
        limit = np.full(len(asked), np.inf)  # squared distance that a query's nearest do not exceed
        best = {at: (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)) for at in range(0, len(asked), QUERIES)}
        for batch in (whole.slice(at, ENTRIES) for whole in batches for at in range(0, whole.num_rows, ENTRIES)):
            entry = batch.column(0).to_numpy()
            vectors = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(len(entry), -1)
            mass = (vectors**2).sum(axis=1)
            factors = np.column_stack([-2 * vectors, (1 - slack) * mass]).T
            for at, (query, score, found) in best.items():
                some = slice(at, at + QUERIES)
                low = padded[some] @ factors
                if len(entry) >= keep and np.isinf(limit[some]).any():
                    high = np.partition(low[:, :FIRST] + 2 * slack * mass[:FIRST], keep - 1, axis=1)[:, keep - 1]
                    limit[some] = np.fmin(limit[some], high + (1 + slack) * squares[some])
                bound = limit[some] - (1 - slack) * squares[some]
                i, j = np.divmod(np.flatnonzero(~(low > bound[:, None])), len(entry))
                if not len(i):
                    continue
                query, found = np.concatenate([query, i + at]), np.concatenate([found, entry[j]])
                score = np.concatenate([score, _distances(asked, i + at, vectors, j)])
                order = np.lexsort((found, score, query))
                query = query[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                order, query, place = order[place < keep], query[place < keep], place[place < keep]
                best[at] = query, score[order], found[order]
                full = place == keep - 1
                limit[query[full]] = np.fmin(limit[query[full]], (1 + slack) * best[at][1][full] ** 2)
        for query, score, found in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array(found), pa.array(score)], ["query", "entry", "score"])

    return search


def _nearest_entries(entries: DataFrame, asked: DataFrame, keep: int) -> DataFrame:
    """query, entry and score of the ``keep`` nearest entries of every entry in ``asked``, itself included."""
    spark = entries.sparkSession
    queries = materialize(asked.select("entry").distinct().join(entries.select("entry", "embedding"), "entry"), "asked")
    width = F.sum(8 * F.size("embedding").cast("long"))
    parts = -(-(queries.agg(width).first()[0] or 0) // QUERY_BYTES)
    order = Window.partitionBy("query").orderBy("score", "entry")
    found = spark.createDataFrame([], "query long, entry long, score double")
    for part in range(parts):
        table = queries.where(F.pmod(F.xxhash64("entry"), F.lit(parts)) == part).select("entry", "embedding").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        vectors = np.array(table["embedding"].combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
        shared = spark.sparkContext.broadcast((table["entry"].to_numpy(), vectors))
        near = entries.select("entry", "embedding").mapInArrow(_search(shared, keep), found.schema)
        near = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= keep).drop("n")
        found = found.unionByName(materialize(near, "near"))
        shared.unpersist()
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id. Ties go to
    the smaller vec_id. Null and zero vectors, those with null or non-finite components or
    of an unusual dimension, and null ids take no part. Repeated rows count once; a vec_id
    with several vectors stands for each of them.
    """
    rows = materialize(_usable(vectors), "vectors")
    schema = "query_id long, rank int, vec_id long, score double"
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    entries = materialize(_entries(rows, k), "entries")
    asked = rows.where(is_query).distinct().join(entries.select("entry", "embedding"), "embedding").select(F.col("vec_id").alias("query_id"), "entry")
    asked = materialize(asked, "queries")
    scored = _nearest_entries(entries, asked, k + 1).join(entries.select("entry", "ids"), "entry")
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    top = scored.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    answers = materialize(top.groupBy(F.col("query").alias("entry")).agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("top")), "answers")
    own = F.filter("top", lambda t: t["vec_id"] != F.col("query_id"))
    ranked = asked.join(answers, "entry").select("query_id", F.posexplode(F.slice(own, 1, k)).alias("i", "t"))
    return ranked.select("query_id", (F.col("i") + 1).cast("int").alias("rank"), "t.vec_id", "t.score")
