"""Pack documents into training sequences of a fixed number of tokens.

This is a cutting-stock problem. Documents are cut into full sequences and one rest.
Lengths of rests are counted in a histogram of at most 128 classes, and a linear program
over patterns (how many pieces of each class share a sequence) finds how often to use
each pattern. Its columns are generated: a knapsack over the dual prices gives the next
pattern worth adding. Whole multiples of the patterns are used as they are and what
remains is packed first-fit. Pieces are ranked within their class, and the rank alone
tells a piece its sequence, so only the histogram reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchboard.plans.ordered import materialize

CLASSES = 128
PASSES = 3000


def best_pattern(prices: np.ndarray, widths: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """The pieces of the highest total price that fit into ``room`` (unbounded knapsack)."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        best[w] = best[w - 1]
        fits = np.flatnonzero(widths <= w)
        if len(fits):
            value = best[w - widths[fits]] + prices[fits]
            i = int(value.argmax())
            if value[i] > best[w] + 1e-12:
                best[w], taken[w] = value[i], fits[i]
    pattern, w = np.zeros(len(widths), dtype=np.int64), room
    while w > 0:
        if taken[w] < 0:
            w -= 1
        else:
            pattern[taken[w]] += 1
            w -= widths[taken[w]]
    return pattern, float(best[room])


def cutting_plan(demand: dict[int, int], room: int = CLASSES) -> list[tuple[dict[int, int], int]]:
    """Patterns ({width: pieces}, times used) that together hold exactly the demanded pieces of each width."""
    widths = np.array(sorted(w for w, n in demand.items() if n > 0), dtype=np.int64)
    if not len(widths):
        return []
    need = np.array([demand[int(w)] for w in widths], dtype=np.int64)
    basis = np.diag(room // widths).astype(float)
    used = need / np.diag(basis)
    for _ in range(PASSES):
        prices = np.linalg.solve(basis.T, np.ones(len(widths)))
        pattern, value = best_pattern(prices, widths, room)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        limits = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limits.argmin())
        step = limits[out]
        used = np.maximum(used - step * change, 0)
        basis[:, out], used[out] = pattern, step
    plan, left = [], need.copy()
    for column, times in zip(basis.T.round().astype(np.int64), np.floor(used + 1e-9).astype(np.int64)):
        times = min([int(times), *(left[column > 0] // column[column > 0])])
        if times:
            plan.append((column, times))
            left -= column * times
    while left.any():  # at most a sequence for each pattern
        column, space = np.zeros_like(left), room
        for i in range(len(widths) - 1, -1, -1):
            column[i] = min(left[i], space // widths[i])
            space -= column[i] * widths[i]
        times = int(min(left[column > 0] // column[column > 0]))
        plan.append((column, times))
        left -= column * times
    return [({int(w): int(n) for w, n in zip(widths, column) if n}, int(times)) for column, times in plan]


def pieces(docs: DataFrame, make_encoder: Callable, end_id: int, capacity: int = 2048) -> DataFrame:
    """Cut every document into pieces of ``capacity`` tokens and a rest.

    ``docs`` has doc_id and text. Per piece: doc_id, start (ids of its document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens.
    Each document ends with ``end_id``, so null and empty texts have one piece of one token.
    Repeated rows are cut each for itself.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode([text.as_py()])[0] + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to ``capacity``.

    Other columns stay, unless they have the name of an added one. The pieces of a sequence lie one
    after the other from offset 0 and together hold at most ``capacity`` tokens. An empty table stays empty.
    """
    kept = [F.col("piece")[c].alias(c) for c in parts.columns if c not in ("sequence_id", "offset")]
    return _packed(parts.select("length", F.struct(*parts.columns).alias("piece")), capacity).select(*kept, "sequence_id", "offset")


def _packed(parts: DataFrame, capacity: int) -> DataFrame:
    step = -(-capacity // CLASSES)
    room = capacity // step
    width = F.least(F.ceil(F.col("length") / step), F.lit(room)).cast("int")
    rows = materialize(
        parts.withColumns({"_width": width, "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "pieces"
    )
    by_part = rows.groupBy("_width", "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_width").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = materialize(by_part.withColumn("_first", F.coalesce(F.sum("n").over(before), F.lit(0))), "firsts")
    demand = {r["_width"]: r["n"] for r in firsts.groupBy("_width").agg(F.sum("n").alias("n")).collect()}

    # For each width: the ranks at which a pattern begins, its pieces a sequence, and its first sequence.
    slots: dict[int, list[tuple[int, int, int]]] = {w: [] for w in demand}
    filled, sequence = dict.fromkeys(demand, 0), 0
    for pattern, times in cutting_plan(demand, room):
        for w, n in pattern.items():
            slots[w].append((filled[w], n, sequence))
            filled[w] += n * times
        sequence += times
    tables = {w: np.array(s, dtype=np.int64).T for w, s in slots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, ranks = batch.column("_width").to_numpy(), batch.column("_rank").to_numpy()
            out = np.zeros(len(ranks), dtype=np.int64)
            for w in np.unique(widths):
                here = widths == w
                begins, each, first = tables[int(w)]
                i = np.searchsorted(begins, ranks[here], "right") - 1
                out[here] = first[i] + (ranks[here] - begins[i]) // each[i]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, "sequence_id"])

    in_part = Window.partitionBy("_part", "_width").orderBy("_row")
    ranked = (
        rows.withColumn("_local", F.row_number().over(in_part)).join(firsts.drop("n"), ["_width", "_part"])
        .withColumn("_rank", F.col("_first") + F.col("_local") - 1).drop("_first", "_local", "_part")
    )
    placed = ranked.mapInArrow(place, StructType([*ranked.schema, StructField("sequence_id", LongType())]))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_width"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0))
    return placed.withColumn("offset", offset).drop("_width", "_rank", "_row")
