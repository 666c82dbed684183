"""Mix sources to target weights by pivotal dependent rounding.

A document of a source is wanted target / size times. The whole part is taken as it is.
The fraction is a probability, and documents settle theirs in duels: two fractions are
paired and mass moves at random from one to the other until one is 0 or 1, with odds that
keep every expectation. Documents meet in order of size, so what is won and lost is of
similar size and the words taken stay near the target. Each block of documents leaves at
most one open fraction; these meet again in blocks, until one is left for each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchboard.llm.words import mix, text_chunks, word_spans
from matchboard.plans.ordered import materialize, running

BLOCK = 2000


def word_counts(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``size``, the number of words of the text (null: 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(word_spans(data, offsets)[2]) for _, data, offsets in text_chunks(batch.column(0))]
            sizes = np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sizes)], [*columns, "size"])

    kept = docs.select("text", *columns)
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes[1:])
    return kept.mapInArrow(count, f"{kinds}, size long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words wanted from every source: source, source_size, target.

    Sources by code point, null last, take the weights in turn and share ``share`` times all
    words. A target stops at ``most`` times its source's size, and the excess is shared
    again by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = running(totals, [], [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = materialize(numbered.withColumns({"weight": weight, "cap": most * F.col("source_size")}), "sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:  # a source is full at any level from cap / weight on
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        n, used, open_weight = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        if n == capped or not open_weight:
            break
        capped, level = n, (share * words - used) / open_weight
    target = F.least("cap", F.col("weight") * F.lit(level)) if words else F.lit(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def settle(fractions: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Duel fractions in turn; what each became, and the one left open (-1: none)."""
    out, holder = fractions.copy(), -1
    for i in range(len(out)):
        if not 1e-9 < out[i] < 1 - 1e-9:
            out[i] = round(out[i])
        elif holder < 0:
            holder = i
        else:
            a, b = out[holder], out[i]
            whole = 1.0 if a + b >= 1 else 0.0
            rest = a + b - whole
            # The one that keeps the rest is drawn so that each expects what it had.
            keeps = (b - whole) / (rest - whole) if abs(rest - whole) > 1e-12 else 0.5
            closed, holder_next = (holder, i) if draws[i] < keeps else (i, holder)
            out[closed], out[holder_next] = whole, rest
            holder = holder_next
            if not 1e-9 < rest < 1 - 1e-9:
                out[holder], holder = round(rest), -1
    return out, holder


def mix_sources(sizes: DataFrame, targets: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """How often the mix takes each document: the columns of ``sizes`` and source_size, target, copies.

    ``sizes`` has doc_id, source and size; its other columns stay, unless they have the name of an
    added one. The result depends on the rows and the seed alone. Repeated rows are documents of
    their own; documents without words are taken like any other of their source, and those of a
    source without words are not taken.
    """
    added = ["source_size", "target", "copies"]
    kept = [F.col("document")[c].alias(c) for c in sizes.columns if c not in added]
    rows = sizes.select("doc_id", "source", "size", F.struct(*sizes.columns).alias("document"))
    return _mixed(rows, targets, seed, block).select(*kept, *added)


def _mixed(sizes: DataFrame, targets: DataFrame, seed: int, block: int) -> DataFrame:
    ranked = _ranked(sizes, [F.desc("size"), F.col("doc_id")])
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = ranked.join(materialize(targets, "targets").withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    rows = materialize(
        joined.withColumns({"_whole": F.floor(wanted), "_part": wanted - F.floor(wanted), "_row": F.monotonically_increasing_id()}), "wanted"
    )

    def duel(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("row", "ascending")])
        level, place = table["level"][0].as_py(), table["place"].to_numpy().astype(np.uint64)
        key = table["doc_id"].fill_null(-1).to_numpy().view(np.uint64)
        draws = mix(mix(key + np.uint64(seed)) + place * np.uint64(64) + np.uint64(level)) / 2.0**64
        out, holder = settle(table["part"].to_numpy(), draws)
        is_open = np.zeros(len(out), dtype=bool)
        if holder >= 0:
            is_open[holder] = True
        return table.set_column(table.column_names.index("part"), "part", pa.array(out)).append_column("open", pa.array(is_open))

    left = rows.select("source", "doc_id", "place", F.col("_row").alias("row"), F.col("_part").alias("part"))
    most = rows.agg(F.max("place")).first()[0] or 0
    settled, level, span = [], 0, block
    while True:
        groups = left.withColumns({"level": F.lit(level), "block": F.floor((F.col("place") - 1) / span)})
        done = groups.groupBy("source", "block").applyInArrow(
            duel, "source string, doc_id long, place long, row long, part double, level int, block long, open boolean"
        )
        done = materialize(done, "settled")
        if span >= most:
            last = F.when(F.col("open"), (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30) < F.col("part")).cast("double"))
            settled.append(done.select("row", F.coalesce(last, "part").alias("extra")))
            break
        settled.append(done.where("not open").select("row", F.col("part").alias("extra")))
        left = done.where("open").select("source", "doc_id", "place", "row", "part")
        level, span = level + 1, span * block
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.union(more)
    joined = rows.join(extra.withColumnRenamed("row", "_row"), "_row")
    return joined.withColumn("copies", (F.col("_whole") + F.col("extra")).cast("int")).drop("_row", "_whole", "_part", "place", "extra")


def _ranked(sizes: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of every source; ``place`` is joined by a key that is never null."""
    keyed = sizes.withColumn("_key", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")))
    return running(keyed, ["_key"], order, "place").drop("_key")
