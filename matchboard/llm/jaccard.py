"""Exact join of documents whose word-shingle sets are similar, in the Jaccard metric.

Documents are points of a metric space: the distance of two shingle sets is one minus
their intersection over their union. Most documents are as far apart as the metric
allows, so pivots that are documents cannot tell them apart. The join therefore uses
two kinds of pivot:

1. One-shingle sets. A document is nearer to those it holds than to any other, and they
   are ranked, rarest first. A document that misses at most a share 1 - t of its
   shingles shares one of its first (1 - t) n + 1 with every partner, so it enters that
   many regions and no partner is lost. In a region, the counts of shingles per hash
   class are distances to a few more pivots; by the triangle inequality their
   differences bound the distance of two documents from below. What remains linked
   forms blocks of close documents.
2. Documents, within a block: members go to the region of their nearest pivot and, as
   guests, to each region whose pivot is at most two link distances further away.
   Regions are divided again while they are large and this helps, and then every
   member is compared with its whole region, shingle by shingle.

Documents with equal sets are one point with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchboard.llm.components import components
from matchboard.llm.words import mix, shingle_sets
from matchboard.plans.ordered import discard, materialize

CELLS = 1 << 20
CELL_ROW = 1 << 12
CLASSES = 32
SHINGLES_A_CLASS = 16
REGION_SHINGLES = 4_000_000
# Texts are looked up again in so many rounds, each of which shuffles and then frees its share of them.
TEXT_ROUNDS = 4
GUEST, NATIVE, ACROSS = 0, 1, 2


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def _detail(n: np.ndarray) -> np.ndarray:
    """How often the number of hash classes is doubled for sets of n shingles, so that large sets can be told apart."""
    return np.ceil(np.log2(np.maximum(n / (CLASSES * SHINGLES_A_CLASS), 1))).astype(np.int64)


def _class_counts(shingles: np.ndarray) -> bytes:
    classes = CLASSES << int(_detail(np.array([len(shingles)]))[0])
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) * classes >> 24, minlength=classes)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles."""
    sums = [shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)]
    return mix(np.array(sums) + np.uint64(len(shingles))).tobytes()


def shingle_frequencies(docs: DataFrame, k: int) -> np.ndarray:
    """How often shingles occur, over all documents, as a level per hash cell.

    The table has a fixed size (a million cells). A level is twice the binary
    logarithm of a cell's count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for _, shingles in shingle_sets(batch.column(0), k):
                cells[_cells(shingles)] += 1
        rows = [row.tobytes() for row in cells.reshape(-1, CELL_ROW)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["part", "counts"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row.as_py(), dtype=np.int64) for row in table["counts"])
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    totals = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    cells = np.zeros((CELLS // CELL_ROW, CELL_ROW), dtype=np.int64)
    for row in totals:
        cells[row.part] = np.frombuffer(row.counts, dtype=np.int64)
    return (2 * np.log2(cells.ravel() + 1)).astype(np.uint8)


def _points(docs: DataFrame, k: int, share: int) -> DataFrame:
    """Per row: doc_id, n (set size), key (128-bit set hash), anchors, classes."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, k))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            n, keys, anchors, classes = [], [], [], []
            for _, s in shingle_sets(batch.column("text"), k):
                n.append(len(s))
                keys.append(_set_key(s))
                first = len(s) - -(-share * len(s) // 1000) + 1 if len(s) else 0
                anchors.append(s[np.lexsort((s, level[_cells(s)]))[:first]].view(np.int64))
                classes.append(_class_counts(s))
            offsets = np.concatenate([[0], np.cumsum([len(a) for a in anchors])]).astype(np.int32)
            values = np.concatenate(anchors) if anchors else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(classes, pa.binary())],
                ["doc_id", "n", "key", "anchors", "classes"],
            )

    schema = "doc_id long, n long, key binary, anchors array<long>, classes binary"
    described = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)
    return materialize(described.withColumn("node", F.monotonically_increasing_id()), "points")


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition. Only narrow rows (at most 60 bytes) are gathered so."""
    rows = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(rows).combine_chunks() if rows else None


def _regions(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of rows by anchor, and start and size of each region of two rows or more."""
    order = np.argsort(anchors, kind="stable")
    ranked = anchors[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(starts, len(ranked)))
    return order, starts[sizes > 1], sizes[sizes > 1]


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _whole(batches)
    if table is not None:
        order, starts, sizes = _regions(table["anchor"].to_numpy())
        inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        yield from table.take(pa.array(order[inside])).to_batches(max_chunksize=100_000)


def _close_in_region(share: int):
    """Edges that join the members of a region which pivots cannot tell apart."""

    def near(v: np.ndarray, n: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        gap = np.abs(v[i].astype(np.int16) - v[j]).sum(axis=-1, dtype=np.int64)
        gap = np.maximum(gap, np.abs(n[i] - n[j]))
        return (1000 + share) * gap <= (1000 - share) * (n[i] + n[j])

    def join(anchor: np.ndarray, node: np.ndarray, n: np.ndarray, v: np.ndarray) -> Iterator[tuple[int, int]]:
        by_node = np.argsort(node)  # so that edges are stars around the smallest node
        order, starts, sizes = _regions(anchor[by_node])
        order = by_node[order]
        node, n, v = node[order], n[order], v[order]
        pairs = starts[sizes == 2]
        for some in np.array_split(pairs, len(pairs) // 10_000 + 1):
            some = some[near(v, n, some, some + 1)]
            yield from zip(node[some].tolist(), node[some + 1].tolist())
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            left = np.arange(start, start + size)
            while len(left):
                root, queue, left = left[0], [left[0]], left[1:]
                while queue and len(left):
                    hit = near(v, n, np.array([queue.pop()]), left)
                    queue.extend(left[hit])
                    yield from ((int(node[root]), b) for b in node[left[hit]].tolist())
                    left = left[~hit]

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        anchor, node, n = (table[c].to_numpy() for c in ("anchor", "node", "n"))
        detail, found = _detail(n), set()
        for level in np.unique(detail):  # linked sets differ in size by less than half, so by one level at most
            rows = np.flatnonzero((detail == level) | (detail == level + 1))
            counts = [np.frombuffer(c, np.uint8) for c in table["classes"].take(pa.array(rows)).to_pylist()]
            width = CLASSES << int(level)
            v = np.array([c if len(c) == width else np.minimum(c.reshape(width, 2).sum(axis=1), 255).astype(np.uint8) for c in counts])
            found.update((min(e), max(e)) for e in join(anchor[rows], node[rows], n[rows], v))
        ends = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return edges


def _overlaps(sets: list[np.ndarray], of: np.ndarray) -> Iterator[np.ndarray]:
    """For each set numbered in ``of``: the size of its intersection with every set."""
    sizes = np.array([len(s) for s in sets])
    _, word = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(word, kind="stable")]
    df = np.bincount(word)
    first = np.cumsum(df) - df
    begins = np.cumsum(sizes) - sizes
    for i in of:
        w = word[begins[i] : begins[i] + sizes[i]]
        spans = df[w]
        at = np.repeat(first[w] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        yield np.bincount(owner[at], minlength=len(sets))


def _links(share: int):
    """Of every member of a region but its guests: the number of linked rows, and edges that join all linked sets."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
        n, node = np.array([len(s) for s in sets]), table["node"].to_numpy()
        weight, role = table["weight"].to_numpy(), table["role"].to_numpy()
        own = np.flatnonzero(role != GUEST)
        a, b, links = list(node[own]), list(node[own]), []
        group = np.arange(len(sets))
        for i, common in zip(own, _overlaps(sets, own)):
            linked = 1000 * common >= share * (n + n[i] - common)
            if role[i] == ACROSS:
                linked &= role == GUEST
            links.append(int(weight[linked].sum()) - (role[i] == NATIVE))
            linked[i] = True
            root = group[linked].min()
            for other in np.unique(group[linked]):
                if other != root:
                    a.append(node[root])
                    b.append(node[other])
                    group[group == other] = root
        links += [0] * (len(a) - len(links))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(links, pa.int64())})

    return join


def _in_squares(regions: DataFrame) -> DataFrame:
    """Regions (with a number of ``parts``) that pivots cannot divide, as comparisons of one part with another."""
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    name = lambda i, j: F.concat_ws("/", F.col("region"), i, j).alias("region")
    asks = F.transform(others, lambda j: F.struct(name(F.col("part"), j), F.when(j == F.col("part"), NATIVE).otherwise(ACROSS).alias("role")))
    told = F.transform(F.filter(others, lambda i: (i != F.col("part")) | (F.col("role") == GUEST)), lambda i: F.struct(name(i, F.col("part")), F.lit(GUEST).alias("role")))
    places = F.when(F.col("role") == NATIVE, F.concat(asks, told)).otherwise(told)
    return regions.withColumn("part", part).select(F.explode(places).alias("at"), "node", "weight", "shingles").select("at.*", "node", "weight", "shingles")


def _divide(regions: DataFrame, share: int, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Regions of more than ``limit`` shingles, divided among pivots while that helps, and then into parts.

    The second value lists the tables written for this, to discard after the regions have been read.
    """
    schema = "region string, role int, node long, weight long, shingles binary"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                s = np.frombuffer(r["shingles"], dtype=np.uint64)
                pivots = [np.frombuffer(p, dtype=np.uint64) for p in r["pivots"]]
                common = np.array([len(np.intersect1d(s, p, assume_unique=True)) for p in pivots])
                far = 1 - common / (len(s) + np.array([len(p) for p in pivots]) - common)
                home = int(far.argmin())
                for j in np.flatnonzero(far <= far[home] + 2 * (1 - share / 1000) + 1e-9):
                    rows.append((f"{r['region']}.{j}", r["role"] if j == home else GUEST, r["node"], r["weight"], r["shingles"]))
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["region", "role", "node", "weight", "shingles"])

    size = F.sum(F.length("shingles") / 8)
    parent = F.expr("left(region, length(region) - 2)")
    done, written = [], []
    while True:
        large = materialize(regions.groupBy("region").agg(size.alias("size")).where(F.col("size") > limit), "large")
        written.append(large)
        done.append(regions.join(large, "region", "left_anti"))
        if large.isEmpty():
            break
        rows = regions.join(large.select("region"), "region")
        pivots = rows.where(F.col("role") == NATIVE).groupBy("region").agg(
            F.array(F.min_by("shingles", F.xxhash64("node")), F.max_by("shingles", F.xxhash64("node"))).alias("pivots")
        )
        halves = materialize(rows.join(pivots, "region").mapInArrow(assign, schema), "halves")
        after = halves.groupBy("region").agg(size.alias("after")).groupBy(parent.alias("region")).agg(F.max("after").alias("after"))
        whole = materialize(
            after.join(large, "region").where("after > 0.8 * size").select("region", F.ceil(2 * F.col("size") / limit).alias("parts")), "whole"
        )
        written += [halves, whole]
        done.append(_in_squares(rows.join(whole, "region")))
        regions = halves.withColumn("parent", parent).join(whole.select(F.col("region").alias("parent")), "parent", "left_anti").drop("parent")
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0], written


def similar_documents(docs: DataFrame, k: int = 5, threshold: float = 0.8, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents by links between word-shingle sets of at least ``threshold`` similarity.

    ``docs`` has doc_id and text; other columns are ignored. The result has a row for each
    row of ``docs``: doc_id, n_shingles (distinct k-word shingles; a shorter text is one
    shingle), component_id (smallest doc_id reachable by links) and links (other rows linked
    directly). Texts without words and null texts have no shingles and link with nothing.
    Repeated rows are linked copies. A null doc_id is an id like any other, larger than all.
    """
    share = round(1000 * threshold)
    points = _points(docs, k, share)
    sets = materialize(
        points.where("n > 0").groupBy("key").agg(F.min("node").alias("node"), F.min("doc_id").alias("least"), F.count("*").alias("weight")),
        "sets",
    )
    single = points.join(sets.select("node"), "node", "left_semi")
    anchors = single.select(F.explode("anchors").alias("anchor"), "node").repartition("anchor")
    shared = materialize(anchors.mapInArrow(_shared_anchors, "anchor long, node long"), "anchors")
    members = shared.join(single.select("node", "n", "classes"), "node").repartition("anchor")
    blocks = components(members.mapInArrow(_close_in_region(share), "a long, b long"))
    discard(shared)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() if _set_key(s) == key.as_py() else None for key, (_, s) in zip(batch.column("key"), shingle_sets(batch.column("text"), k))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:4], pa.array(found, pa.binary())], ["region", "node", "weight", "shingles"])

    wanted = materialize(
        blocks.join(points.select("node", "doc_id", "key"), "node").join(sets.select("node", "weight"), "node")
        .select("doc_id", F.col("root").cast("string").alias("region"), "node", "weight", "key"), "wanted",
    )

    def look_up(turn: int) -> DataFrame:
        due = lambda c: F.pmod(F.xxhash64(c), F.lit(TEXT_ROUNDS)) == turn
        ids = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where(due("id"))
        texts = ids.join(wanted.where(due("doc_id")).hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")))
        found = texts.select("text", "region", "node", "weight", "key").mapInArrow(shingles, "region string, node long, weight long, shingles binary")
        found = found.where("shingles is not null").dropDuplicates(["node"])
        return materialize(found.select("region", F.lit(NATIVE).alias("role"), "node", "weight", "shingles"), "regions")

    looked_up = [look_up(turn) for turn in range(TEXT_ROUNDS)]
    regions = reduce(DataFrame.unionByName, looked_up)
    discard(blocks, wanted)
    divided, parts = _divide(regions, share, region_shingles)
    found = materialize(divided.groupBy("region").applyInArrow(_links(share), "a long, b long, links long"), "links")
    discard(*looked_up, *parts)
    roots = components(found.select("a", "b"))
    degrees = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = sets.join(roots, "node", "left").join(degrees, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = materialize(
        classes.join(least, "root").select("key", "component_id", F.coalesce("links", F.col("weight") - 1).alias("links")), "classes"
    )
    discard(found, roots, sets)
    return points.select("doc_id", "n", "key").join(classes, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )
