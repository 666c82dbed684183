"""A Merkle manifest: one digest for a dataset, and for every document the proof that it belongs to it.

Leaves are numbered in order and dealt into aligned blocks of ``fanout ** height``. Each block
hashes its own subtree. The blocks then learn the tree above them in an exchange shaped like a
butterfly: in every round, blocks at the same place of neighbouring subtrees swap the roots of
these subtrees, and each hashes their parent itself. All blocks of a subtree repeat that hash, so
after the last round each one knows the root and the siblings on its way there, and nothing
has to be sent down the tree again. The roots of all groups are leaves of one more such tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchboard.plans.ordered import materialize, running

FANOUT = 3
HEIGHT = 7
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: Column | str) -> Column:
    """The digest of a row: every value as its byte count, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(node: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    node = F.col(node) if isinstance(node, str) else node
    return F.aggregate(proof, node, lambda at, level: digest(level["before"], at, level["after"]))


def _join(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _with_levels(blocks: DataFrame, height: int) -> DataFrame:
    """Adds ``levels``, the nodes of every block from its leaves up to ``height`` levels above them."""
    blocks = blocks.withColumn("_0", F.transform("members", lambda member: member["row"]["leaf"]))
    for i in range(height):
        nodes = F.col(f"_{i}")
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
        blocks = blocks.withColumn(f"_{i + 1}", F.transform(starts, lambda start: digest(_join(F.slice(nodes, start, F.lit(FANOUT))))))
    names = [f"_{i}" for i in range(height + 1)]
    return blocks.withColumn("levels", F.array(*names)).drop(*names)


def _up_to_one_node(levels: Column) -> Column:
    """The levels of a block that is alone in its group: its tree ends at the first single node."""
    return F.filter(levels, lambda nodes, i: (i == 0) | (F.size(F.get(levels, i - 1)) > 1))


def _proof(levels: Column, place: Column) -> Column:
    """The siblings of the leaf at ``place`` (from 0) on each level below the block's root."""

    def siblings(nodes: Column, level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FANOUT), level)).cast("int")
        start = at - at % FANOUT
        before, after = F.slice(nodes, start + 1, at - start), F.slice(nodes, at + 2, start + FANOUT - 1 - at)
        return F.struct(_join(before).alias("before"), _join(after).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), siblings).cast(PROOF)


def _exchange(blocks: DataFrame, span: int) -> DataFrame:
    """One round: blocks of up to ``FANOUT`` neighbouring subtrees of ``span`` blocks swap their roots.

    A block's partners hold its place in the other subtrees. The last subtree may have fewer
    blocks; these then answer for the missing places too, each for its share.
    """
    place, subtree = F.col("block") % span, F.floor(F.col("block") / span)
    held = F.when(F.col("blocks") > span, F.least(F.lit(span), F.col("blocks") - subtree * span)).otherwise(span)
    sent = blocks.withColumn("subtree", subtree).withColumn("place", place)
    sent = sent.withColumn("to", F.explode(F.sequence(place, F.lit(span - 1), held)))
    item = F.struct("subtree", "block", "node", "proof", (F.col("place") == F.col("to")).alias("own"))
    met = sent.groupBy("group", "blocks", F.floor(F.col("subtree") / FANOUT).alias("run"), "to").agg(F.sort_array(F.collect_list(item)).alias("met"))
    nodes = lambda keep: _join(F.transform(F.filter("met", keep), lambda m: m["node"]))

    def risen(own: Column) -> Column:
        level = F.struct(nodes(lambda m: m["subtree"] < own["subtree"]).alias("before"), nodes(lambda m: m["subtree"] > own["subtree"]).alias("after"))
        return F.struct(own["block"].alias("block"), digest(nodes(lambda m: F.lit(True))).alias("node"), F.array_append(own["proof"], level).cast(PROOF).alias("proof"))

    same = lambda own: F.struct(own["block"].alias("block"), own["node"].alias("node"), own["proof"].cast(PROOF).alias("proof"))
    mine = F.filter("met", lambda m: m["own"])
    after = F.when(F.col("blocks") > span, F.transform(mine, risen)).otherwise(F.transform(mine, same))
    return met.select("group", "blocks", F.inline(after))


def _tree(rows: DataFrame, by: Sequence[str], order: Sequence[Column], height: int) -> tuple[DataFrame, DataFrame]:
    """The trees over ``row.leaf`` of the groups ``by``: their blocks of leaves, and what every block knows of the tree above it.

    ``by`` has no nulls and ``order`` makes the order total. ``FANOUT`` consecutive nodes, or those left
    at the end, form a parent until one node remains; a lone leaf is its own root. A group may hold any
    share of the rows.
    """
    place, size = F.col("_n") - 1, FANOUT**height
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    placed = running(rows, by, order, "_n").select(
        group.alias("group"), F.floor(place / size).alias("block"), F.struct((place % size).alias("place"), "row").alias("member")
    )
    members = placed.groupBy("group", "block").agg(F.sort_array(F.collect_list("member")).alias("members"))
    roots = [F.element_at("levels", -1)[0].alias("node"), F.element_at(_up_to_one_node(F.col("levels")), -1)[0].alias("sole")]
    blocks = materialize(_with_levels(members, height).select("*", *roots), "merkle-blocks")

    counts = blocks.groupBy("group").agg(F.count("*").alias("blocks"))
    node = F.when(F.col("blocks") > 1, F.col("node")).otherwise(F.col("sole"))
    known = blocks.select("group", "block", "node", "sole").join(counts, "group").select(
        "group", "blocks", "block", node.alias("node"), F.array().cast(PROOF).alias("proof")
    )
    most, span = counts.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        known, span = _exchange(known, span), span * FANOUT
    return blocks.select("group", "block", "members", "levels"), materialize(known, "merkle-roots")


def _proofs(blocks: DataFrame, known: DataFrame, *columns: str) -> DataFrame:
    """One row for each leaf: its ``row``, its whole proof and ``columns`` of ``known``."""
    levels = F.when(F.col("blocks") > 1, F.col("levels")).otherwise(_up_to_one_node(F.col("levels")))
    rows = blocks.join(known, ["group", "block"]).select(levels.alias("levels"), "proof", *columns, F.explode("members").alias("member"))
    return rows.select("member.row", *columns, F.concat(_proof(F.col("levels"), F.col("member.place")), "proof").alias("proof"))


def manifest(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Proofs of all ``rows``, which have doc_id, source and the digest ``leaf``.

    Every source is a tree of its documents by doc_id; the sources' roots, in bytewise order with
    null first, form the tree above. The result has a row for each row, with all its columns and
    ``subroot``, ``root`` and ``proof``, a list of sibling digests before and after the document's
    own node, from the leaf up. A null doc_id comes first; rows with equal ids are ordered by leaf.
    """
    kept = rows.columns
    marked = rows.select(F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("key"), F.struct(*kept).alias("row"))
    blocks, known = _tree(marked, ["key"], [F.col("row.doc_id").asc_nulls_first(), F.col("row.leaf")], height)
    sources = known.where("block = 0").select("group.key", F.struct("group", F.col("node").alias("leaf")).alias("row"))
    upper = _proofs(*_tree(sources, [], [F.col("key")], height), "node")
    upper = upper.select("row.group", F.col("row.leaf").alias("subroot"), F.col("node").alias("root"), F.col("proof").alias("upper"))
    known = known.join(upper, "group").withColumn("proof", F.concat("proof", "upper"))
    return _proofs(blocks, known, "subroot", "root").select(*[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "proof")
