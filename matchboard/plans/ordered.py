"""Row numbers and running sums in a total order, without one task per group.

A window partitioned only by player (or not partitioned at all) sends a whole
player's history, or the whole log, to one task. Instead the rows are range
partitioned on (group, order) into blocks of similar size, so a group holding a
third of all rows spans many blocks. Each block computes local running values;
a small table of per-block totals (at most blocks + groups rows) gives each
block its starting offset. The block assignment is written to the shared
checkpoint folder, so a recomputed task after an executor loss sees the same
blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchboard.session import new_work_folder, shuffles_released

BLOCK = "_block"

# The folder of every table that ``materialize`` wrote in this run and that is still referred to.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it
    back, cutting the lineage and fixing nondeterministic columns."""
    spark = df.sparkSession
    path = new_work_folder(spark, name)
    with shuffles_released(spark):
        df.write.parquet(path)
    table = spark.read.parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``materialize`` returned. Nothing may read them, or what is derived from them, any more."""
    for table in tables:
        spark, folder = table.sparkSession, _FOLDERS.pop(table)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def block_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(df: DataFrame, by: Sequence[str], order: Sequence[Column], blocks: int | None = None) -> DataFrame:
    """``df`` with a ``_block`` column: contiguous, similar-sized ranges of the
    order (by, order), frozen in the shared checkpoint folder.

    Range bounds come from a sample whose seed depends on the run, so the block
    of every row is written once and read back: every later use, and every
    task recomputed after an executor loss, sees the same blocks. The input is
    frozen first, so the upstream plan runs once rather than once for the
    sample and once for the shuffle. That first copy is deleted again.
    """
    n = blocks or block_count(df)
    copy = materialize(df, "rows")
    ranged = copy.repartitionByRange(n, *[F.col(c) for c in by], *order).withColumn(BLOCK, F.spark_partition_id())
    frozen = materialize(ranged, "blocks")
    discard(copy)
    return frozen


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    counter: str,
    sums: Mapping[str, Column] | None = None,
    blocks: int | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Adds ``counter`` (1-based row number within ``by`` in ``order``) and a running
    total, up to and including each row, of every expression in ``sums``.

    ``order`` must make the order total (end with a unique column). The offsets
    table has at most blocks + distinct ``by`` values rows. Spark broadcasts it
    while it is small; a large one means many small groups, and is joined by sorting.
    A table that ``in_blocks`` returned for the same ``by`` and ``order`` keeps its blocks.
    """
    sums = dict(sums or {})
    staged = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()])
    frozen = staged if BLOCK in df.columns else in_blocks(staged, by, order, blocks)

    local_w = (
        Window.partitionBy(*by, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = frozen.withColumn("_local_n", F.row_number().over(local_w).cast("bigint"))
    for name in sums:
        local = local.withColumn(f"_local_{name}", F.sum(f"_v_{name}").over(local_w))

    totals = frozen.groupBy(*by, BLOCK).agg(
        F.count(F.lit(1)).alias("_t_n"),
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums],
    )
    before = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        BLOCK,
        F.coalesce(F.sum("_t_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    joined = local.join(offsets, [*by, BLOCK])
    out = joined.withColumn(counter, F.col("_o_n") + F.col("_local_n"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_local_{name}"))
    helper = [c for c in out.columns if c.startswith(("_v_", "_local_", "_o_"))]
    if not keep_block:
        helper.append(BLOCK)
    return out.drop(*helper)


def previous_non_null(
    numbered: DataFrame,
    value: str,
    counter: str,
    name: str,
) -> DataFrame:
    """Adds ``name``: the last non-null ``value`` on an earlier row in ``counter``
    order over the whole table. ``numbered`` comes from ``running(..., by=[],
    keep_block=True)``, whose blocks follow that order."""
    local_w = (
        Window.partitionBy(BLOCK).orderBy(counter).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = numbered.withColumn("_local_prev", F.last(value, ignorenulls=True).over(local_w))
    last_in_block = numbered.groupBy(BLOCK).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(counter))).alias("_block_last")
    )
    # One row per block, so this window and the broadcast are bounded by the block count.
    earlier_blocks = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_block.select(
        BLOCK, F.last("_block_last", ignorenulls=True).over(earlier_blocks).alias("_carried")
    )
    return (
        local.join(F.broadcast(carried), [BLOCK])
        .withColumn(name, F.coalesce("_local_prev", "_carried"))
        .drop("_local_prev", "_carried")
    )


def previous_max(
    numbered: DataFrame,
    value: str,
    counter: str,
    name: str,
) -> DataFrame:
    """Adds ``name``: the largest ``value`` on an earlier row in ``counter`` order
    over the whole table (null for the first row). ``numbered`` comes from
    ``running(..., by=[], keep_block=True)``, whose blocks follow that order."""
    local_w = Window.partitionBy(BLOCK).orderBy(counter).rowsBetween(Window.unboundedPreceding, -1)
    local = numbered.withColumn("_local_max", F.max(value).over(local_w))
    block_max = numbered.groupBy(BLOCK).agg(F.max(value).alias("_block_max"))
    # One row per block, so this window and the broadcast are bounded by the block count.
    earlier_blocks = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(BLOCK, F.max("_block_max").over(earlier_blocks).alias("_carried"))
    return (
        local.join(F.broadcast(carried), [BLOCK])
        .withColumn(name, F.greatest("_local_max", "_carried"))
        .drop("_local_max", "_carried")
    )
