"""Tokens of every document in flat token files that have no index.

A flat file is a row of little-endian unsigned 16-bit token ids in which an end id closes
each document. The scan searches blocks of a file for that id with numpy; a document that
spans blocks is put together by a prefix scan over what the blocks before it hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
KEY_DIGITS = 5
KEY_BITS = 15
NO_KEY = 1 << KEY_BITS


def write_flat_tokens(docs: DataFrame, path: str, make_encoder: Callable, end_id: int) -> None:
    """Write every document of ``docs`` to flat files in a new folder.

    The ids of the text are followed by the doc_id in five digits of 15 bits, lowest first
    (all 32768 for a null doc_id), and by ``end_id``, which must be above 32768.
    """
    end = int(end_id).to_bytes(2, "little").decode("latin-1")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = make_encoder()
        digits = np.uint64(KEY_BITS) * np.arange(KEY_DIGITS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                key = np.full(KEY_DIGITS, NO_KEY) if doc is None else (np.uint64(doc % (1 << 64)) >> digits) & np.uint64(NO_KEY - 1)
                ids = np.frombuffer(to_ids([text.as_py()])[0], dtype="<u4")
                rows.append(np.concatenate([ids, key]).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])

    # Spark's text writer puts out the bytes of a row as they are, and then the separator.
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "ids binary").select(
        F.col("ids").cast("string").alias("value")
    ).write.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def count_tokens(spark: SparkSession, path: str, end_id: int, key_digits: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per document of the flat files in ``path``: file, start and n_tokens, without the end id.

    With ``key_digits``, so many last ids of a document are its doc_id, which is returned
    and not counted. Tokens after a file's last end id are a document too. Each file is
    held by one task, so files stay under 2 GB.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(content.as_buffer(), dtype="<u2")
                for block, at in enumerate(range(0, len(ids), block_tokens)):
                    here = ids[at : at + block_tokens]
                    ends = np.flatnonzero(here == end_id)
                    if at + len(here) == len(ids) and here[-1] != end_id:
                        ends = np.append(ends, len(here))
                    keys = np.zeros(len(ends), dtype=np.uint64)
                    for i in range(key_digits):
                        keys |= ids[at + ends - key_digits + i].astype(np.uint64) << np.uint64(KEY_BITS * i)
                    absent = ids[at + ends - 1] == NO_KEY if key_digits else np.ones(len(ends), dtype=bool)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([block], pa.int64()), pa.array([len(here)], pa.int64()),
                         pa.array([ends.tolist()], pa.list_(pa.int64())),
                         pa.array([pa.array(keys.view(np.int64), mask=absent).to_pylist()], pa.list_(pa.int64()))],
                        ["file", "block", "size", "ends", "keys"],
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInArrow(search, "file string, block long, size long, ends array<long>, keys array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = blocks.withColumn("offset", offset)
    placed = placed.select("file", "block", "keys", F.transform("ends", lambda e: e + F.col("offset")).alias("ends"))
    carried = F.coalesce(F.last(F.try_element_at("ends", F.lit(-1)), ignorenulls=True).over(before), F.lit(-1))
    placed = placed.withColumn("starts", F.transform(F.concat(F.array(carried), "ends"), lambda e: e + 1))
    rows = placed.select("file", F.explode(F.arrays_zip("starts", "ends", "keys")).alias("d")).where("d.ends is not null")
    return rows.select(
        "file", F.col("d.keys").alias("doc_id"), F.col("d.starts").alias("start"), (F.col("d.ends") - F.col("d.starts") - key_digits).alias("n_tokens")
    )
