"""Token ids in ORC files, in document order.

ORC stores the ids with its integer run-length encoding. A row index and a Bloom filter on
doc_id let a reader skip stripes and row groups, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchboard.plans.ordered import running

STRIPE_BYTES = 64 << 20
ROWS_A_BATCH = 500


def write_token_files(docs: DataFrame, path: str, make_encoder: Callable, end_id: int) -> None:
    """Write (doc_id, ids) for every row of ``docs`` to a new folder, in ascending doc_id order.

    Files follow each other by name. Every document ends with ``end_id``; null and empty
    texts hold it alone. Null ids come first; repeated rows are all written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, end = make_encoder(), int(end_id).to_bytes(4, "little")
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_A_BATCH):
                batch = whole.slice(at, ROWS_A_BATCH)
                ids = [i + end for i in to_ids(batch.column(1).to_pylist())]
                offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, ids array<int>").write.options(
        **{"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.stripe.size": STRIPE_BYTES, "compression": "zstd"}
    ).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files``; filters on doc_id skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_spans(tokens: DataFrame) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = lists.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"]
            )

    measured = tokens.select("doc_id", "ids").mapInArrow(measure, "doc_id long, n_tokens long, ids_crc32 long")
    order = [F.col("doc_id"), F.col("n_tokens"), F.col("ids_crc32")]
    summed = running(measured, [], order, "rank", {"through": F.col("n_tokens")})
    return summed.select("doc_id", (F.col("through") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
