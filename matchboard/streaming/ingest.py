"""Streaming ingest of appended export rows into the snapshot table.

The file source records which files each micro-batch read and the parquet
sink commits each batch's files in its metadata log, both in the checkpoint
folder; after a stop the query resumes from the last committed batch, so every
row lands exactly once however the input was split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchboard.operators.clean import normalize_log
from matchboard.schema import MATCH_COLUMNS
from matchboard.sources.match_log import RosterEntry, clean_null_spellings, log_schema
from matchboard.sources.versions import stream_version


def stream_source(
    spark: SparkSession,
    path: str,
    roster: Sequence[RosterEntry] = (),
    max_files_per_batch: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Raw export rows arriving as parquet files in the folder ``path``, with null
    spellings as nulls: the declared columns and all that ``roster`` names. ``file_pattern`` (a glob on file names) picks the export
    files when the folder holds other tables too."""
    reader = spark.readStream.schema(log_schema(roster))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return clean_null_spellings(reader.parquet(path))


def ingest_snapshot(
    source: DataFrame,
    roster: Sequence[RosterEntry],
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending cleaned rows of a streaming export to the snapshot under ``root``.

    The stream has a version of its own there, which ``read_snapshot`` finds like any
    other, so it should deliver the export from its first row. A later full reload
    replaces that version; start a new stream, with a new checkpoint, after one. With ``available_now`` the query stops
    after the rows available at start; otherwise it keeps running."""
    spark = source.sparkSession
    cleaned = normalize_log(source, roster).select(*MATCH_COLUMNS)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("season")
        .option("checkpointLocation", checkpoint)
        .option("path", stream_version(spark, root, checkpoint))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
