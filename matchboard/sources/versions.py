"""Versioned output folders that readers only see once complete.

Each write goes to a new ``v=<sortable time>-<random>`` folder under a root; the
Spark writer marks a folder complete with ``_SUCCESS`` after every file is in
place. Readers take the newest complete folder, so a failed or half-finished
write is never read and the previous version stays in use. A version that a stream
appends to counts from its first committed batch; its commit log hides unfinished ones.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
STREAM_LOG = "_spark_metadata"
VERSION_PREFIX = "v="


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def new_version(root: str, name: str | None = None) -> str:
    """Path of a fresh version folder under ``root``; names sort by creation time
    unless ``name`` gives a sortable name of its own (such as a batch number)."""
    if name is None:
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{name}"


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    marker, log = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, name) for name in (SUCCESS_MARKER, STREAM_LOG))
    if fs.exists(marker):
        return True
    return bool(fs.exists(log)) and any(s.getPath().getName()[0].isdigit() for s in fs.listStatus(log))


def stream_version(spark: SparkSession, root: str, checkpoint: str) -> str:
    """The version folder under ``root`` of the stream with this checkpoint: the same one after every restart."""
    tag = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    fs, hpath = _fs_path(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    mine = [n for n in names if n.startswith(VERSION_PREFIX) and n.endswith(f"-{tag}")]
    return f"{root.rstrip('/')}/{mine[0]}" if mine else new_version(root, f"{time.time_ns():020d}-{tag}")


def _folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Name and path of every version folder under ``root``, complete or not, the oldest first."""
    fs, hpath = _fs_path(spark, root)
    found = {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()} if fs.exists(hpath) else {}
    return {name: found[name] for name in sorted(found) if name.startswith(VERSION_PREFIX)}


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """All complete version folders under ``root``, the oldest first."""
    return [path for path in _folders(spark, root).values() if is_complete(spark, path)]


def latest_complete(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The newest complete version folder under ``root``, optionally only of those named before ``before``."""
    paths = [path for name, path in _folders(spark, root).items() if before is None or name < f"{VERSION_PREFIX}{before}"]
    return next((path for path in reversed(paths) if is_complete(spark, path)), None)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a version folder whose parts were written one by one as complete."""
    fs, hpath = _fs_path(spark, f"{path}/{SUCCESS_MARKER}")
    fs.create(hpath).close()
