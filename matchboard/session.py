"""Where jobs keep intermediate and published tables.

Jobs that write (snapshots, exports, checkpoints, streaming progress) default to
a folder under the cluster's shared ``spark.checkpoint.dir``, so the data
survives the loss of any executor. Where that is unset they use the warehouse
folder, which a cluster shares too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session was configured with, or one in its warehouse."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/matchboard/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in the block as soon as it ends.

    Otherwise they stay on the executors' disks until the driver's garbage is collected, and a job
    of many written tables holds the shuffles of all of them at once. The session's own setting
    is restored afterwards.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
