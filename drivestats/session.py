"""Where jobs keep intermediate state.

Jobs that cut lineage, keep stream progress or stage files write under
the shared folder that the cluster names in ``spark.checkpoint.dir``.
That folder must be reachable from every executor (HDFS, S3, a shared
mount); a machine-local folder would lose state with its executor.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 250_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint
    folder already set on the context) and raises when neither is set,
    so that no job silently falls back to a local path.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/drivestats/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows`` rows, so that the memory of each stays the same as tables grow."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


@contextlib.contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached while a block reads it several times, then release it.

    Cached blocks lost with an executor are recomputed from lineage, so
    this only saves work; it never changes results.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()
