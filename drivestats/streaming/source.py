"""Landed files as a stream, and running a stream until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from drivestats.schema import RAW_SCHEMA


#: Bytes of landed files that one micro-batch takes in, unless it is told a number of files.
BATCH_SIZE = 256 * 1024 * 1024


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed reading files (Parquet, all-text schema) as an unbounded stream.

    ``landing`` may be a folder or a glob such as ``<dir>/*``.  Files are
    taken in arrival order.  Each micro-batch has a fixed cost, so it takes
    as many files as make up :data:`BATCH_SIZE`, or at most
    ``max_files_per_trigger`` files if that is given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(RAW_SCHEMA).option(*limit).parquet(landing)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` on ``checkpoint``, process everything that has landed
    so far in as many micro-batches as it takes, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
