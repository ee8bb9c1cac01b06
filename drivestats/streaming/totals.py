"""Running aggregates over streaming readings.

A stateful ``groupBy`` keeps the running values per key in Spark's state
store.  Each micro-batch emits the keys it changed (update mode), and
``foreachBatch`` appends them to ``<out>/batch_id=<n>``.  A batch run
again after a failure recomputes the same values from the same saved
state, so a repeated write only adds identical rows.  The current value
of a key is its value in the latest batch; :func:`latest` reads it back.

A long-running stream accumulates one small folder per batch.  Every run
therefore ends with :func:`compact`, which writes the current values as a
snapshot beside the batches.  :func:`latest` reads the newest complete
snapshot plus the batches after it, so reading stays proportional to the
keys, not to the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.functions.lists import sorted_join
from drivestats.operators.failures import DEFAULT_COUNTS
from drivestats.operators.prepare import clean_readings
from drivestats.streaming.source import landed_stream, run_until_caught_up


def maintain(stream: DataFrame, keys: list[str], aggs: list[Column], out: str, checkpoint: str) -> None:
    """Keep ``aggs`` by ``keys`` up to date in ``out`` until the stream has caught up.

    The current values are compacted after the stream has stopped.  If
    nothing has landed yet, ``out`` is a table without rows.
    """
    root = out.rstrip("/")
    spark, totals = stream.sparkSession, stream.groupBy(*keys).agg(*aggs)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{root}/batch_id={batch_id}")

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    fs, path = _folder(spark, root)
    if not fs.exists(path):
        spark.createDataFrame([], totals.schema).write.parquet(f"{root}/batch_id=-1")
    compact(spark, out, keys, [name for name in totals.columns if name not in keys])


def _folder(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it names it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _snapshot_root(out: str) -> str:
    return f"{out.rstrip('/')}_snapshots"


def _newest_snapshot(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """``(last batch covered, folder)`` of the newest complete snapshot."""
    jvm = spark.sparkContext._jvm
    fs, root = _folder(spark, _snapshot_root(out))
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        path = status.getPath()
        name = path.getName()
        if not name.startswith("upto=") or not fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            continue
        upto = int(name.split("=", 1)[1].rsplit("-", 1)[0])
        if best is None or upto > best[0]:
            best = (upto, path.toString())
    return best


def latest(spark: SparkSession, out: str, keys: list[str], values: list[str], upto: int | None = None) -> DataFrame:
    """The latest emitted values of every key, or those as of batch ``upto``."""
    rows = spark.read.parquet(out)
    if upto is not None:
        rows = rows.filter(F.col("batch_id") <= upto)
    snapshot = _newest_snapshot(spark, out)
    if snapshot is not None:
        covered, folder = snapshot
        base = spark.read.parquet(folder).withColumn("batch_id", F.lit(covered))
        rows = base.unionByName(rows.filter(F.col("batch_id") > covered).select(*base.columns))
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return last.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> str:
    """Write the current value of every key as a snapshot and return its folder.

    The snapshot covers every batch written so far.  It is written to a
    new folder and counts only once complete, so a stream may keep
    running meanwhile; batches are never removed by this.  Without
    batches since the newest snapshot, that one is returned.
    """
    rows = spark.read.parquet(out)
    covered = max(int(path.split("/batch_id=")[1].split("/")[0]) for path in rows.inputFiles())
    snapshot = _newest_snapshot(spark, out)
    if snapshot is not None and snapshot[0] >= covered:
        return snapshot[1]
    folder = f"{_snapshot_root(out)}/upto={covered}-{uuid.uuid4().hex[:12]}"
    latest(spark, out, keys, values, covered).write.mode("errorifexists").parquet(folder)
    return folder


def stream_daily_vault_failures(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    counts: Iterable[int] = DEFAULT_COUNTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Days and vaults with exactly one of ``counts`` failures, kept up to
    date as readings stream in; returns the current result.

    Running totals are kept for every day and vault, so a group leaves
    the result when later readings push it past the wanted counts.
    """
    wanted = sorted({int(c) for c in counts})
    rows = clean_readings(landed_stream(spark, landing, files_per_batch))
    if 0 not in wanted:
        rows = rows.filter(F.col("failure") != 0)
    maintain(rows, ["date", "vault_id"], [F.sum("failure").alias("count")], out, checkpoint)
    return latest(spark, out, ["date", "vault_id"], ["count"]).filter(F.col("count").isin(wanted))


def stream_model_failure_totals(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running failure totals per model; the ranking is their top k."""
    rows = clean_readings(landed_stream(spark, landing, files_per_batch))
    maintain(rows, ["model"], [F.sum("failure").alias("failures_count")], out, checkpoint)
    return latest(spark, out, ["model"], ["failures_count"])


def stream_vault_rankings(
    spark: SparkSession, landing: str, out: str, checkpoint: str, k: int = 10, files_per_batch: int | None = None
) -> DataFrame:
    """The top-``k`` vault ranking with failed model lists over streaming readings.

    State holds each vault's total and failed-model set (bounded by the
    model catalogue); the ranking is read from the latest values.
    """
    rows = clean_readings(landed_stream(spark, landing, files_per_batch))
    failed = F.col("failure") > 0
    aggs = [
        F.sum("failure").alias("failures_count"),
        F.collect_set(F.when(failed, F.col("model"))).alias("failed_models"),
    ]
    maintain(rows, ["vault_id"], aggs, out, checkpoint)
    current = latest(spark, out, ["vault_id"], ["failures_count", "failed_models"])
    return (
        current.orderBy(F.desc_nulls_last("failures_count"), F.asc_nulls_first("vault_id"))
        .limit(k)
        .select("vault_id", "failures_count", sorted_join(F.col("failed_models")).alias("list_of_models"))
    )

