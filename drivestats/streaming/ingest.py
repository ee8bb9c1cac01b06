"""Continuous ingest of landed lines, dropping lines stored twice.

A line is identified by ``(source_file, line_no)``.  Each micro-batch:

1. brings stretches of lines of a file together and drops repeats among them;
2. drops lines already ingested, by an anti-join with the curated and
   quarantine tables, reading only the ``source_file`` partitions the
   batch touches, since a line id can only repeat within its own file;
   files that are new to both tables need no join;
3. appends valid lines to the curated table and invalid ones, with the
   reason, to the quarantine table, both partitioned by ``source_file``.

The tables themselves are the memory of seen lines, so state does not
grow in the state store, and a batch run again after a failure finds its
lines already written and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.operators.prepare import clean_readings, quarantine_invalid_readings
from drivestats.schema import READING_COLUMNS
from drivestats.session import persisted
from drivestats.streaming.source import landed_stream, run_until_caught_up

LINE_ID = ["source_file", "line_no"]
#: Lines of a file that are written together, so that a batch leaves few files.
STRETCH_LINES = 250_000
CURATED_COLUMNS = ["source_file", "line_no", "date", "serial_number", "model", "failure", "vault_id"]
CURATED_LINES_SCHEMA = (
    "source_file string, line_no bigint, date date, serial_number string, model string, failure int, vault_id int"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _seen(spark: SparkSession, roots: list[str], files: list[str]) -> DataFrame | None:
    seen = None
    for root in roots:
        if _exists(spark, root):
            ids = spark.read.parquet(root).filter(F.col("source_file").isin(files)).select(*LINE_ID)
            seen = ids if seen is None else seen.unionByName(ids)
    return seen


def ingest_batch(spark: SparkSession, batch: DataFrame, curated: str, quarantine: str) -> None:
    """Apply one micro-batch of landed lines to the curated and quarantine tables."""
    files = [r["source_file"] for r in batch.select("source_file").distinct().collect()]
    if not files:
        return
    lines = batch.select(*READING_COLUMNS, *LINE_ID)
    seen = _seen(spark, [curated, quarantine], files)
    if seen is not None and not seen.isEmpty():
        lines = lines.join(seen, LINE_ID, "left_anti")
    stretches = lines.withColumn("stretch", F.floor(F.col("line_no") / STRETCH_LINES)).repartition("source_file", "stretch")
    lines = stretches.dropDuplicates([*LINE_ID, "stretch"]).drop("stretch")
    with persisted(lines) as new_lines:
        good = clean_readings(new_lines, "source_file", "line_no").select(*CURATED_COLUMNS)
        good.write.mode("append").partitionBy("source_file").parquet(curated)
        quarantine_invalid_readings(new_lines).write.mode("append").partitionBy("source_file").parquet(quarantine)


def stream_ingest_dedup(
    spark: SparkSession, landing: str, curated: str, quarantine: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest everything landed so far and return the curated table."""
    stream = landed_stream(spark, landing, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, _: ingest_batch(spark, df, curated, quarantine))
    run_until_caught_up(writer, checkpoint)
    if not _exists(spark, curated):
        return spark.createDataFrame([], CURATED_LINES_SCHEMA)
    return spark.read.schema(CURATED_LINES_SCHEMA).parquet(curated).select(*CURATED_COLUMNS)


def _dedup_sql() -> str:
    from drivestats.operators.prepare import DUCK_READING_VALUES, DUCK_VALID

    return f"""SELECT DISTINCT source_file, line_no, {DUCK_READING_VALUES}
FROM drive_readings WHERE {DUCK_VALID}"""


# Expected-result SQL (DuckDB): the curated result over a view ``drive_readings``.
CURATED_LINES_SQL = _dedup_sql()
