"""Column names, schemas and result orders shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The five reading columns, in the order positional readers of a landed
# file rely on.
READING_COLUMNS = ("date", "serial_number", "model", "failure", "vault_id")

# Drive health counters carried by the landed files.
SMART_COUNTERS = (
    "s5_reallocated_sectors",
    "s9_power_on_hours",
    "s187_uncorrectable_errors",
    "s188_command_timeouts",
    "s194_temperature_c",
    "s197_pending_sectors",
    "s198_offline_uncorrectable",
    "s199_crc_errors",
)

# Every text column of a landed line, in file order.
RAW_TEXT_COLUMNS = READING_COLUMNS + ("capacity_bytes",) + SMART_COUNTERS + ("source_file",)

# Landed readings: every field is raw text, plus the line number in its file.
RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_TEXT_COLUMNS]
    + [T.StructField("line_no", T.LongType(), True)]
)

# Curated readings, the layout of the filtered CSV, Avro and Parquet copies.
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failure", T.IntegerType(), True),
        T.StructField("vault_id", T.IntegerType(), True),
    ]
)

# Results of the three failure queries.
DAILY_FAILURES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)
MODEL_RANKING_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("failures_count", T.LongType(), True),
    ]
)
VAULT_RANKING_SCHEMA = T.StructType(
    [
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("failures_count", T.LongType(), True),
        T.StructField("list_of_models", T.StringType(), True),
    ]
)

# Names under which the three results are published.
RESULT_NAMES = ("query_1", "query_2_1", "query_2_2")
RESULT_SCHEMAS = {
    "query_1": DAILY_FAILURES_SCHEMA,
    "query_2_1": MODEL_RANKING_SCHEMA,
    "query_2_2": VAULT_RANKING_SCHEMA,
}

# One row per past analysis run: what it read, how and where it wrote.
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
        T.StructField("dataset_label", T.StringType(), True),
        T.StructField("input_file", T.StringType(), True),
        T.StructField("api", T.StringType(), True),
        T.StructField("sink", T.StringType(), True),
        T.StructField("write_mode", T.StringType(), True),
    ]
)

# Saved document collections of earlier runs, as read back from a document store.
SAVED_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("date", T.TimestampNTZType(), True),
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)
SAVED_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failures_count", T.LongType(), True),
    ]
)
SAVED_VAULT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("failures_count", T.LongType(), True),
        T.StructField("list_of_models", T.StringType(), True),
    ]
)

# One published table holding the rows of all three results.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType(), False),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failures", T.LongType(), True),
        T.StructField("list_of_models", T.StringType(), True),
    ]
)
