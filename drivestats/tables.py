"""Named tables in a folder: ``<root>/<name>.parquet``.

The landed readings are read with the declared all-text schema, the
saved collections with their document schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.schema import (
    RAW_SCHEMA,
    RUNS_SCHEMA,
    SAVED_DAILY_SCHEMA,
    SAVED_MODEL_SCHEMA,
    SAVED_VAULT_SCHEMA,
)

READINGS = "drive_readings"
LANDED_FILES = "landed_files"
RUNS = "result_runs"
SAVED_DAILY = "saved_daily_failures"
SAVED_MODELS = "saved_model_rankings"
SAVED_VAULTS = "saved_vault_rankings"

_SCHEMAS = {
    READINGS: RAW_SCHEMA,
    RUNS: RUNS_SCHEMA,
    SAVED_DAILY: SAVED_DAILY_SCHEMA,
    SAVED_MODELS: SAVED_MODEL_SCHEMA,
    SAVED_VAULTS: SAVED_VAULT_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``, with its declared schema when known."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def with_arrival(raw: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """``raw`` with ``arrived_at`` of its file, NULL where ``arrivals`` has no time for it."""
    if arrivals is None:
        return raw.withColumn("arrived_at", F.lit(None).cast("timestamp"))
    return raw.join(arrivals.select("source_file", "arrived_at"), "source_file", "left")


def files_by_arrival(raw: DataFrame) -> list[str]:
    """Names of the landed files of :func:`with_arrival`, in the order they came; files without a time first."""
    files = raw.select("source_file", "arrived_at").distinct().orderBy(F.asc_nulls_first("arrived_at"), "source_file")
    return [r["source_file"] for r in files.collect()]


def landed_readings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, READINGS)
