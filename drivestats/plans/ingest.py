"""Ingest of landed readings into the curated CSV, Avro and Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivestats.operators.prepare import clean_readings, quarantine_invalid_readings
from drivestats.plans.drive_days import add_landed
from drivestats.sources.files import load_dataset, write_table

CURATED_FILES = {"parquet": "filtered.parquet", "avro": "filtered.avro", "csv": "filtered.csv"}


def curated_paths(root: str) -> dict[str, str]:
    """Paths of the curated copies below ``root``, by format."""
    return {fmt: f"{root.rstrip('/')}/{name}" for fmt, name in CURATED_FILES.items()}


def quarantine_path(root: str) -> str:
    """Where :func:`ingest` writes the lines that validation drops."""
    return f"{root.rstrip('/')}/quarantine.parquet"


def drive_days_path(root: str) -> str:
    """Where :func:`ingest` keeps the drive-day table."""
    return f"{root.rstrip('/')}/drive_days"


def ingest(
    spark: SparkSession,
    raw: DataFrame,
    out_root: str,
    formats: tuple[str, ...] = ("parquet", "avro", "csv"),
    partition_by: tuple[str, ...] = (),
    with_drive_days: bool = False,
) -> DataFrame:
    """Validate landed readings and write the curated copies, replacing old ones.

    Parquet is written first, straight from the landed lines; the other
    formats are then written from the Parquet copy, so the raw text is
    parsed once and nothing needs to stay cached on executors.  The
    lines that validation drops go to ``quarantine.parquet`` beside the
    copies.  ``with_drive_days`` also writes the drive-day table, as
    ``drive_days``.  Returns the curated rows read back from Parquet.
    """
    paths = curated_paths(out_root)
    write_table(clean_readings(raw), paths["parquet"], partition_by=partition_by)
    write_table(quarantine_invalid_readings(raw), quarantine_path(out_root))
    curated = load_dataset(spark, paths["parquet"])
    for fmt in formats:
        if fmt != "parquet":
            write_table(curated, paths[fmt], partition_by=partition_by)
    if with_drive_days:
        add_landed(spark, raw, drive_days_path(out_root), anew=True)
    return curated
