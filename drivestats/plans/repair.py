"""Recover readings whose vault id is unreadable, from the drive's other readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivestats.functions.parsing import WHITE_SPACE, plain_digits, trim_space
from drivestats.operators.prepare import (
    CLEAN_READINGS_SQL, DUCK_DAY, QUARANTINE_SQL, clean_readings, duck_int, is_header_line, is_valid_line,
    quarantine_invalid_readings, reading_values)
from drivestats.plans.ingest import curated_paths, quarantine_path
from drivestats.schema import READING_COLUMNS
from drivestats.sources.files import write_table

DRIVE_DAY = ["serial_number", "date"]


def unreadable_vaults(raw: DataFrame) -> DataFrame:
    """Lines that strict preparation drops for their vault id; ``vault_id`` is set where only white space was in the way."""
    number = trim_space("vault_id")
    *values, _ = reading_values()
    return raw.where(~is_valid_line() & ~is_header_line()).select(
        "source_file", "line_no", F.col("vault_id").alias("raw_vault_id"), *values,
        F.when(plain_digits(number), number.try_cast("int")).alias("vault_id"))


def vaults_on(asked: DataFrame, readings: DataFrame) -> DataFrame:
    """The vault of each drive on the days ``asked`` for (``serial_number``, ``date``, no row twice).

    That is its vault on the latest day with readings up to then, or else
    on the earliest later one; NULL if it shows several vaults there.
    Only readings of drives in question are shuffled, and a drive's window
    has at most two rows per day.
    """
    known = readings.where("date IS NOT NULL").join(asked.select("serial_number").distinct(), "serial_number", "left_semi").groupBy(
        *DRIVE_DAY).agg(F.struct(F.min("vault_id").alias("low"), F.max("vault_id").alias("high")).alias("vaults"))
    days = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    drive = Window.partitionBy("serial_number").orderBy("date")
    until = F.last("vaults", ignorenulls=True).over(drive.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.first("vaults", ignorenulls=True).over(drive.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return days.withColumn("found", F.coalesce(until, later)).where("asked").select(
        *DRIVE_DAY, F.when(F.col("found.low") == F.col("found.high"), F.col("found.low")).alias("vault_id"))


def repaired_readings(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """``lines`` of :func:`unreadable_vaults` with the vaults that ``readings`` tell; no line is lost."""
    open_lines = F.col("vault_id").isNull() & F.col("date").isNotNull() & F.col("serial_number").isNotNull()
    asking = lines.where(open_lines).drop("vault_id")
    answers = vaults_on(asking.select(*DRIVE_DAY).distinct(), readings)
    return lines.where(~open_lines).unionByName(asking.join(answers, DRIVE_DAY, "left"))


def ingest_with_repairs(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Write the curated readings, repaired lines included, and return every line in question.

    Lines that stay without a vault go to the quarantine beside the
    curated copy, together with embedded headers.
    """
    root = out_root.rstrip("/")
    write_table(unreadable_vaults(raw), f"{root}/unreadable.parquet")
    lines = spark.read.parquet(f"{root}/unreadable.parquet")
    write_table(repaired_readings(lines, clean_readings(raw)), f"{root}/repaired.parquet")
    repaired = spark.read.parquet(f"{root}/repaired.parquet")
    curated = clean_readings(raw).unionByName(repaired.where("vault_id IS NOT NULL").select(*READING_COLUMNS))
    write_table(curated, curated_paths(root)["parquet"])
    left = repaired.where("vault_id IS NULL").select("source_file", "line_no", F.lit("bad_vault_id").alias("reason"), "raw_vault_id")
    write_table(quarantine_invalid_readings(raw).where("reason = 'header'").unionByName(left), quarantine_path(root))
    return repaired.select("source_file", "line_no", "raw_vault_id", *READING_COLUMNS)


# Expected-result SQL (DuckDB) over a view ``drive_readings`` of the landed lines.
_NUMBER = "trim(vault_id, " + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE) + ")"

REPAIRED_READINGS_SQL = f"""
WITH bad AS (
  SELECT source_file, line_no, vault_id AS raw_vault_id, {DUCK_DAY} AS date, serial_number, model, {duck_int('failure')} AS failure,
         CASE WHEN regexp_full_match({_NUMBER}, '[0-9]+') THEN TRY_CAST({_NUMBER} AS INTEGER) END AS own
  FROM drive_readings
  WHERE NOT coalesce(regexp_full_match(vault_id, '[0-9]+') AND TRY_CAST(vault_id AS INTEGER) IS NOT NULL, false)
    AND (source_file, line_no) IN (SELECT (source_file, line_no) FROM ({QUARANTINE_SQL}) WHERE reason = 'bad_vault_id')),
known AS (SELECT serial_number, date, min(vault_id) AS low, max(vault_id) AS high FROM ({CLEAN_READINGS_SQL})
          WHERE date IS NOT NULL AND serial_number IS NOT NULL GROUP BY ALL)
SELECT source_file, line_no, raw_vault_id, bad.date, bad.serial_number, model, failure,
       CASE WHEN own IS NOT NULL THEN own
            WHEN u.date IS NOT NULL THEN CASE WHEN u.low = u.high THEN u.low END
            WHEN l.low = l.high THEN l.low END AS vault_id
FROM bad ASOF LEFT JOIN known AS u ON bad.serial_number = u.serial_number AND bad.date >= u.date
         ASOF LEFT JOIN known AS l ON bad.serial_number = l.serial_number AND bad.date < l.date"""
