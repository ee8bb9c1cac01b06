"""Drives that stopped reporting without a recorded failure, while readings stream in.

Each may be a failure that nobody counted.  The stream keeps one small
row per drive: its latest day, its vault on that day and whether it ever
failed.  The report is read from these rows, so a drive leaves it as soon
as a later row, however late, shows it reporting or failed.  All three
values are maxima, so repeated rows and the order of arrival change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.operators.prepare import clean_readings
from drivestats.streaming.source import landed_stream
from drivestats.streaming.totals import latest, maintain


def stream_silent_drives(
    spark: SparkSession, landing: str, out: str, checkpoint: str, min_days: int = 3, files_per_batch: int | None = None
) -> DataFrame:
    """Take in everything landed so far and return the drives that are silent for ``min_days`` or more."""
    rows = clean_readings(landed_stream(spark, landing, files_per_batch)).where(
        "date IS NOT NULL AND serial_number IS NOT NULL")
    aggs = [
        # The smallest vault wins on a drive's latest day.
        F.max(F.struct("date", (-F.col("vault_id")).alias("vault"))).alias("seen"),
        F.max(F.coalesce(F.col("failure") == 1, F.lit(False))).alias("failed"),
    ]
    maintain(rows, ["serial_number"], aggs, out, checkpoint)
    drives = latest(spark, out, ["serial_number"], ["seen", "failed"])
    today = F.lit(drives.agg(F.max("seen.date")).first()[0]).cast("date")
    return drives.where(~F.col("failed")).select(
        "serial_number", F.col("seen.date").alias("last_date"), (-F.col("seen.vault")).alias("vault_id"),
        F.date_diff(today, "seen.date").alias("silent_days")).where(F.col("silent_days") >= min_days)


# Expected-result SQL (DuckDB) with the default ``min_days`` over a view ``drive_readings``.
def _silent_drives_sql() -> str:
    from drivestats.operators.prepare import clean_with

    return f"""WITH c AS (SELECT * FROM ({clean_with()}) WHERE date IS NOT NULL AND serial_number IS NOT NULL),
last AS (SELECT serial_number, max(date) AS last_date FROM c GROUP BY 1 HAVING count(*) FILTER (failure = 1) = 0)
SELECT serial_number, last_date, min(vault_id) AS vault_id, ((SELECT max(date) FROM c) - last_date)::INT AS silent_days
FROM last JOIN c USING (serial_number) WHERE c.date = last_date AND last_date <= (SELECT max(date) FROM c) - 3
GROUP BY serial_number, last_date"""


SILENT_DRIVES_SQL = _silent_drives_sql()
