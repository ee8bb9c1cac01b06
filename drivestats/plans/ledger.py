"""A ledger of each vault's working drives, from the curated table of drive days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivestats.plans.incremental import FINAL_TABLE_SQL
from drivestats.session import tasks_for

CHANGES = ["added", "failed", "removed"]


def vault_drive_ledger(curated: DataFrame) -> DataFrame:
    """Per day and vault with a change: drives added, failed and removed, and how many work at the end of the day.

    ``curated`` has one row per drive and day.  A drive works from its
    first day until it fails, or through its last day; on days without a
    row it stays where it was.  A move removes it from one vault and adds
    it to the other.  A drive that just stops reporting is removed on the
    day after, unless the table ends there.

    Drives are followed in one window each, bounded by the day span, in as
    many tasks as the rows need.  The running total then works on one row per
    day and vault.
    """
    rows, latest = curated.agg(F.count("*"), F.max("date")).first()
    curated = curated.repartition(tasks_for(curated.sparkSession, rows), "serial_number")
    drive = Window.partitionBy("serial_number").orderBy("date")
    failed = F.coalesce(F.col("failure") == 1, F.lit(False))
    days = curated.select(
        "date", "vault_id", failed.alias("failed"),
        F.coalesce(F.max(failed).over(drive.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("over"),
        F.lag("vault_id").over(drive).alias("before"),
        F.lead("date").over(drive).isNull().alias("last"),
    ).where("NOT over")
    enters = F.col("before").isNull() | (F.col("before") != F.col("vault_id"))

    def change(when, date, vault, name):
        return F.when(when, F.struct(date.alias("date"), vault.alias("vault_id"), F.lit(name).alias("change")))

    changes = F.array_compact(F.array(
        change(enters, F.col("date"), F.col("vault_id"), "added"),
        change(F.col("before") != F.col("vault_id"), F.col("date"), F.col("before"), "removed"),
        change(F.col("failed"), F.col("date"), F.col("vault_id"), "failed"),
        change(F.col("last") & ~F.col("failed"), F.date_add("date", 1), F.col("vault_id"), "removed"),
    ))
    counts = days.select(F.explode(changes).alias("c")).select("c.*").where(F.col("date") <= F.lit(latest)).groupBy(
        "date", "vault_id").agg(*[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
    so_far = Window.partitionBy("vault_id").orderBy("date")
    return counts.withColumn("drives", F.sum(F.col("added") - F.col("failed") - F.col("removed")).over(so_far))


# Expected-result SQL (DuckDB) over the views ``drive_readings`` and ``landed_files``.
VAULT_DRIVE_LEDGER_SQL = f"""
WITH t AS ({FINAL_TABLE_SQL}),
ends AS (SELECT serial_number, min(date) FILTER (failure = 1) AS failed_on, max(date) AS last_on FROM t GROUP BY 1),
w AS (SELECT t.*, failed_on, last_on, lag(vault_id) OVER (PARTITION BY serial_number ORDER BY date) AS before
      FROM t JOIN ends USING (serial_number) WHERE failed_on IS NULL OR date <= failed_on),
c AS (SELECT date, vault_id, 1 AS added, 0 AS failed, 0 AS removed FROM w WHERE before IS DISTINCT FROM vault_id
      UNION ALL SELECT date, before, 0, 0, 1 FROM w WHERE before <> vault_id
      UNION ALL SELECT date, vault_id, 0, 1, 0 FROM w WHERE date = failed_on
      UNION ALL SELECT date + 1, vault_id, 0, 0, 1 FROM w
                WHERE failed_on IS NULL AND date = last_on AND date < (SELECT max(date) FROM t)),
d AS (SELECT date, vault_id, sum(added)::BIGINT AS added, sum(failed)::BIGINT AS failed, sum(removed)::BIGINT AS removed
      FROM c GROUP BY ALL)
SELECT *, (sum(added - failed - removed) OVER (PARTITION BY vault_id ORDER BY date))::BIGINT AS drives FROM d"""
