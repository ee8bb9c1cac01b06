"""Per-drive views: lifecycle, reporting gaps, readings after failure,
counters before failure and Kaplan-Meier survival by model.

Every operator groups or windows by ``serial_number``.  A drive reports
at most once per day (plus rare repeats), so a drive's group is bounded
by the day span, and drives spread evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivestats.operators.prepare import CLEAN_READINGS_SQL, clean_with, duck_int

def _failed():
    return F.col("failure") == 1


def _dated_drives(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("serial_number").isNotNull() & F.col("date").isNotNull())


def failure_dates(readings: DataFrame) -> DataFrame:
    """Each failed drive with its earliest day having ``failure = 1``."""
    return (
        _dated_drives(readings)
        .filter(_failed())
        .groupBy("serial_number")
        .agg(F.min("date").alias("failure_date"))
    )


def drive_lifecycle(days: DataFrame) -> DataFrame:
    """Per drive: first and last day, days reported, failure day and vaults seen.

    ``days`` is the drive-day table.

    A drive's distinct days and vaults are bounded by the day span, so they
    are counted as set sizes in one aggregate (sets merge map-side), not
    as distinct aggregates, which would expand every row.
    """
    return (
        days.groupBy("serial_number")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.size(F.collect_set("date")).cast("bigint").alias("days_reported"),
            F.min(F.when(F.col("failed"), F.col("date"))).alias("failure_date"),
            F.size(F.collect_set("vault_id")).cast("bigint").alias("vaults"),
        )
        .select(
            "serial_number", "first_date", "last_date", "days_reported", "failure_date",
            F.col("failure_date").isNotNull().alias("failed"), "vaults",
        )
    )


def readings_after_failure(readings: DataFrame) -> DataFrame:
    """Readings a drive reported on days after its failure day.

    The failed drives are joined back to the readings on the drive id; the
    planner (with adaptive execution) broadcasts them when they turn out
    small at run time and shuffles otherwise.
    """
    rows = _dated_drives(readings)
    return (
        rows.join(failure_dates(readings), "serial_number")
        .filter(F.col("date") > F.col("failure_date"))
        .select("serial_number", "failure_date", "date", "model", "failure", "vault_id")
    )


def drive_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing days between a drive's first and last reported day."""
    days = _dated_drives(readings).select("serial_number", "date").distinct()
    prev = F.lag("date").over(Window.partitionBy("serial_number").orderBy("date"))
    return (
        days.withColumn("prev", prev)
        .filter(F.datediff("date", "prev") > 1)
        .select(
            "serial_number",
            F.date_add("prev", 1).alias("gap_start"),
            (F.datediff("date", "prev") - 1).cast("int").alias("gap_days"),
        )
    )


def pre_failure_trend(readings: DataFrame, days_before: int = 7) -> DataFrame:
    """Key error counters of each failed drive on its failure day and
    ``days_before`` days earlier (largest value that day, NULL if none).

    ``readings`` must carry the counters as numbers
    (:func:`drivestats.operators.prepare.with_counters`).  The readings are
    joined on ``(serial_number, date)`` to just the two wanted days of
    each failed drive, an equi-join whose key table is two rows per
    failure.
    """
    fd = failure_dates(readings)
    wanted = fd.select(
        "serial_number",
        "failure_date",
        F.explode(
            F.array(
                F.struct(F.col("failure_date").alias("date"), F.lit(True).alias("at_failure")),
                F.struct(F.date_sub("failure_date", days_before).alias("date"), F.lit(False).alias("at_failure")),
            )
        ).alias("day"),
    ).select("serial_number", "failure_date", "day.date", "day.at_failure")
    rows = _dated_drives(readings).join(wanted, ["serial_number", "date"])
    aggs = []
    for counter, short in (
        ("s5_reallocated_sectors", "s5"),
        ("s187_uncorrectable_errors", "s187"),
        ("s197_pending_sectors", "s197"),
    ):
        aggs.append(F.max(F.when(F.col("at_failure"), F.col(counter))).alias(f"{short}_at_failure"))
        aggs.append(F.max(F.when(~F.col("at_failure"), F.col(counter))).alias(f"{short}_7d_before"))
    return rows.groupBy("serial_number", "failure_date").agg(*aggs)


def drive_durations(readings: DataFrame) -> DataFrame:
    """Per drive: model on its first day, days from first day to exit, and
    whether it failed (exit is the first failure day, else the last day)."""
    first = F.min(F.struct(F.col("date"), F.col("model").isNull().alias("no_model"), F.col("model")))
    per_drive = _dated_drives(readings).groupBy("serial_number").agg(
        first.alias("first"),
        F.max("date").alias("last_date"),
        F.min(F.when(_failed(), F.col("date"))).alias("failure_date"),
    )
    entry = F.col("first.date")
    exit_day = F.coalesce(F.col("failure_date"), F.col("last_date"))
    return per_drive.select(
        "serial_number",
        F.col("first.model").alias("model"),
        F.datediff(exit_day, entry).cast("int").alias("t"),
        F.col("failure_date").isNotNull().alias("failed"),
    )


def survival_by_model(readings: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of drives by model over days since first seen.

    One row per model and day ``t`` from 0 to the model's longest duration:
    drives still at risk, failures that day, and the running product of
    ``1 - failures / at_risk``.  The per-model frame has one row per day,
    so the window work is bounded by the day span.
    """
    durations = drive_durations(readings)
    per_t = durations.groupBy("model", "t").agg(
        F.count(F.lit(1)).alias("exits"),
        F.sum(F.when(F.col("failed"), 1).otherwise(0)).cast("bigint").alias("failures"),
    )
    per_model = per_t.groupBy("model").agg(F.max("t").alias("max_t"), F.sum("exits").alias("drives"))
    grid = per_model.select("model", "drives", F.explode(F.sequence(F.lit(0), F.col("max_t"))).alias("t"))
    upto = Window.partitionBy("model").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    counts = per_t.withColumnRenamed("model", "m").withColumnRenamed("t", "u")
    on = grid["model"].eqNullSafe(counts["m"]) & (grid["t"] == counts["u"])
    curve = (
        grid.join(counts, on, "left")
        .drop("m", "u")
        .fillna(0, ["exits", "failures"])
        .withColumn("exited_before", F.sum("exits").over(upto) - F.col("exits"))
        .withColumn("at_risk", (F.col("drives") - F.col("exited_before")).cast("bigint"))
    )
    factor = F.when(F.col("at_risk") > 0, 1.0 - F.col("failures") / F.col("at_risk")).otherwise(1.0)
    return curve.select(
        "model", F.col("t").cast("int").alias("t"), "at_risk", F.col("failures").cast("bigint").alias("failures"),
        F.product(factor).over(upto).alias("survival"),
    )


# Expected-result SQL (DuckDB) over a view ``drive_readings`` of the landed lines.
_DATED = f"WITH clean AS ({CLEAN_READINGS_SQL}), dated AS (SELECT * FROM clean WHERE serial_number IS NOT NULL AND date IS NOT NULL)"

DRIVE_LIFECYCLE_SQL = f"""{_DATED}
SELECT serial_number, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_reported, min(date) FILTER (WHERE failure = 1) AS failure_date,
       (min(date) FILTER (WHERE failure = 1)) IS NOT NULL AS failed, count(DISTINCT vault_id) AS vaults
FROM dated GROUP BY serial_number"""

READINGS_AFTER_FAILURE_SQL = f"""{_DATED},
fd AS (SELECT serial_number, min(date) AS failure_date FROM dated WHERE failure = 1 GROUP BY serial_number)
SELECT d.serial_number, fd.failure_date, d.date, d.model, d.failure, d.vault_id
FROM dated d JOIN fd USING (serial_number) WHERE d.date > fd.failure_date"""

DRIVE_REPORTING_GAPS_SQL = f"""{_DATED},
days AS (SELECT DISTINCT serial_number, date FROM dated),
p AS (SELECT serial_number, date, lag(date) OVER (PARTITION BY serial_number ORDER BY date) AS prev FROM days)
SELECT serial_number, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(date - prev - 1 AS INTEGER) AS gap_days
FROM p WHERE date - prev > 1"""

_COUNTERS_DATED = (
    f"WITH raw AS ({clean_with('s5_reallocated_sectors AS s5t', 's187_uncorrectable_errors AS s187t', 's197_pending_sectors AS s197t')}), "
    f"dated AS (SELECT *, {duck_int('s5t', 'BIGINT')} AS s5, {duck_int('s187t', 'BIGINT')} AS s187, "
    f"{duck_int('s197t', 'BIGINT')} AS s197 FROM raw WHERE serial_number IS NOT NULL AND date IS NOT NULL)"
)

PRE_FAILURE_TREND_SQL = f"""{_COUNTERS_DATED},
fd AS (SELECT serial_number, min(date) AS failure_date FROM dated WHERE failure = 1 GROUP BY serial_number)
SELECT fd.serial_number, fd.failure_date,
  max(s5) FILTER (WHERE d.date = fd.failure_date) AS s5_at_failure,
  max(s5) FILTER (WHERE d.date = fd.failure_date - INTERVAL 7 DAY) AS s5_7d_before,
  max(s187) FILTER (WHERE d.date = fd.failure_date) AS s187_at_failure,
  max(s187) FILTER (WHERE d.date = fd.failure_date - INTERVAL 7 DAY) AS s187_7d_before,
  max(s197) FILTER (WHERE d.date = fd.failure_date) AS s197_at_failure,
  max(s197) FILTER (WHERE d.date = fd.failure_date - INTERVAL 7 DAY) AS s197_7d_before
FROM fd JOIN dated d USING (serial_number)
GROUP BY fd.serial_number, fd.failure_date"""

SURVIVAL_BY_MODEL_SQL = f"""WITH RECURSIVE {_DATED.removeprefix('WITH ')},
entry AS (SELECT serial_number, min(date) AS entry_date FROM dated GROUP BY serial_number),
drive AS (
  SELECT e.serial_number,
         (SELECT min(model) FROM dated x WHERE x.serial_number = e.serial_number AND x.date = e.entry_date) AS model,
         CAST(coalesce(min(d.date) FILTER (WHERE d.failure = 1), max(d.date)) - e.entry_date AS INTEGER) AS t,
         (min(d.date) FILTER (WHERE d.failure = 1)) IS NOT NULL AS failed
  FROM entry e JOIN dated d USING (serial_number) GROUP BY e.serial_number, e.entry_date),
grid AS (SELECT model, CAST(unnest(range(0, max(t) + 1)) AS INTEGER) AS t FROM drive GROUP BY model),
km AS (
  SELECT g.model, g.t,
         (SELECT count(*) FROM drive d WHERE d.model IS NOT DISTINCT FROM g.model AND d.t >= g.t) AS at_risk,
         (SELECT count(*) FROM drive d WHERE d.model IS NOT DISTINCT FROM g.model AND d.t = g.t AND d.failed) AS failures
  FROM grid g),
factors AS (
  SELECT model, t, at_risk, failures,
         CASE WHEN at_risk > 0 THEN 1.0::DOUBLE - CAST(failures AS DOUBLE) / at_risk ELSE 1.0::DOUBLE END AS factor
  FROM km),
curve AS (
  SELECT model, t, at_risk, failures, factor AS survival FROM factors WHERE t = 0
  UNION ALL
  SELECT f.model, f.t, f.at_risk, f.failures, c.survival * f.factor
  FROM curve c JOIN factors f ON f.model IS NOT DISTINCT FROM c.model AND f.t = c.t + 1)
SELECT model, t, at_risk, failures, survival FROM curve"""
