"""What drive days tell over time: the drive-day table, failure rates by
age, warning signs before failures, and revisions of reported totals.

Every query first reduces the readings to one row per drive day (or per
day, vault and arrival), so repeated and re-sent readings add nothing and
no window holds more than the days of one drive or the files of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivestats.operators.prepare import clean_readings, clean_with, duck_int, with_counters
from drivestats.schema import SMART_COUNTERS

ERROR_COUNTERS = tuple(c for c in SMART_COUNTERS if c not in ("s9_power_on_hours", "s194_temperature_c"))
HOURS_PER_YEAR = 8760
#: Days before a failure (or up to the last reading) in which signs count.
SIGN_DAYS = 7


def _known(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("date").isNotNull() & F.col("serial_number").isNotNull())


def _failed():
    return F.coalesce(F.max(F.col("failure") == 1), F.lit(False)).alias("failed")


def drive_day_table(readings: DataFrame) -> DataFrame:
    """One row per day, drive, model and vault, with a ``failed`` flag."""
    return _known(readings).groupBy("date", "serial_number", "model", "vault_id").agg(_failed())


def life_table_by_age(raw: DataFrame) -> DataFrame:
    """Failure rate and survival of each model by year of operating age.

    ``survival`` is NULL once a younger age of the model has no readings.
    """
    hours = F.when(F.col("s9_power_on_hours") >= 0, F.col("s9_power_on_hours"))
    days = _known(clean_readings(with_counters(raw), "s9_power_on_hours")).groupBy("date", "serial_number", "model").agg(
        F.max(hours).alias("hours"), _failed()).where(F.col("hours").isNotNull())
    ages = days.groupBy("model", F.floor(F.col("hours") / HOURS_PER_YEAR).cast("long").alias("age_years")).agg(
        F.count("*").alias("drive_days"), F.count_if("failed").alias("failures"))
    younger = Window.partitionBy("model").orderBy("age_years").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("failures") / F.col("drive_days") * 365
    whole = F.count("*").over(younger) == F.col("age_years") + 1
    return ages.select(
        "model", "age_years", "drive_days", "failures", (rate * 100).alias("afr_percent"),
        F.when(whole, F.exp(-F.sum(rate).over(younger))).alias("survival"))


def failure_warning_signs(raw: DataFrame) -> DataFrame:
    """How often each error counter is above zero shortly before failures, and on healthy drives."""
    days = _known(clean_readings(with_counters(raw), *ERROR_COUNTERS)).groupBy("serial_number", "date").agg(
        _failed(), *[F.max(c).alias(c) for c in ERROR_COUNTERS])
    drive = Window.partitionBy("serial_number")
    days = days.withColumn("failed_on", F.min(F.when(F.col("failed"), F.col("date"))).over(drive)).withColumn(
        "end", F.coalesce("failed_on", F.date_add(F.max("date").over(drive), 1)))
    drives = days.where((F.col("date") < F.col("end")) & (F.col("date") >= F.date_sub("end", SIGN_DAYS))).groupBy(
        "serial_number").agg(F.max(F.col("failed_on").isNotNull()).alias("failed"), *[F.max(c).alias(c) for c in ERROR_COUNTERS])
    drives = drives.withColumn("any", F.greatest(*ERROR_COUNTERS))

    def counts(name: str):
        value, failed = F.col(name), F.col("failed")
        return F.struct(
            F.lit(name).alias("attribute"),
            F.count_if(failed & value.isNotNull()).alias("failed_drives"),
            F.count_if(failed & (value > 0)).alias("failed_with_sign"),
            F.count_if(~failed & value.isNotNull()).alias("healthy_drives"),
            F.count_if(~failed & (value > 0)).alias("healthy_with_sign"))

    signs = drives.agg(F.array(*map(counts, [*ERROR_COUNTERS, "any"])).alias("signs")).select(F.inline("signs"))

    def share(kind: str):
        return F.try_divide(f"{kind}_with_sign", f"{kind}_drives").alias(f"{kind}_share")

    return signs.select("attribute", "failed_drives", "failed_with_sign", share("failed"),
                        "healthy_drives", "healthy_with_sign", share("healthy"))


def daily_failure_revisions(arrived: DataFrame) -> DataFrame:
    """Every version of each day's and vault's failure total, as files arrived.

    ``arrived`` holds landed lines with the ``arrived_at`` of their file.
    """
    steps = clean_readings(arrived, "arrived_at").where(F.col("date").isNotNull()).groupBy(
        "date", "vault_id", "arrived_at").agg(F.sum("failure").alias("more"))
    order = Window.partitionBy("date", "vault_id").orderBy(F.asc_nulls_first("arrived_at"))
    totals = steps.withColumn("failures", F.sum("more").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    changed = (F.row_number().over(order) == 1) | ~F.col("failures").eqNullSafe(F.lag("failures").over(order))
    versions = totals.withColumn("changed", changed).where("changed")
    return versions.select("date", "vault_id", "failures", F.col("arrived_at").alias("known_from"),
                           F.lead("arrived_at").over(order).alias("known_until"))


# Expected-result SQL (DuckDB) over views of the landed lines and files.
DRIVE_DAY_TABLE_SQL = f"""WITH c AS ({clean_with()})
SELECT date, serial_number, model, vault_id, coalesce(bool_or(failure = 1), false) AS failed
FROM c WHERE date IS NOT NULL AND serial_number IS NOT NULL GROUP BY ALL"""

LIFE_TABLE_BY_AGE_SQL = f"""WITH c AS ({clean_with(duck_int('s9_power_on_hours', 'BIGINT') + ' AS hours')}),
d AS (SELECT model, max(hours) FILTER (WHERE hours >= 0) AS hours, coalesce(bool_or(failure = 1), false) AS failed
      FROM c WHERE date IS NOT NULL AND serial_number IS NOT NULL GROUP BY model, date, serial_number),
a AS (SELECT model, hours // 8760 AS age_years, count(*) AS drive_days, count(*) FILTER (WHERE failed) AS failures
      FROM d WHERE hours IS NOT NULL GROUP BY ALL)
SELECT model, age_years, drive_days, failures, failures / drive_days * 36500 AS afr_percent,
       (SELECT CASE WHEN count(*) = a.age_years + 1 THEN exp(-sum(b.failures / b.drive_days * 365)) END
        FROM a b WHERE b.model IS NOT DISTINCT FROM a.model AND b.age_years <= a.age_years) AS survival
FROM a"""

_SIGN_VALUES = {c: duck_int(c, "BIGINT") for c in ERROR_COUNTERS}
_SIGN_VALUES["any"] = f"greatest({', '.join(_SIGN_VALUES.values())})"
_SIGN_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS attribute, serial_number, date, {value} AS value FROM v" for name, value in _SIGN_VALUES.items())
FAILURE_WARNING_SIGNS_SQL = f"""WITH v AS (SELECT * FROM ({clean_with(*ERROR_COUNTERS)})
           WHERE date IS NOT NULL AND serial_number IS NOT NULL),
w AS (SELECT serial_number, min(date) FILTER (WHERE failure = 1) AS failed_on, max(date) AS last FROM v GROUP BY 1),
s AS (SELECT attribute, serial_number, failed_on IS NOT NULL AS failed, max(value) AS value
      FROM ({_SIGN_ROWS}) JOIN w USING (serial_number)
      WHERE CASE WHEN failed_on IS NULL THEN date > last - 7 ELSE date < failed_on AND date >= failed_on - 7 END GROUP BY ALL),
n AS (SELECT attribute, count(value) FILTER (WHERE failed) AS fd, count(*) FILTER (WHERE failed AND value > 0) AS fs,
             count(value) FILTER (WHERE NOT failed) AS hd, count(*) FILTER (WHERE NOT failed AND value > 0) AS hs
      FROM s GROUP BY attribute)
SELECT attribute, fd AS failed_drives, fs AS failed_with_sign, fs / nullif(fd, 0) AS failed_share,
       hd AS healthy_drives, hs AS healthy_with_sign, hs / nullif(hd, 0) AS healthy_share FROM n"""

DAILY_FAILURE_REVISIONS_SQL = f"""WITH c AS ({clean_with('source_file')}),
k AS (SELECT date, vault_id, failure, arrived_at FROM c LEFT JOIN landed_files USING (source_file) WHERE date IS NOT NULL),
t AS (SELECT p.date, p.vault_id, p.arrived_at, CAST(sum(k.failure) AS BIGINT) AS failures
      FROM (SELECT DISTINCT date, vault_id, arrived_at FROM k) p JOIN k ON k.date = p.date AND k.vault_id = p.vault_id
       AND (k.arrived_at IS NULL OR k.arrived_at <= p.arrived_at) GROUP BY ALL),
u AS (SELECT *, row_number() OVER o AS n, lag(failures) OVER o AS old FROM t
      WINDOW o AS (PARTITION BY date, vault_id ORDER BY arrived_at NULLS FIRST))
SELECT date, vault_id, failures, arrived_at AS known_from,
       lead(arrived_at) OVER (PARTITION BY date, vault_id ORDER BY arrived_at NULLS FIRST) AS known_until
FROM u WHERE n = 1 OR failures IS DISTINCT FROM old"""
