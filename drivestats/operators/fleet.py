"""Fleet analytics over curated readings: daily summaries, failure rates,
running and rolling totals, per-vault rankings, spikes and model mix.

A *drive day* is a distinct ``(date, serial_number)`` pair: repeated
lines and re-sent readings do not add drive days.  Rates and anomalies
read the drive-day table that ingest keeps
(:mod:`drivestats.plans.drive_days`), as ``days``.

Windowed operators partition by vault or model and order by day.  They
run over per-day aggregates, so each window partition holds at most one
row per day, however large the vault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivestats.functions.parsing import strict_bigint
from drivestats.operators.prepare import CLEAN_READINGS_SQL, clean_with, duck_int

def _failed():
    return F.col("failure") == 1


def daily_fleet_summary(readings: DataFrame) -> DataFrame:
    """Per day: readings, reporting drives, failures, vaults and models."""
    return readings.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("serial_number").alias("drives"),
        F.sum("failure").alias("failures"),
        F.count_distinct("vault_id").alias("vaults"),
        F.count_distinct("model").alias("models"),
    )


def _drive_days(readings: DataFrame, key: str | object) -> DataFrame:
    """One row per (key, date, serial_number) with a failed-day flag."""
    return (
        readings.filter(F.col("date").isNotNull() & F.col("serial_number").isNotNull())
        .groupBy(key, "date", "serial_number")
        .agg(F.max(F.when(_failed(), 1).otherwise(0)).alias("failed"))
    )


def _rates(days: DataFrame, key: str) -> DataFrame:
    """Sums over the drive-day table, which counts every drive day of a model or vault once."""
    name = key.removesuffix("_id")
    return days.groupBy(key).agg(
        F.sum(f"{name}_days").alias("drive_days"), F.sum(f"{name}_failures").alias("failures"))


def model_failure_rates(days: DataFrame) -> DataFrame:
    """Drive days, failed drive days and annualised failure rate per model."""
    return _rates(days, "model").withColumn(
        "afr_percent", F.col("failures") / F.col("drive_days") * 365.0 * 100.0
    )


def model_afr_confidence(days: DataFrame, z: float = 1.96) -> DataFrame:
    """Annualised failure rate per model with a Poisson confidence interval.

    Failed drive days are treated as a Poisson count over the model's
    drive days; the bounds use Byar's approximation of the exact Poisson
    interval (``z`` 1.96 for 95%).  A model with few drive days gets a wide
    interval, so a high rate from a handful of failures is not over-read.
    Zero failures give a lower bound of 0.
    """
    f = F.col("failures").cast("double")

    def cube(x):
        return x * x * x

    lower = F.when(f > 0, f * cube(1.0 - 1.0 / (9.0 * f) - F.lit(z) / (3.0 * F.sqrt(f)))).otherwise(F.lit(0.0))
    g = f + 1.0
    upper = g * cube(1.0 - 1.0 / (9.0 * g) + F.lit(z) / (3.0 * F.sqrt(g)))
    scale = F.lit(365.0 * 100.0) / F.col("drive_days")
    return _rates(days, "model").select(
        "model",
        "drive_days",
        "failures",
        (f * scale).alias("afr_percent"),
        (lower * scale).alias("afr_low_percent"),
        (upper * scale).alias("afr_high_percent"),
    )


def vault_failure_rates(days: DataFrame) -> DataFrame:
    """Drive days, failed drive days and failures per 1000 drive days per vault."""
    return _rates(days, "vault_id").withColumn(
        "failures_per_1000", F.col("failures") * 1000.0 / F.col("drive_days")
    )


def capacity_days(raw_valid: DataFrame) -> DataFrame:
    """One row per capacity, day and drive, with ``failed`` 1 on failure days."""
    cap = strict_bigint("capacity_bytes")
    return _drive_days(raw_valid.withColumn("capacity_bytes", F.when(cap >= 0, cap)), "capacity_bytes")


def failures_by_capacity(raw_valid: DataFrame) -> DataFrame:
    """Drive days and failed drive days per drive capacity.

    ``raw_valid`` is curated readings that still carry the raw
    ``capacity_bytes`` text; negative or unreadable capacities form one
    NULL group.
    """
    return capacity_days(raw_valid).groupBy("capacity_bytes").agg(
        F.count(F.lit(1)).alias("drive_days"), F.sum("failed").cast("bigint").alias("failures"))


def drive_temperature_risk(valid: DataFrame, band_width: int = 5) -> DataFrame:
    """Failed drive days per 1000 drive days by model and temperature band.

    ``valid`` is curated readings carrying the raw temperature text
    (``s194_temperature_c``).  A drive day's temperature is its highest
    reading that day, and its band starts at the multiple of
    ``band_width`` below it; drive days without a readable temperature form
    the NULL band.  The drive days are de-duplicated in one aggregate keyed
    by drive, so a hot model spreads over tasks.
    """
    temp = strict_bigint("s194_temperature_c")
    days = (
        valid.filter(F.col("date").isNotNull() & F.col("serial_number").isNotNull())
        .groupBy("model", "date", "serial_number")
        .agg(F.max(temp).alias("temp"), F.max(F.when(_failed(), 1).otherwise(0)).alias("failed"))
    )
    band = (F.floor(F.col("temp") / band_width) * band_width).cast("bigint")
    return (
        days.withColumn("band_start_c", band)
        .groupBy("model", "band_start_c")
        .agg(F.count(F.lit(1)).alias("drive_days"), F.sum("failed").cast("bigint").alias("failures"))
        .withColumn("failures_per_1000", F.col("failures") * 1000.0 / F.col("drive_days"))
    )


def daily_failures_by_model(readings: DataFrame) -> DataFrame:
    """Failures and readings per day and model: the series behind trend charts."""
    return readings.groupBy("date", "model").agg(
        F.sum("failure").alias("failures"), F.count(F.lit(1)).alias("readings")
    )


def _daily(readings: DataFrame, key: str) -> DataFrame:
    return (
        readings.filter(F.col("date").isNotNull())
        .groupBy(key, "date")
        .agg(F.coalesce(F.sum("failure"), F.lit(0)).cast("bigint").alias("failures_day"))
    )


def rolling_vault_failures_7d(readings: DataFrame) -> DataFrame:
    """Per vault and day, failures over that day and the six calendar days before.

    A range frame over the day number counts missing days as 0 without
    materialising them.
    """
    daily = _daily(readings, "vault_id").withColumn("day_no", F.unix_date("date"))
    week = Window.partitionBy("vault_id").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select(
        "vault_id", "date", "failures_day", F.sum("failures_day").over(week).alias("failures_7d")
    )


def cumulative_model_failures(readings: DataFrame) -> DataFrame:
    """Running total of failures per model, by day."""
    running = Window.partitionBy("model").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return _daily(readings, "model").select(
        "model", "date", "failures_day", F.sum("failures_day").over(running).alias("cumulative_failures")
    )


def top_models_per_vault(readings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` models with most failures within each vault (ties by model name)."""
    per_pair = (
        readings.filter(F.col("model").isNotNull())
        .groupBy("vault_id", "model")
        .agg(F.sum("failure").alias("failures"))
        .filter(F.col("failures") > 0)
    )
    order = Window.partitionBy("vault_id").orderBy(F.desc("failures"), F.asc("model"))
    return (
        per_pair.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("vault_id", "rank", "model", "failures")
    )


def vault_failure_spikes(readings: DataFrame, factor: float = 3.0, minimum: int = 2) -> DataFrame:
    """Vault days with at least ``minimum`` failures and ``factor`` times the
    vault's mean daily failures (mean over the days the vault reported)."""
    daily = _daily(readings, "vault_id").withColumnRenamed("failures_day", "failures")
    mean = F.avg("failures").over(Window.partitionBy("vault_id"))
    return (
        daily.withColumn("vault_daily_mean", mean)
        .filter((F.col("failures") >= minimum) & (F.col("failures") >= factor * F.col("vault_daily_mean")))
        .select("vault_id", "date", "failures", "vault_daily_mean")
    )


def vault_failure_anomalies(days: DataFrame, min_failures: int = 2, min_z: float = 3.0) -> DataFrame:
    """Vault days with more failed drive days than their model mix predicts.

    Each model's daily failure probability is its failed drive days over
    its drive days across the whole fleet.  A vault day's expected
    failures are the sum, over its drive days, of their model's
    probability; a vault day is flagged when it has at least
    ``min_failures`` failed drive days and its excess over the
    expectation is at least ``min_z`` Poisson standard deviations.
    Unlike a multiple of the vault's own mean, this does not flag a vault
    only because it holds failure-prone models.

    The per-model rates are one row per model (the catalogue), joined to
    per-vault-day counts by model; both sides are aggregates, and the
    planner broadcasts the rates when they are small at run time.
    """
    failed = F.sum(F.col("failed").cast("int"))
    rates = days.groupBy("model").agg((failed / F.count(F.lit(1))).alias("rate"))
    per_model = days.groupBy("vault_id", "date", "model").agg(F.count(F.lit(1)).alias("drive_days"), failed.alias("failures"))
    joined = per_model.join(rates, per_model["model"].eqNullSafe(rates["model"])).drop(rates["model"])
    per_day = joined.groupBy("vault_id", "date").agg(
        F.sum("drive_days").alias("drive_days"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.sum(F.col("drive_days") * F.col("rate")).alias("expected"),
    )
    z = (F.col("failures") - F.col("expected")) / F.sqrt(F.col("expected"))
    return (
        per_day.withColumn("z_score", F.when(F.col("expected") > 0, z))
        .filter((F.col("failures") >= min_failures) & F.coalesce(F.col("z_score") >= min_z, F.col("expected") == 0))
        .select("vault_id", "date", "drive_days", "failures", "expected", "z_score")
    )


def failed_model_pairs(readings: DataFrame) -> DataFrame:
    """Pairs of different models that failed in the same vault on the same day.

    The pairs are formed from the *distinct* failed models of each vault
    day, so the work per vault day is bounded by the model catalogue,
    however many drives failed there.
    """
    failed = (
        readings.filter(F.col("date").isNotNull() & F.col("model").isNotNull() & (F.col("failure") > 0))
        .select("date", "vault_id", "model")
        .distinct()
    )
    a = failed.withColumnRenamed("model", "model_a")
    b = failed.withColumnRenamed("model", "model_b")
    return (
        a.join(b, ["date", "vault_id"])
        .filter(F.col("model_a") < F.col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(F.count(F.lit(1)).alias("vault_days"))
    )


def vault_model_mix(readings: DataFrame) -> DataFrame:
    """How each vault's distinct drives divide among models."""
    drives = readings.filter(F.col("serial_number").isNotNull()).select("vault_id", "model", "serial_number").distinct()
    per_pair = drives.groupBy("vault_id", "model").agg(F.count(F.lit(1)).alias("drives"))
    per_vault = drives.groupBy("vault_id").agg(F.count_distinct("serial_number").alias("vault_drives"))
    return per_pair.join(per_vault, "vault_id").select(
        "vault_id", "model", "drives", (F.col("drives") / F.col("vault_drives")).alias("share")
    )


# Expected-result SQL (DuckDB) over a view ``drive_readings`` of the landed lines.
_CLEAN = f"WITH clean AS ({CLEAN_READINGS_SQL})"

DAILY_FLEET_SUMMARY_SQL = f"""{_CLEAN}
SELECT date, count(*) AS readings, count(DISTINCT serial_number) AS drives,
       CAST(sum(failure) AS BIGINT) AS failures, count(DISTINCT vault_id) AS vaults,
       count(DISTINCT model) AS models
FROM clean GROUP BY date"""

_DRIVE_DAYS = """drive_days AS (
  SELECT {key}, date, serial_number, max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
  FROM {src} WHERE date IS NOT NULL AND serial_number IS NOT NULL
  GROUP BY {key}, date, serial_number)"""

MODEL_FAILURE_RATES_SQL = f"""{_CLEAN}, {_DRIVE_DAYS.format(key='model', src='clean')}
SELECT model, count(*) AS drive_days, CAST(sum(failed) AS BIGINT) AS failures,
       sum(failed) / count(*) * 365.0 * 100.0 AS afr_percent
FROM drive_days GROUP BY model"""

MODEL_AFR_CONFIDENCE_SQL = f"""{_CLEAN}, {_DRIVE_DAYS.format(key='model', src='clean')},
r AS (SELECT model, count(*) AS drive_days, CAST(sum(failed) AS BIGINT) AS failures FROM drive_days GROUP BY model),
x AS (SELECT model, drive_days, failures, CAST(failures AS DOUBLE) AS f, CAST(failures AS DOUBLE) + 1.0::DOUBLE AS g,
             36500.0::DOUBLE / drive_days AS scale FROM r),
y AS (SELECT *, 1.0::DOUBLE - 1.0::DOUBLE / (9.0::DOUBLE * f) - 1.96::DOUBLE / (3.0::DOUBLE * sqrt(f)) AS lo,
                1.0::DOUBLE - 1.0::DOUBLE / (9.0::DOUBLE * g) + 1.96::DOUBLE / (3.0::DOUBLE * sqrt(g)) AS hi FROM x)
SELECT model, drive_days, failures, f * scale AS afr_percent,
       (CASE WHEN f > 0 THEN f * (lo * lo * lo) ELSE 0.0::DOUBLE END) * scale AS afr_low_percent,
       (g * (hi * hi * hi)) * scale AS afr_high_percent
FROM y"""

VAULT_FAILURE_RATES_SQL = f"""{_CLEAN}, {_DRIVE_DAYS.format(key='vault_id', src='clean')}
SELECT vault_id, count(*) AS drive_days, CAST(sum(failed) AS BIGINT) AS failures,
       sum(failed) * 1000.0 / count(*) AS failures_per_1000
FROM drive_days GROUP BY vault_id"""

FAILURES_BY_CAPACITY_SQL = f"""WITH raw AS ({clean_with('capacity_bytes AS capacity_text')}),
cap AS (SELECT * EXCLUDE (capacity_text),
          CASE WHEN {duck_int('capacity_text', 'BIGINT')} >= 0 THEN {duck_int('capacity_text', 'BIGINT')} END AS capacity_bytes
        FROM raw),
{_DRIVE_DAYS.format(key='capacity_bytes', src='cap')}
SELECT capacity_bytes, count(*) AS drive_days, CAST(sum(failed) AS BIGINT) AS failures
FROM drive_days GROUP BY capacity_bytes"""

DRIVE_TEMPERATURE_RISK_SQL = f"""WITH raw AS ({clean_with('s194_temperature_c AS temp_text')}),
days AS (
  SELECT model, date, serial_number, max({duck_int('temp_text', 'BIGINT')}) AS temp,
         max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
  FROM raw WHERE date IS NOT NULL AND serial_number IS NOT NULL GROUP BY model, date, serial_number)
SELECT model, CAST(floor(temp / 5) * 5 AS BIGINT) AS band_start_c, count(*) AS drive_days,
       CAST(sum(failed) AS BIGINT) AS failures, sum(failed) * 1000.0 / count(*) AS failures_per_1000
FROM days GROUP BY model, CAST(floor(temp / 5) * 5 AS BIGINT)"""

DAILY_FAILURES_BY_MODEL_SQL = f"""{_CLEAN}
SELECT date, model, CAST(sum(failure) AS BIGINT) AS failures, count(*) AS readings
FROM clean GROUP BY date, model"""

_DAILY = """daily AS (
  SELECT {key}, date, CAST(coalesce(sum(failure), 0) AS BIGINT) AS failures_day
  FROM clean WHERE date IS NOT NULL GROUP BY {key}, date)"""

ROLLING_VAULT_FAILURES_7D_SQL = f"""{_CLEAN}, {_DAILY.format(key='vault_id')}
SELECT d.vault_id, d.date, d.failures_day,
       CAST((SELECT sum(e.failures_day) FROM daily e
             WHERE e.vault_id = d.vault_id AND e.date BETWEEN d.date - INTERVAL 6 DAY AND d.date) AS BIGINT)
         AS failures_7d
FROM daily d"""

CUMULATIVE_MODEL_FAILURES_SQL = f"""{_CLEAN}, {_DAILY.format(key='model')}
SELECT d.model, d.date, d.failures_day,
       CAST((SELECT sum(e.failures_day) FROM daily e
             WHERE e.model IS NOT DISTINCT FROM d.model AND e.date <= d.date) AS BIGINT) AS cumulative_failures
FROM daily d"""

TOP_MODELS_PER_VAULT_SQL = f"""{_CLEAN},
pairs AS (SELECT vault_id, model, CAST(sum(failure) AS BIGINT) AS failures
          FROM clean WHERE model IS NOT NULL GROUP BY vault_id, model HAVING sum(failure) > 0),
ranked AS (SELECT vault_id, CAST(row_number() OVER (PARTITION BY vault_id ORDER BY failures DESC, model) AS INTEGER) AS rank,
                  model, failures FROM pairs)
SELECT * FROM ranked WHERE rank <= 3"""

VAULT_FAILURE_SPIKES_SQL = f"""{_CLEAN}, {_DAILY.format(key='vault_id')},
m AS (SELECT vault_id, date, failures_day AS failures,
             avg(failures_day) OVER (PARTITION BY vault_id) AS vault_daily_mean FROM daily)
SELECT vault_id, date, failures, vault_daily_mean FROM m
WHERE failures >= 2 AND failures >= 3 * vault_daily_mean"""

VAULT_FAILURE_ANOMALIES_SQL = f"""{_CLEAN},
days AS (
  SELECT vault_id, model, date, serial_number, max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
  FROM clean WHERE date IS NOT NULL AND serial_number IS NOT NULL
  GROUP BY vault_id, model, date, serial_number),
rates AS (SELECT model, sum(failed) / count(*) AS rate FROM days GROUP BY model),
per_model AS (SELECT vault_id, date, model, count(*) AS drive_days, sum(failed) AS failures
              FROM days GROUP BY vault_id, date, model),
per_day AS (
  SELECT p.vault_id, p.date, sum(p.drive_days) AS drive_days, CAST(sum(p.failures) AS BIGINT) AS failures,
         sum(p.drive_days * r.rate) AS expected
  FROM per_model p JOIN rates r ON p.model IS NOT DISTINCT FROM r.model GROUP BY p.vault_id, p.date)
SELECT vault_id, date, CAST(drive_days AS BIGINT) AS drive_days, failures, expected,
       CASE WHEN expected > 0 THEN (failures - expected) / sqrt(expected) END AS z_score
FROM per_day
WHERE failures >= 2 AND coalesce((failures - expected) / sqrt(CASE WHEN expected > 0 THEN expected END) >= 3, expected = 0)"""

FAILED_MODEL_PAIRS_SQL = f"""{_CLEAN},
f AS (SELECT DISTINCT date, vault_id, model FROM clean
      WHERE date IS NOT NULL AND model IS NOT NULL AND failure > 0)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS vault_days
FROM f a JOIN f b ON a.date = b.date AND a.vault_id = b.vault_id AND a.model < b.model
GROUP BY 1, 2"""

VAULT_MODEL_MIX_SQL = f"""{_CLEAN},
d AS (SELECT DISTINCT vault_id, model, serial_number FROM clean WHERE serial_number IS NOT NULL),
v AS (SELECT vault_id, count(DISTINCT serial_number) AS n FROM d GROUP BY vault_id)
SELECT d.vault_id, d.model, count(*) AS drives, count(*) / any_value(v.n) AS share
FROM d JOIN v USING (vault_id) GROUP BY d.vault_id, d.model"""
