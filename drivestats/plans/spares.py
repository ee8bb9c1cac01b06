"""How many drives of each capacity will fail next week, and how many spares to stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.functions.poisson import poisson_covering
from drivestats.operators.fleet import capacity_days

WEEK = 7


def spare_drive_forecast(valid: DataFrame, confidence: float = 0.95, learn_days: int = 90) -> DataFrame:
    """Forecast the last week's failures per capacity from the days before it, next to what happened.

    A capacity is expected to fail at its own rate of the last
    ``learn_days`` days, on as many drive days as in the week before.  One
    failure at the fleet's rate is added to what it has shown, so a
    capacity with few drive days leans on the fleet.  A capacity that
    first reports in the forecast week has nothing to learn from and
    expects none.  ``spares`` covers the week's failures with probability
    ``confidence``.

    The readings are reduced to one row per capacity and day, which is
    checkpointed; the forecast works on that small table.
    """
    days = capacity_days(valid).groupBy("capacity_bytes", "date").agg(
        F.count(F.lit(1)).alias("drive_days"), F.sum("failed").alias("failures")).checkpoint()
    age = F.date_diff(F.lit(days.agg(F.max("date")).first()[0]), "date")
    learnt = (age >= WEEK) & (age < WEEK + learn_days)

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    failed, seen = days.agg(total("failures", learnt), total("drive_days", learnt)).first()
    rate = (F.col("failed") + 1) / (F.col("seen") + seen / failed) if failed else F.lit(0.0)
    return days.where(F.col("capacity_bytes").isNotNull()).groupBy("capacity_bytes").agg(
        total("failures", learnt).alias("failed"), total("drive_days", learnt).alias("seen"),
        total("drive_days", (age >= WEEK) & (age < 2 * WEEK)).alias("coming"),
        total("failures", age < WEEK).cast("bigint").alias("actual_failures"),
    ).withColumn("expected_failures", rate * F.col("coming")).select(
        "capacity_bytes", "expected_failures",
        poisson_covering(F.col("expected_failures"), confidence).alias("spares"), "actual_failures")
