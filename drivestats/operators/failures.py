"""The failure queries: daily vault failures and the model and vault rankings.

All of them take curated readings (the output of
:func:`drivestats.operators.prepare.clean_readings`, or a curated copy
read back from files) and count ``sum(failure)`` with SQL semantics: NULL
failures are ignored, every row counts (no de-duplication by drive), and
a group with only NULL failures has a NULL total.

Plan notes:

* every aggregate runs as partial plus final ``HashAggregate``, so a hot
  key (one model holds a large share of the rows) is pre-summed in each
  task before the shuffle and never lands whole in one task;
* the vault ranking computes totals and failed-model sets in **one**
  aggregate (no self-join, one scan, one shuffle); ``collect_set`` merges
  map-side and its size is bounded by the model catalogue, not the data;
* rankings are ``orderBy(...).limit(k)``, which Spark plans as
  ``TakeOrderedAndProject``: a per-task top-k and a k-row merge, no
  global sort.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.functions.lists import sorted_join
from drivestats.operators.prepare import CLEAN_READINGS_SQL

DEFAULT_COUNTS = (2, 3, 4)


def daily_vault_failures(readings: DataFrame, counts: Iterable[int] = DEFAULT_COUNTS) -> DataFrame:
    """Days and vaults whose failures total exactly one of ``counts``.

    Groups by ``(date, vault_id)`` (a NULL date is a group of its own) and
    keeps a group only when its total is in ``counts``; 5 or more is not
    "at least 4".  Ordered by count descending, then day and vault.

    When 0 is not a wanted count, rows with a zero or NULL failure cannot
    change whether a group qualifies, so they are dropped before the
    shuffle: failures are rare, and this shrinks the exchange to the
    failed rows.
    """
    wanted = sorted({int(c) for c in counts})
    rows = readings.select("date", "vault_id", "failure")
    if 0 not in wanted:
        rows = rows.filter(F.col("failure") != 0)
    return (
        rows.groupBy("date", "vault_id")
        .agg(F.sum("failure").alias("count"))
        .filter(F.col("count").isin(wanted))
        .orderBy(F.desc("count"), F.asc_nulls_first("date"), F.asc_nulls_first("vault_id"))
    )


def model_failure_totals(readings: DataFrame) -> DataFrame:
    """Total failures of every model, compared as exact text."""
    return readings.groupBy("model").agg(F.sum("failure").alias("failures_count"))


def top_failed_models(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` models with most failures; healthy models stay eligible.

    Ties are broken by model name (code point order), and the cut goes
    through ties, so exactly ``min(k, models)`` rows come back.
    """
    return (
        model_failure_totals(readings)
        .orderBy(F.desc_nulls_last("failures_count"), F.asc_nulls_first("model"))
        .limit(k)
    )


def _vault_aggregate(readings: DataFrame) -> DataFrame:
    failed = F.when(F.col("failure") > 0, 1).otherwise(0)
    models = readings.groupBy("vault_id", "model").agg(
        F.sum("failure").alias("failures"), F.max(failed).alias("failed")
    )
    return models.groupBy("vault_id").agg(
        F.sum("failures").alias("failures_count"),
        F.array_sort(F.collect_set(F.when((F.col("failed") > 0) & F.col("vault_id").isNotNull(), F.col("model")))).alias("failed_models"),
        F.max("failed").alias("has_failure"),
    )


def vault_failed_models(readings: DataFrame) -> DataFrame:
    """Every vault with its total failures and sorted distinct failed models."""
    return _vault_aggregate(readings).select(
        "vault_id",
        "failures_count",
        "failed_models",
        F.size("failed_models").alias("model_count"),
    )


def top_failed_vaults(readings: DataFrame, k: int = 10, include_healthy: bool = True) -> DataFrame:
    """The ``k`` vaults with most failures and the models that failed there.

    ``list_of_models`` is the sorted, comma-joined set of distinct models
    with a failure in the vault (``""`` when none, and for the NULL vault).  With
    ``include_healthy`` (the default) vaults without failures are
    eligible, as a left join of totals to model sets would give; without
    it only vaults with at least one failed reading rank, as an inner
    join would give.
    """
    agg = _vault_aggregate(readings)
    if not include_healthy:
        agg = agg.filter(F.col("vault_id").isNotNull() & (F.col("has_failure") == 1))
    return (
        agg.orderBy(F.desc_nulls_last("failures_count"), F.asc_nulls_first("vault_id"))
        .limit(k)
        .select("vault_id", "failures_count", sorted_join(F.col("failed_models")).alias("list_of_models"))
    )


def top_failed_vaults_failed_only(readings: DataFrame, k: int = 10) -> DataFrame:
    """Vault ranking restricted to vaults with at least one failure."""
    return top_failed_vaults(readings, k, include_healthy=False)


def daily_vault_totals(readings: DataFrame) -> DataFrame:
    """Failures, readings and distinct drives for every day and vault."""
    return readings.groupBy("date", "vault_id").agg(
        F.sum("failure").alias("failures"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("serial_number").alias("drives"),
    )


# Expected-result SQL (DuckDB) over a view ``drive_readings`` of the landed lines.
_CLEAN = f"WITH clean AS ({CLEAN_READINGS_SQL})"

DAILY_VAULT_FAILURES_SQL = f"""{_CLEAN}
SELECT date, vault_id, CAST(sum(failure) AS BIGINT) AS count
FROM clean GROUP BY date, vault_id HAVING sum(failure) IN (2, 3, 4)
ORDER BY 3 DESC, date NULLS FIRST, vault_id NULLS FIRST"""

MODEL_FAILURE_TOTALS_SQL = f"""{_CLEAN}
SELECT model, CAST(sum(failure) AS BIGINT) AS failures_count FROM clean GROUP BY model"""

TOP_FAILED_MODELS_SQL = f"""{_CLEAN}
SELECT model, CAST(sum(failure) AS BIGINT) AS failures_count
FROM clean GROUP BY model
ORDER BY 2 DESC NULLS LAST, model NULLS FIRST LIMIT 10"""

_VAULT_LIST = (
    "coalesce(string_agg(DISTINCT model, ',' ORDER BY model) FILTER (WHERE failure > 0 AND vault_id IS NOT NULL), '')"
)

TOP_FAILED_VAULTS_SQL = f"""{_CLEAN}
SELECT vault_id, CAST(sum(failure) AS BIGINT) AS failures_count, {_VAULT_LIST} AS list_of_models
FROM clean GROUP BY vault_id
ORDER BY 2 DESC NULLS LAST, vault_id NULLS FIRST LIMIT 10"""

TOP_FAILED_VAULTS_FAILED_ONLY_SQL = f"""{_CLEAN}
SELECT vault_id, CAST(sum(failure) AS BIGINT) AS failures_count, {_VAULT_LIST} AS list_of_models
FROM clean GROUP BY vault_id HAVING max(failure) > 0
ORDER BY 2 DESC NULLS LAST, vault_id NULLS FIRST LIMIT 10"""

VAULT_FAILED_MODELS_SQL = f"""{_CLEAN}
SELECT vault_id, CAST(sum(failure) AS BIGINT) AS failures_count,
       coalesce(list_sort(list(DISTINCT model) FILTER (WHERE failure > 0 AND model IS NOT NULL)), []::VARCHAR[]) AS failed_models,
       CAST(len(coalesce(list(DISTINCT model) FILTER (WHERE failure > 0 AND model IS NOT NULL), []::VARCHAR[])) AS INTEGER) AS model_count
FROM clean GROUP BY vault_id"""

DAILY_VAULT_TOTALS_SQL = f"""{_CLEAN}
SELECT date, vault_id, CAST(sum(failure) AS BIGINT) AS failures, count(*) AS readings,
       count(DISTINCT serial_number) AS drives
FROM clean GROUP BY date, vault_id"""
