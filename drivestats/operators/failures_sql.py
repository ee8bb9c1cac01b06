"""An independent Spark SQL form of the failure queries.

These are written as SQL text over a temporary view, and the vault
ranking joins per-vault totals to per-vault failed-model sets the way a
hand-written query would: a left join keeps vaults without failures, an
inner join drops them.  They exist to check the fused DataFrame
operators in :mod:`drivestats.operators.failures` against a second,
differently planned implementation; for production use the fused forms,
which scan once and do not join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

_DAILY = """
SELECT date, vault_id, sum(failure) AS count
FROM {view} GROUP BY date, vault_id
HAVING sum(failure) IN (2, 3, 4)
ORDER BY count DESC, date ASC NULLS FIRST, vault_id ASC NULLS FIRST"""

_MODELS = """
SELECT model, sum(failure) AS failures_count
FROM {view} GROUP BY model
ORDER BY failures_count DESC NULLS LAST, model ASC NULLS FIRST
LIMIT {k}"""

_VAULTS = """
WITH totals AS (
  SELECT vault_id, sum(failure) AS failures_count FROM {view} GROUP BY vault_id),
models AS (
  SELECT vault_id, array_sort(collect_set(model)) AS failed_models
  FROM {view} WHERE failure > 0 GROUP BY vault_id)
SELECT t.vault_id, t.failures_count, concat_ws(',', m.failed_models) AS list_of_models
FROM totals t {join} JOIN models m ON t.vault_id = m.vault_id
ORDER BY t.failures_count DESC NULLS LAST, t.vault_id ASC NULLS FIRST
LIMIT {k}"""


def _run(readings: DataFrame, sql: str, **params) -> DataFrame:
    view = f"readings_{uuid.uuid4().hex[:12]}"
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(sql.format(view=view, **params))


def daily_vault_failures_sql(readings: DataFrame) -> DataFrame:
    return _run(readings, _DAILY)


def top_failed_models_sql(readings: DataFrame, k: int = 10) -> DataFrame:
    return _run(readings, _MODELS, k=int(k))


def top_vaults_left_join(readings: DataFrame, k: int = 10) -> DataFrame:
    """Vault ranking as totals LEFT JOIN failed-model sets: healthy vaults stay."""
    return _run(readings, _VAULTS, join="LEFT", k=int(k))


def top_vaults_inner_join(readings: DataFrame, k: int = 10) -> DataFrame:
    """Vault ranking as totals INNER JOIN failed-model sets: healthy vaults drop."""
    return _run(readings, _VAULTS, join="INNER", k=int(k))
