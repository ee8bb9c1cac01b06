"""The three published results computed from one scan.

``result_aggregate`` groups readings by three grouping sets at once,
``(date, vault_id)``, ``(model)`` and ``(vault_id)``, in a single
aggregate: one scan, one ``Expand``, partial aggregation in each task and
one shuffle.  It can carry several *sides* (named row conditions), so
that two preparations of the same scan, for example lenient and strict,
are computed side by side without reading the input twice.

The aggregate has one row per group, so it is small (days × vaults plus
models plus vaults) whatever the size of the readings; pipelines that
derive several results from it checkpoint it once
(:func:`materialized_aggregate`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.functions.lists import sorted_join
from drivestats.operators.failures import DEFAULT_COUNTS

# grouping_id() of each grouping set over the columns (date, vault_id, model).
DAILY_SET, MODEL_SET, VAULT_SET = 1, 6, 5


def result_aggregate(readings: DataFrame, sides: Mapping[str, Column] | None = None) -> DataFrame:
    """Per grouping set and side: failures, rows, failed models and a failure flag."""
    sides = dict(sides or {"all": F.lit(True)})
    failed = F.col("failure") > 0
    base, aggs = [], []
    for name, cond in sides.items():
        base += [
            F.sum(F.when(cond, F.col("failure"))).alias(f"{name}_failures"),
            F.sum(F.when(cond, 1).otherwise(0)).alias(f"{name}_rows"),
            F.max(F.when(cond & failed, 1).otherwise(0)).alias(f"{name}_failed"),
        ]
        aggs += [
            F.sum(f"{name}_failures").alias(f"{name}_failures"),
            F.sum(f"{name}_rows").alias(f"{name}_rows"),
            F.collect_set(F.when((F.col(f"{name}_failed") > 0) & F.col("vault_id").isNotNull(), F.col("model"))).alias(f"{name}_models"),
            F.max(f"{name}_failed").alias(f"{name}_failed"),
        ]
    # The readings are summed once; only the small table of sums is grouped three ways.
    return readings.groupBy("date", "vault_id", "model").agg(*base).groupingSets(
        [["date", "vault_id"], ["model"], ["vault_id"]], "date", "vault_id", "model"
    ).agg(*aggs, F.grouping_id().alias("gid"))


def materialized_aggregate(readings: DataFrame, sides: Mapping[str, Column] | None = None) -> DataFrame:
    """:func:`result_aggregate`, computed now and checkpointed to the shared folder.

    Each result reads only some of the aggregate's columns, so Catalyst
    would prune the aggregate differently per result and scan the input
    once per result.  Checkpointing the (small) aggregate computes it from
    one scan and keeps it on shared storage, where it survives the loss of
    executors.
    """
    return result_aggregate(readings, sides).checkpoint(eager=True)


def _side_rows(agg: DataFrame, gid: int, side: str) -> DataFrame:
    return agg.filter((F.col("gid") == gid) & (F.col(f"{side}_rows") > 0))


def daily_result(agg: DataFrame, side: str = "all", counts: Iterable[int] = DEFAULT_COUNTS) -> DataFrame:
    wanted = sorted({int(c) for c in counts})
    return (
        _side_rows(agg, DAILY_SET, side)
        .select("date", "vault_id", F.col(f"{side}_failures").alias("count"))
        .filter(F.col("count").isin(wanted))
        .orderBy(F.desc("count"), F.asc_nulls_first("date"), F.asc_nulls_first("vault_id"))
    )


def model_result(agg: DataFrame, side: str = "all", k: int = 10) -> DataFrame:
    return (
        _side_rows(agg, MODEL_SET, side)
        .select("model", F.col(f"{side}_failures").alias("failures_count"))
        .orderBy(F.desc_nulls_last("failures_count"), F.asc_nulls_first("model"))
        .limit(k)
    )


def vault_result(agg: DataFrame, side: str = "all", k: int = 10, include_healthy: bool = True) -> DataFrame:
    rows = _side_rows(agg, VAULT_SET, side)
    if not include_healthy:
        rows = rows.filter(F.col("vault_id").isNotNull() & (F.col(f"{side}_failed") == 1))
    return (
        rows.select("vault_id", F.col(f"{side}_failures").alias("failures_count"), F.col(f"{side}_models").alias("m"))
        .orderBy(F.desc_nulls_last("failures_count"), F.asc_nulls_first("vault_id"))
        .limit(k)
        .select("vault_id", "failures_count", sorted_join(F.col("m")).alias("list_of_models"))
    )


def three_results(agg: DataFrame, side: str = "all", k: int = 10, include_healthy: bool = True):
    """``(query_1, query_2_1, query_2_2)`` of one side of the aggregate."""
    return daily_result(agg, side), model_result(agg, side, k), vault_result(agg, side, k, include_healthy)
