"""Approximate answers in one bounded-memory pass.

* distinct drives per vault day with an HLL sketch (exact while the
  sketch is still in its small-set mode, well past 100 drives);
* temperature quantiles per model with Spark's ``percentile_approx``;
* heavy-hitter models by failures with a Misra-Gries summary: every
  partition keeps at most ``counters`` models (pandas over Arrow
  batches), summaries are summed by model in one shuffle, and a final
  prune keeps the guarantee that each estimate is at most
  ``total / (counters + 1)`` below the true value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.functions.parsing import strict_bigint


def approx_drives_per_vault_day(readings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct drives per ``(date, vault_id)``.

    ``lg_config_k`` 12 gives a relative standard error near 1.6%; the
    estimate is never below 1 for a group that has rows.  Serial numbers
    get a prefix, as the sketch would leave out an empty one.
    """
    rows = readings.filter(F.col("date").isNotNull() & F.col("serial_number").isNotNull())
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "serial_number"), lg_config_k))
    return rows.groupBy("date", "vault_id").agg(F.greatest(est, F.lit(1)).cast("bigint").alias("approx_drives"))


def approx_temperature_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of temperature per model.

    The quantiles are values that occur in the data, with a rank error of
    at most ``1 / accuracy`` of the model's readings.
    """
    temp = strict_bigint("s194_temperature_c")
    rows = valid.select("model", temp.alias("t")).filter(F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("model").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "model", "readings", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


_SUMMARY_SCHEMA = "is_total boolean, model_is_null boolean, model string, weight bigint"


def _summarise(counters: int):
    """Per-partition Misra-Gries summary, self-contained so that it ships to
    Python workers by value."""

    def prune(counts: pd.Series) -> pd.Series:
        # Subtract the (counters+1)-th largest weight from all and drop the
        # weights that fall to zero or below.
        if len(counts) <= counters:
            return counts
        delta = counts.nlargest(counters + 1).iloc[-1]
        counts = counts - delta
        return counts[counts > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            key = list(zip(pdf["model"].isna(), pdf["model"].fillna("")))
            weights = pd.Series(pdf["failure"].astype("int64").to_numpy(), index=pd.MultiIndex.from_tuples(key))
            total += int(weights.sum())
            batch = weights.groupby(level=[0, 1]).sum()
            merged = batch if summary is None else summary.add(batch, fill_value=0)
            summary = prune(merged.astype("int64"))
        items = [] if summary is None else summary.items()
        rows = [(False, bool(n), None if n else m, int(w)) for (n, m), w in items]
        rows.append((True, False, None, total))
        yield pd.DataFrame(rows, columns=["is_total", "model_is_null", "model", "weight"])

    return run


def approx_top_failed_models(readings: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Models accounting for at least ``share`` of all failures, with estimates.

    Every model with at least ``share`` of the total appears, none with
    less than half of it, and each estimate is within ``error`` of the
    total below the true value.  Memory per task is bounded by the number
    of counters, ``ceil(1 / error)``, whatever the number of models.

    The per-partition summaries (at most ``counters + 1`` rows per
    partition) are checkpointed once; the total and the final prune
    amount are then read as two numbers, and the estimates are one
    filter over the merged summary.
    """
    counters = max(math.ceil(1.0 / error), math.ceil(2.0 / share))
    failed = readings.filter(F.col("failure") > 0).select("model", "failure")
    parts = failed.mapInPandas(_summarise(counters), _SUMMARY_SCHEMA).checkpoint(eager=True)
    total = parts.filter("is_total").agg(F.sum("weight")).first()[0] or 0
    merged = (
        parts.filter(~F.col("is_total"))
        .groupBy("model_is_null", "model")
        .agg(F.sum("weight").alias("weight"))
    )
    top = merged.orderBy(F.desc("weight")).limit(counters + 1).agg(F.count(F.lit(1)), F.min("weight")).first()
    delta = top[1] if top[0] > counters else 0
    est = (F.col("weight") - F.lit(delta)).cast("bigint")
    keep = (est >= F.lit((share - 1.0 / (counters + 1)) * total)) & (est > 0)
    return merged.filter(keep).select(
        F.when(~F.col("model_is_null"), F.col("model")).alias("model"), est.alias("est_failures")
    )
