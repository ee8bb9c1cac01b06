"""Approximate queries meet their error bounds against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drivestats.operators import approx, prepare
from drivestats.tables import landed_readings


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_drives_within_bounds(spark, data_root, folder):
    clean = prepare.clean_readings(landed_readings(spark, f"{data_root}/{folder}"))
    est = approx.approx_drives_per_vault_day(clean)
    exact = (
        clean.filter(F.col("date").isNotNull() & F.col("serial_number").isNotNull())
        .groupBy("date", "vault_id")
        .agg(F.count_distinct("serial_number").alias("n"))
    )
    rows = exact.join(est, ["date", "vault_id"], "full").collect()
    assert all(r["n"] is not None and r["approx_drives"] is not None for r in rows)
    assert all(r["approx_drives"] == r["n"] for r in rows if r["n"] < 100)
    close = sum(1 for r in rows if abs(r["approx_drives"] - r["n"]) <= 0.05 * r["n"])
    assert close >= 0.95 * len(rows)
    assert all(r["approx_drives"] >= 1 for r in rows)
    if folder == "sf0.1":
        assert any(r["n"] >= 1000 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_temperature_quantiles_rank_error(spark, data_root, folder):
    valid = prepare.valid_lines(landed_readings(spark, f"{data_root}/{folder}"))
    got = {r["model"]: r for r in approx.approx_temperature_quantiles(valid).collect()}
    temps = (
        prepare.with_counters(valid, ("s194_temperature_c",))
        .select("model", F.col("s194_temperature_c").alias("t"))
        .filter(F.col("t").isNotNull())
        .toPandas()
    )
    for model, group in temps.groupby("model", dropna=False):
        key = None if isinstance(model, float) else model
        row = got[key]
        values = sorted(group["t"].tolist())
        n = len(values)
        assert row["readings"] == n
        for col, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[col]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (model, col)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_heavy_hitters_guarantees(spark, data_root, folder):
    clean = prepare.clean_readings(landed_readings(spark, f"{data_root}/{folder}"))
    failed = clean.filter(F.col("failure") > 0)
    exact = {r["model"]: r["n"] for r in failed.groupBy("model").agg(F.sum("failure").alias("n")).collect()}
    total = sum(exact.values())
    got = {r["model"]: r["est_failures"] for r in approx.approx_top_failed_models(clean).collect()}
    for model, n in exact.items():
        if n >= 0.01 * total:
            assert model in got
    for model, est in got.items():
        assert exact[model] >= 0.005 * total
        assert abs(exact[model] - est) <= 0.001 * total


def test_heavy_hitters_prune_with_few_counters(spark):
    # Made-up failures: one hot model and a long tail of single failures.
    rows = [("HOT", 1)] * 300 + [(f"T{i}", 1) for i in range(200)] + [(None, 1)] * 60
    df = spark.createDataFrame(rows, "model string, failure int").repartition(4)
    got = {r["model"]: r["est_failures"] for r in approx.approx_top_failed_models(df, share=0.1, error=0.05).collect()}
    total = 560
    assert set(got) == {"HOT", None}
    assert 300 - 0.05 * total <= got["HOT"] <= 300
    assert 60 - 0.05 * total <= got[None] <= 60
