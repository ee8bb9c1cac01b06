"""Physical plans: pruning, single scans, top-k, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from drivestats import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def nodes(text: str, name: str) -> int:
    """Operators named ``name`` in the detail section of a formatted plan."""
    return sum(1 for line in text.splitlines() if line.startswith("(") and line.split(") ", 1)[-1].startswith(name))


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


CORE = [
    "clean_readings", "daily_vault_failures", "top_failed_models", "top_failed_vaults", "daily_vault_totals",
    "model_failure_rates", "rolling_vault_failures_7d", "repeated_readings", "cross_check_paths",
    "reconcile_runs_by_dataset", "survival_by_model",
]


def test_core_queries_stay_in_the_jvm(spark, tables):
    for name in CORE:
        p = plan(getattr(jobs, name)(spark, tables))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in p, (name, node)


def test_daily_failures_reads_three_columns(spark, tables):
    text = formatted(jobs.daily_vault_failures(spark, tables))
    assert "ReadSchema: struct<date:string,failure:string,vault_id:string>" in text
    assert "PushedFilters: [IsNotNull(vault_id)]" in text
    assert nodes(text, "Exchange") == 2


def test_vault_ranking_is_one_scan_and_sums_by_model_first(spark, tables):
    text = formatted(jobs.top_failed_vaults(spark, tables))
    assert nodes(text, "Scan parquet") == 1
    assert "Join" not in text
    assert "TakeOrderedAndProject" in text
    # The second exchange moves one row per vault and model.
    assert nodes(text, "Exchange") == 2


def test_model_ranking_uses_top_k(spark, tables):
    text = formatted(jobs.top_failed_models(spark, tables))
    assert "TakeOrderedAndProject" in text and "Sort " not in text


def test_cross_check_reads_landed_lines_once(spark, tables):
    df = jobs.cross_check_paths(spark, tables)
    assert nodes(formatted(df), "Scan parquet") == 0
    assert df.count() > 0


def test_compare_formats_reads_each_copy_once(spark, tables):
    df = jobs.compare_input_formats(spark, tables)
    assert nodes(formatted(df), "Scan parquet") == 0
    assert df.count() == 12
