"""Reconciliation finds real differences and ignores harmless ones.

All saved documents built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from drivestats.operators import reconcile, saved
from drivestats.schema import SAVED_DAILY_SCHEMA, SAVED_MODEL_SCHEMA, SAVED_VAULT_SCHEMA
from drivestats.tables import RUNS, SAVED_DAILY, load_table

T = dt.datetime


def _daily(spark):
    # Made-up saved documents of two runs (1 and 2).
    return spark.createDataFrame(
        [
            ("a1", 1, T(2024, 1, 1), 10, 2), ("a2", 1, T(2024, 1, 2), 10, 3), ("a3", 1, T(2024, 1, 3), 11, 4),
            ("a4", 1, None, None, 2), ("a5", 1, T(2024, 1, 3), 11, 4),
            ("b1", 2, T(2024, 1, 1), 10, 2), ("b2", 2, T(2024, 1, 2), 10, 4), ("b3", 2, T(2024, 1, 4), 12, 2),
            ("b4", 2, None, None, 2),
        ],
        SAVED_DAILY_SCHEMA,
    )


def test_daily_statuses(spark):
    got = {
        (r["date"], r["vault_id"]): (r["left_count"], r["right_count"], r["status"])
        for r in reconcile.reconcile_daily_failures(_daily(spark), 1, 2).collect()
    }
    assert got == {
        (T(2024, 1, 1), 10): (2, 2, "match"),
        (T(2024, 1, 2), 10): (3, 4, "changed"),
        (T(2024, 1, 3), 11): (4, None, "left_only"),
        (T(2024, 1, 4), 12): (None, 2, "right_only"),
        (None, None): (2, 2, "match"),
    }


def test_text_dates_equal_timestamps(spark):
    left = _daily(spark).filter("run_id = 1")
    as_text = left.withColumn("date", F.date_format("date", "yyyy-MM-dd")).withColumn("run_id", F.lit(3).cast("long"))
    cmp = reconcile.compare_keyed(
        left.withColumn("date", reconcile.day_key(F.col("date"), left.schema["date"].dataType)),
        as_text.withColumn("date", reconcile.day_key(F.col("date"), as_text.schema["date"].dataType)),
        ["date", "vault_id"], F.col("count"),
    )
    assert {r["status"] for r in cmp.collect()} == {"match"}


def test_model_lists_compare_as_sets(spark):
    docs = spark.createDataFrame(
        [("a", 1, 5, 3, "A,B"), ("b", 2, 5, 3, "B,A"), ("c", 1, 6, 1, "A"), ("d", 2, 6, 1, "A,C"),
         ("e", 1, 7, 2, ""), ("f", 2, 7, 2, ""), ("g", 1, 8, 1, "A"), ("h", 1, 8, 2, "A"), ("i", 2, 8, 1, "A")],
        SAVED_VAULT_SCHEMA,
    )
    got = {r["vault_id"]: (r["left_models"], r["right_models"], r["status"])
           for r in reconcile.reconcile_vault_rankings(docs, 1, 2).collect()}
    assert got[5] == ("A,B", "A,B", "match")
    assert got[6][2] == "changed"
    assert got[7] == ("", "", "match")
    assert got[8][2] == "changed"


def test_model_rankings_null_counts_equal(spark):
    docs = spark.createDataFrame(
        [("a", 1, "model", None), ("b", 2, "model", None), ("c", 1, "X", 1), ("d", 2, "X", 2)], SAVED_MODEL_SCHEMA
    )
    got = {r["model"]: r["status"] for r in reconcile.reconcile_model_rankings(docs, 1, 2).collect()}
    assert got == {"model": "match", "X": "changed"}


def test_summary_reports_first_mismatch_in_result_order(spark):
    daily = _daily(spark)
    models = spark.createDataFrame([("m", 1, "X", 3)], SAVED_MODEL_SCHEMA).limit(0)
    vaults = spark.createDataFrame([("v", 1, 1, 3, "A")], SAVED_VAULT_SCHEMA).limit(0)
    rows = {r["collection"]: r for r in reconcile.reconcile_summary(daily, models, vaults, 1, 2).collect()}
    q1 = rows["query_1"]
    assert (q1["left_rows"], q1["right_rows"]) == (4, 4)
    assert (q1["matches"], q1["changed"], q1["left_only"], q1["right_only"]) == (2, 1, 1, 1)
    assert q1["first_mismatch"] == "2024-01-03|11"
    assert rows["query_2_1"]["first_mismatch"] is None


def test_runs_by_dataset_against_altered_copy(spark, tables):
    runs = load_table(spark, tables, RUNS)
    daily = load_table(spark, tables, SAVED_DAILY)
    refs = reconcile.reference_runs(runs)
    pair = refs.filter("run_id != reference_run_id").first()
    ref, other = pair["reference_run_id"], pair["run_id"]
    ref_docs = daily.filter(F.col("run_id") == ref)
    # Replace the compared run's daily documents by the reference's, one count changed.
    altered = ref_docs.withColumn("run_id", F.lit(other).cast("long"))
    first_doc = altered.orderBy("doc_id").first()["doc_id"]
    altered = altered.withColumn("count", F.when(F.col("doc_id") == first_doc, F.col("count") + 10).otherwise(F.col("count")))
    daily2 = daily.filter(F.col("run_id") != other).unionByName(altered)
    empty_models = spark.createDataFrame([], SAVED_MODEL_SCHEMA)
    empty_vaults = spark.createDataFrame([], SAVED_VAULT_SCHEMA)
    by_run = reconcile.reconcile_runs_by_dataset(runs, daily2, empty_models, empty_vaults)
    row = by_run.filter(F.col("run_id") == other).first()
    assert row["daily_mismatches"] == 1 and row["agrees"] is False


def test_selections_none_means_all_and_empty_means_none(spark):
    docs = spark.createDataFrame(
        [("a", 1, 5, 3, "QUILLON Q14T-E,B"), ("b", 1, None, 2, ""), ("c", 1, 6, 1, "QUILLON Q14T")],
        SAVED_VAULT_SCHEMA,
    )
    assert saved.select_vaults(docs).count() == 3
    assert saved.select_vaults(docs, vaults=[]).count() == 0
    assert saved.select_vaults(docs, models=[]).count() == 0
    got = saved.select_vaults(docs, models=["QUILLON Q14T"]).collect()
    assert [(r["vault_id"], r["models_list"]) for r in got] == [(6, ["QUILLON Q14T"])]
    assert saved.select_vaults(docs, vaults=[5]).count() == 1
    assert sorted(r["model"] for r in saved.listed_models(docs).collect()) == ["B", "QUILLON Q14T", "QUILLON Q14T-E"]


def test_failure_series_filters_without_summing(spark):
    daily = _daily(spark)
    assert saved.failure_series(daily).count() == 9
    assert saved.failure_series(daily, vaults=[11]).count() == 2
    assert saved.failure_series(daily, vaults=[]).count() == 0
    ranged = saved.failure_series(daily, start="2024-01-02", end="2024-01-03")
    assert sorted(r["count"] for r in ranged.collect()) == [3, 4, 4, 4]


def test_dedupe_keeps_smallest_doc_id(spark):
    daily = _daily(spark)
    kept = saved.dedupe_documents(daily)
    assert kept.count() == 8
    assert kept.filter("vault_id = 11").first()["doc_id"] == "a3"
    report = {(r["collection"], r["run_id"]): (r["documents"], r["kept"], r["removed"])
              for r in saved.copies_removed(daily, "query_1").collect()}
    assert report == {("query_1", 1): (5, 4, 1), ("query_1", 2): (4, 4, 0)}


def test_jobs_accept_chosen_runs(spark, tables):
    from drivestats import jobs

    runs = [r["run_id"] for r in load_table(spark, tables, RUNS).orderBy("run_id").limit(2).collect()]
    got = jobs.reconcile_model_rankings(spark, tables, left_run=runs[0], right_run=runs[0])
    assert {r["status"] for r in got.collect()} <= {"match", "changed"}
    summary = jobs.reconcile_summary(spark, tables, left_run=runs[0], right_run=runs[1]).collect()
    assert [r["collection"] for r in summary] == ["query_1", "query_2_1", "query_2_2"]


def test_reference_run_and_default_pair_rule(spark):
    from drivestats.schema import RUNS_SCHEMA

    runs = spark.createDataFrame(
        [
            (5, T(2024, 1, 3), "b", "filtered.parquet", "dataframe", "files", "overwrite"),
            (4, T(2024, 1, 1), "b", "filtered.csv", "rdd", "files", "overwrite"),
            (3, T(2024, 1, 2), "b", "filtered.parquet", "dataframe", "files", "overwrite"),
            (9, T(2024, 1, 1), "a", "filtered.avro", "rdd", "documents", "append"),
            (8, T(2024, 1, 1), "a", "dataset.csv", "rdd", "documents", "append"),
            (7, T(2024, 1, 5), "c", "filtered.parquet", "dataframe", "files", "overwrite"),
        ],
        RUNS_SCHEMA,
    )
    refs = {r["run_id"]: r["reference_run_id"] for r in reconcile.reference_runs(runs).collect()}
    # Label b prefers its earliest Parquet/DataFrame run; label a has none and takes its earliest run,
    # ties going to the smaller id.
    assert refs == {5: 3, 4: 3, 3: 3, 9: 8, 8: 8, 7: 7}
    assert reconcile.run_pair(runs) == (8, 9)
    assert reconcile.run_pair(runs.filter("dataset_label = 'c'")) is None
