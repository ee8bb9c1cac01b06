"""Queries over saved result collections: dashboard series and selectors,
de-duplication of append-mode copies, and ranking history.

Saved documents are the published rows of earlier runs, read back with
their schemas (:mod:`drivestats.schema`).  A filter here narrows what was
saved; it never re-ranks or recomputes.  For a selection, ``None`` means
all and an empty list means none; a NULL value matches only ``None``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestats.functions.lists import model_list, model_set_text


def _selected(column: str, values: Sequence | None) -> Column:
    if values is None:
        return F.lit(True)
    if len(values) == 0:
        return F.lit(False)
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def failure_series(
    saved_daily: DataFrame,
    vaults: Sequence[int] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Daily failure counts of the chosen vaults, as saved: ``(run_id, date, count)``.

    ``vault_id`` is not returned and nothing is summed, so one run may show
    a date several times.  ``start`` and ``end`` are inclusive days; with
    either given, documents without a date are left out.
    """
    cond = _selected("vault_id", vaults)
    day = F.to_date("date")
    if start is not None:
        cond = cond & F.coalesce(day >= F.lit(start).cast("date"), F.lit(False))
    if end is not None:
        cond = cond & F.coalesce(day <= F.lit(end).cast("date"), F.lit(False))
    return saved_daily.filter(cond).select("run_id", F.col("date").cast("timestamp_ntz").alias("date"), "count")


def daily_vault_options(saved_daily: DataFrame) -> DataFrame:
    """Distinct ``(run_id, vault_id)`` choices of the saved daily results."""
    return saved_daily.select("run_id", "vault_id").distinct()


def select_models(saved_models: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Saved model rankings narrowed to the chosen models (exact text)."""
    return saved_models.filter(_selected("model", models)).select("run_id", "model", "failures_count")


def model_options(saved_models: DataFrame) -> DataFrame:
    """Distinct ``(run_id, model)`` choices of the saved model rankings."""
    return saved_models.select("run_id", "model").distinct()


def select_vaults(
    saved_vaults: DataFrame,
    vaults: Sequence[int] | None = None,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """Saved vault rankings narrowed to chosen vaults listing any chosen model.

    The model list comes back as an array, split at every comma with empty
    pieces dropped; whole elements are matched.
    """
    listed = model_list(F.col("list_of_models"))
    cond = _selected("vault_id", vaults)
    if models is not None:
        if len(models) == 0:
            cond = F.lit(False)
        else:
            chosen = F.array(*[F.lit(m) for m in models])
            cond = cond & F.coalesce(F.arrays_overlap(listed, chosen), F.lit(False))
    return saved_vaults.filter(cond).select("run_id", "vault_id", "failures_count", listed.alias("models_list"))


def ranked_vault_options(saved_vaults: DataFrame) -> DataFrame:
    """Distinct ``(run_id, vault_id)`` choices of the saved vault rankings."""
    return saved_vaults.select("run_id", "vault_id").distinct()


def listed_models(saved_vaults: DataFrame) -> DataFrame:
    """Distinct ``(run_id, model)`` among the elements of saved model lists."""
    return (
        saved_vaults.select("run_id", F.explode(model_list(F.col("list_of_models"))).alias("model"))
        .distinct()
    )


def _value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "doc_id"]


def dedupe_documents(saved: DataFrame) -> DataFrame:
    """One document of each group of copies (equal in every field but
    ``doc_id``), keeping the smallest ``doc_id``.

    A single aggregate: copies collapse in each task before the shuffle,
    so a document written many times never gathers in one task.
    """
    values = _value_columns(saved)
    return saved.groupBy(*values).agg(F.min("doc_id").alias("doc_id")).select(*saved.columns)


def copies_removed(saved: DataFrame, collection: str) -> DataFrame:
    """Per run: documents, distinct documents and copies removed."""
    values = _value_columns(saved)
    per_doc = saved.groupBy(*values).agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("run_id").agg(
        F.sum("n").alias("documents"), F.count(F.lit(1)).alias("kept")
    ).select(
        F.lit(collection).alias("collection"),
        "run_id",
        "documents",
        "kept",
        (F.col("documents") - F.col("kept")).alias("removed"),
    )


def dedupe_report(saved_daily: DataFrame, saved_models: DataFrame, saved_vaults: DataFrame) -> DataFrame:
    """:func:`copies_removed` for the three collections, in one table."""
    return (
        copies_removed(saved_daily, "query_1")
        .unionByName(copies_removed(saved_models, "query_2_1"))
        .unionByName(copies_removed(saved_vaults, "query_2_2"))
    )


def latest_runs(runs: DataFrame, saved: DataFrame) -> DataFrame:
    """Per dataset label, its latest run (by start time, then run id) among
    runs with at least one saved document."""
    with_docs = runs.join(saved.select("run_id").distinct(), "run_id", "left_semi")
    latest = with_docs.groupBy("dataset_label").agg(F.max(F.struct("started_at", "run_id")).alias("last"))
    return latest.select("dataset_label", F.col("last.run_id").alias("run_id"))


def latest_vault_ranking(runs: DataFrame, saved_vaults: DataFrame) -> DataFrame:
    """For each dataset label, the saved vault ranking of its latest run,
    copies once, with the model list as a sorted set."""
    docs = saved_vaults.select("run_id", "vault_id", "failures_count", "list_of_models").distinct()
    return latest_runs(runs, saved_vaults).join(docs, "run_id").select(
        "dataset_label", "run_id", "vault_id", "failures_count",
        model_set_text(F.col("list_of_models")).alias("models"),
    )


def vault_rank_history(runs: DataFrame, saved_vaults: DataFrame) -> DataFrame:
    """Place of each vault in every saved vault ranking, with the run's time."""
    docs = saved_vaults.select("run_id", "vault_id", "failures_count").distinct()
    order = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("failures_count"), F.asc_nulls_first("vault_id"))
    return (
        docs.join(runs.select("run_id", "started_at", "dataset_label"), "run_id")
        .withColumn("position", F.rank().over(order))
        .select("dataset_label", "run_id", "started_at", "vault_id", "failures_count", "position")
    )


# Expected-result SQL (DuckDB) over views of the saved collections.
FAILURE_SERIES_SQL = "SELECT run_id, date, count FROM saved_daily_failures"

DAILY_VAULT_OPTIONS_SQL = "SELECT DISTINCT run_id, vault_id FROM saved_daily_failures"

SELECT_MODELS_SQL = "SELECT run_id, model, failures_count FROM saved_model_rankings"

MODEL_OPTIONS_SQL = "SELECT DISTINCT run_id, model FROM saved_model_rankings"

SELECT_VAULTS_SQL = """SELECT run_id, vault_id, failures_count,
       list_filter(string_split(list_of_models, ','), lambda m: m <> '') AS models_list
FROM saved_vault_rankings"""

RANKED_VAULT_OPTIONS_SQL = "SELECT DISTINCT run_id, vault_id FROM saved_vault_rankings"

LISTED_MODELS_SQL = """SELECT DISTINCT run_id, m AS model
FROM (SELECT run_id, unnest(string_split(list_of_models, ',')) AS m FROM saved_vault_rankings)
WHERE m <> ''"""

_COPIES = """SELECT '{name}' AS collection, run_id, CAST(sum(n) AS BIGINT) AS documents, count(*) AS kept, CAST(sum(n) - count(*) AS BIGINT) AS removed
FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY run_id"""

DEDUPE_SAVED_DOCUMENTS_SQL = " UNION ALL ".join(
    [
        _COPIES.format(name="query_1", cols="run_id, date, vault_id, count", table="saved_daily_failures"),
        _COPIES.format(name="query_2_1", cols="run_id, model, failures_count", table="saved_model_rankings"),
        _COPIES.format(
            name="query_2_2", cols="run_id, vault_id, failures_count, list_of_models", table="saved_vault_rankings"
        ),
    ]
)

LATEST_VAULT_RANKING_SQL = """WITH r AS (
  SELECT dataset_label, run_id, row_number() OVER (PARTITION BY dataset_label ORDER BY started_at DESC, run_id DESC) AS rn
  FROM result_runs WHERE run_id IN (SELECT run_id FROM saved_vault_rankings)),
d AS (SELECT DISTINCT run_id, vault_id, failures_count, list_of_models FROM saved_vault_rankings)
SELECT r.dataset_label, r.run_id, d.vault_id, d.failures_count,
       array_to_string(list_sort(list_distinct(list_filter(string_split(d.list_of_models, ','), lambda m: m <> ''))), ',') AS models
FROM r JOIN d USING (run_id) WHERE r.rn = 1"""

VAULT_RANK_HISTORY_SQL = """WITH d AS (SELECT DISTINCT run_id, vault_id, failures_count FROM saved_vault_rankings)
SELECT r.dataset_label, d.run_id, r.started_at, d.vault_id, d.failures_count,
       CAST(rank() OVER (PARTITION BY d.run_id ORDER BY d.failures_count DESC NULLS LAST, d.vault_id NULLS FIRST) AS INTEGER) AS position
FROM d JOIN result_runs r USING (run_id)"""
