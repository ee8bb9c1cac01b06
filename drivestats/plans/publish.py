"""Compute the three results and publish them as CSV folders or documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.plans.results import materialized_aggregate, three_results
from drivestats.schema import RESULT_NAMES
from drivestats.operators.numbering import numbered
from drivestats.sources.documents import save_documents
from drivestats.sources.files import save_csv


def published_rows(q1: DataFrame, q21: DataFrame, q22: DataFrame) -> DataFrame:
    """The rows of the three results in one table, with each row's 1-based
    place in its result's order.

    Each result is sorted by range and numbered partition by partition.
    """
    def placed(df, name, order):
        return numbered(df, order, "position").withColumn("result", F.lit(name))

    a = placed(q1, "query_1", [F.desc("count"), F.asc_nulls_first("date"), F.asc_nulls_first("vault_id")])
    b = placed(q21, "query_2_1", [F.desc_nulls_last("failures_count"), F.asc_nulls_first("model")])
    c = placed(q22, "query_2_2", [F.desc_nulls_last("failures_count"), F.asc_nulls_first("vault_id")])
    cols = ["result", "position", "date", "vault_id", "model", "failures", "list_of_models"]
    return (
        a.select("result", "position", "date", "vault_id", F.lit(None).cast("string").alias("model"),
                 F.col("count").alias("failures"), F.lit(None).cast("string").alias("list_of_models"))
        .unionByName(b.select("result", "position", F.lit(None).cast("date").alias("date"),
                              F.lit(None).cast("int").alias("vault_id"), "model",
                              F.col("failures_count").alias("failures"),
                              F.lit(None).cast("string").alias("list_of_models")))
        .unionByName(c.select("result", "position", F.lit(None).cast("date").alias("date"), "vault_id",
                              F.lit(None).cast("string").alias("model"),
                              F.col("failures_count").alias("failures"), "list_of_models"))
        .select(*cols)
    )


def _publish(readings: DataFrame, write, k: int) -> DataFrame:
    results = three_results(materialized_aggregate(readings), k=k)
    for name, df in zip(RESULT_NAMES, results):
        write(name, df)
    return published_rows(*results)


def publish_files(readings: DataFrame, out_root: str, k: int = 10) -> DataFrame:
    """Write ``query_1``, ``query_2_1`` and ``query_2_2`` as headered CSV
    folders below ``out_root``, replacing earlier output.

    The three results share one aggregate, computed from one scan and
    checkpointed before the three folders are written.  Returns the
    published rows.
    """
    root = out_root.rstrip("/")
    return _publish(readings, lambda name, df: save_csv(df, f"{root}/{name}"), k)


def publish_documents(
    readings: DataFrame,
    out_root: str,
    mode: str = "overwrite",
    k: int = 10,
    database: str = "spark",
    backend: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Save the three results as document collections in ``mode``.

    ``backend`` and ``options`` say where
    (:func:`drivestats.sources.documents.save_documents`).
    """
    def save(name: str, df: DataFrame) -> None:
        save_documents(df, out_root, name, mode=mode, database=database, backend=backend, options=options)

    return _publish(readings, save, k)


# Expected-result SQL (DuckDB): the published rows over a view ``drive_readings``.
def _published_sql() -> str:
    from drivestats.operators.failures import (
        DAILY_VAULT_FAILURES_SQL,
        TOP_FAILED_MODELS_SQL,
        TOP_FAILED_VAULTS_SQL,
    )

    def body(sql: str) -> str:
        return sql.split("\n", 1)[1]

    clean = DAILY_VAULT_FAILURES_SQL.split("\n", 1)[0]
    return f"""{clean},
q1 AS ({body(DAILY_VAULT_FAILURES_SQL)}),
q21 AS ({body(TOP_FAILED_MODELS_SQL)}),
q22 AS ({body(TOP_FAILED_VAULTS_SQL)})
SELECT 'query_1' AS result,
       CAST(row_number() OVER (ORDER BY count DESC, date NULLS FIRST, vault_id NULLS FIRST) AS INTEGER) AS position,
       date, vault_id, CAST(NULL AS VARCHAR) AS model, count AS failures, CAST(NULL AS VARCHAR) AS list_of_models FROM q1
UNION ALL
SELECT 'query_2_1', CAST(row_number() OVER (ORDER BY failures_count DESC NULLS LAST, model NULLS FIRST) AS INTEGER),
       CAST(NULL AS DATE), CAST(NULL AS INTEGER), model, failures_count, CAST(NULL AS VARCHAR) FROM q21
UNION ALL
SELECT 'query_2_2', CAST(row_number() OVER (ORDER BY failures_count DESC NULLS LAST, vault_id NULLS FIRST) AS INTEGER),
       CAST(NULL AS DATE), vault_id, CAST(NULL AS VARCHAR), failures_count, list_of_models FROM q22"""


PUBLISHED_ROWS_SQL = _published_sql()
