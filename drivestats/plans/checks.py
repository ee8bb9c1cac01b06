"""Consistency checks: two preparations against each other, and every
input format against the Parquet copy.

Results are compared key by key with
:func:`drivestats.operators.reconcile.compare_keyed` on a text key and a
text value, the same for all three results:

* ``query_1``: key ``YYYY-MM-DD|vault_id``, value the count;
* ``query_2_1``: key the model, value the count;
* ``query_2_2``: key the vault id, value ``count|models`` with the models
  sorted, so lists compare as sets.

NULL parts are written ``NULL``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.functions.lists import model_set_text
from drivestats.operators.prepare import is_valid_line, reading_values
from drivestats.operators.reconcile import compare_keyed
from drivestats.plans.results import materialized_aggregate, three_results
from drivestats.schema import RESULT_NAMES
from drivestats.sources.files import load_dataset


def _t(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def keyed_results(q1: DataFrame, q21: DataFrame, q22: DataFrame) -> DataFrame:
    """The three results as ``(result, key_text, value)`` rows."""
    a = q1.select(
        F.lit("query_1").alias("result"),
        F.concat(F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("NULL")), F.lit("|"), _t(F.col("vault_id"))).alias("key_text"),
        _t(F.col("count")).alias("value"),
    )
    b = q21.select(F.lit("query_2_1").alias("result"), _t(F.col("model")).alias("key_text"), _t(F.col("failures_count")).alias("value"))
    c = q22.select(
        F.lit("query_2_2").alias("result"),
        _t(F.col("vault_id")).alias("key_text"),
        F.concat(_t(F.col("failures_count")), F.lit("|"), model_set_text(F.col("list_of_models"))).alias("value"),
    )
    return a.unionByName(b).unionByName(c)


def compare_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """``result, key_text, left_value, right_value, status`` for two keyed result sets."""
    cmp = compare_keyed(left, right, ["result", "key_text"], F.col("value"))
    return cmp.select("result", "key_text", "left_value", "right_value", "status")


def cross_check(raw: DataFrame, k: int = 10) -> DataFrame:
    """Every result after lenient and after strict preparation, compared.

    Left is lenient preparation with healthy vaults eligible; right is
    strict preparation with only failed vaults ranked.  Both come from one
    scan of the landed lines: the lenient conversion carries a validity
    flag, and one grouping-sets aggregate, checkpointed once, sums each
    side separately (a valid line has the same vault id under both
    preparations).
    """
    readings = raw.select(*reading_values(), is_valid_line().alias("valid"))
    agg = materialized_aggregate(readings, {"left": F.lit(True), "right": F.col("valid")})
    left = keyed_results(*three_results(agg, "left", k, include_healthy=True))
    right = keyed_results(*three_results(agg, "right", k, include_healthy=False))
    return compare_results(left, right)


def compare_sources(
    spark: SparkSession, inputs: Mapping[str, DataFrame | str], reference: str = "parquet", k: int = 10
) -> DataFrame:
    """Results over each input compared with those over the reference input.

    ``inputs`` maps a name to curated readings or to a path loaded by its
    file extension (an unknown extension raises, naming the supported
    formats).  One row per input and result: its row count, the
    reference's row count and the keys that do not match.  Each input is
    scanned once: its result aggregate is checkpointed, then all three
    results and comparisons read the checkpoint.
    """
    frames = {name: load_dataset(spark, src) if isinstance(src, str) else src for name, src in inputs.items()}
    aggs = {name: materialized_aggregate(df) for name, df in frames.items()}
    ref_keyed = keyed_results(*three_results(aggs[reference], k=k))
    names = spark.createDataFrame([(r,) for r in RESULT_NAMES], "result string")
    out = None
    for name, agg in aggs.items():
        cmp = compare_results(keyed_results(*three_results(agg, k=k)), ref_keyed)
        stats = cmp.groupBy("result").agg(
            F.sum(F.when(F.col("status") != "right_only", 1).otherwise(0)).alias("rows"),
            F.sum(F.when(F.col("status") != "left_only", 1).otherwise(0)).alias("reference_rows"),
            F.sum(F.when(F.col("status") != "match", 1).otherwise(0)).alias("mismatches"),
        )
        row = names.join(stats, "result", "left").select(
            F.lit(name).alias("input"),
            "result",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "reference_rows", "mismatches")],
        )
        out = row if out is None else out.unionByName(row)
    return out


# Expected-result SQL (DuckDB) over a view ``drive_readings`` of the landed lines.
def _sides_sql() -> tuple[str, str]:
    from drivestats.operators.failures import _VAULT_LIST
    from drivestats.operators.prepare import CLEAN_READINGS_SQL, PROJECT_READINGS_SQL

    def keyed(src: str, failed_only: bool) -> str:
        having = "HAVING max(failure) > 0 AND vault_id IS NOT NULL" if failed_only else ""
        return f"""
  SELECT 'query_1' AS result, coalesce(strftime(date, '%Y-%m-%d'), 'NULL') || '|' || coalesce(CAST(vault_id AS VARCHAR), 'NULL') AS key_text,
         CAST(CAST(sum(failure) AS BIGINT) AS VARCHAR) AS value
  FROM {src} GROUP BY date, vault_id HAVING sum(failure) IN (2, 3, 4)
  UNION ALL
  SELECT 'query_2_1', coalesce(model, 'NULL'), coalesce(CAST(CAST(f AS BIGINT) AS VARCHAR), 'NULL') FROM
    (SELECT model, sum(failure) AS f FROM {src} GROUP BY model ORDER BY f DESC NULLS LAST, model NULLS FIRST LIMIT 10)
  UNION ALL
  SELECT 'query_2_2', coalesce(CAST(vault_id AS VARCHAR), 'NULL'), coalesce(CAST(CAST(f AS BIGINT) AS VARCHAR), 'NULL') || '|' || m FROM
    (SELECT vault_id, sum(failure) AS f, {_VAULT_LIST} AS m
     FROM {src} GROUP BY vault_id {having} ORDER BY f DESC NULLS LAST, vault_id NULLS FIRST LIMIT 10)"""

    cross = f"""WITH lenient AS ({PROJECT_READINGS_SQL}), strict AS ({CLEAN_READINGS_SQL}),
l AS ({keyed('lenient', False)}), r AS ({keyed('strict', True)})
SELECT coalesce(l.result, r.result) AS result, coalesce(l.key_text, r.key_text) AS key_text,
       l.value AS left_value, r.value AS right_value,
       CASE WHEN r.value IS NULL THEN 'left_only' WHEN l.value IS NULL THEN 'right_only'
            WHEN l.value = r.value THEN 'match' ELSE 'changed' END AS status
FROM l FULL OUTER JOIN r ON l.result = r.result AND l.key_text = r.key_text"""
    compare = f"""WITH strict AS ({CLEAN_READINGS_SQL}), k AS ({keyed('strict', False)}),
n AS (SELECT result, count(*) AS c FROM k GROUP BY result),
results AS (SELECT * FROM (VALUES ('query_1'), ('query_2_1'), ('query_2_2')) t(result)),
inputs AS (SELECT * FROM (VALUES ('csv'), ('avro'), ('parquet'), ('raw')) t(input))
SELECT i.input, r.result, coalesce(n.c, 0) AS rows, coalesce(n.c, 0) AS reference_rows, CAST(0 AS BIGINT) AS mismatches
FROM inputs i CROSS JOIN results r LEFT JOIN n USING (result)"""
    return cross, compare


CROSS_CHECK_SQL, COMPARE_SOURCES_SQL = _sides_sql()
