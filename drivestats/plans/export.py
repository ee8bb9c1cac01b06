"""Single-file exports of results for hand-off outside the cluster.

The lines of a result are numbered in result order by a distributed sort
and kept in the job folder, so the result is computed once.  One task then
writes them as one text file, which is what the hand-off asks for.  The
file's lines are returned as ``(line_no, line)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.functions.csvtext import csv_line
from drivestats.operators.numbering import numbered


#: What lines are sorted by: part of the file, most failures first, then the keys.
_ORDER = ("part", "less", "date", "vault_id", "model")


def _header(spark: SparkSession, text: str, part: int) -> DataFrame:
    return spark.range(1).select(F.lit(part).alias("part"), F.lit(text).alias("line"))


def _body(result: DataFrame, line: Column, part: int) -> DataFrame:
    failures = "count" if "count" in result.columns else "failures_count"
    keys = [c for c in ("date", "vault_id", "model") if c in result.columns]
    least = F.coalesce(-F.col(failures), F.lit(2**63 - 1)).alias("less")
    return result.select(F.lit(part).alias("part"), least, *keys, line.alias("line"))


def _write_lines(parts: list[DataFrame], path: str, mode: str) -> DataFrame:
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    order = [F.asc_nulls_first(c) for c in _ORDER if c in rows.columns]
    lines = numbered(rows, order, "line_no").select("line_no", "line")
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode(mode).text(path)
    return lines


def export_daily_failures_csv(spark: SparkSession, q1: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the daily result as one headered CSV file in result order.

    ``path`` is a folder that receives the single file; pass
    ``mode="overwrite"`` to replace an earlier export there.
    """
    line = csv_line(F.date_format("date", "yyyy-MM-dd"), F.col("vault_id"), F.col("count"))
    return _write_lines([_header(spark, "date,vault_id,count", 0), _body(q1, line, 1)], path, mode)


def export_ranking_report(
    spark: SparkSession, q21: DataFrame, q22: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write both rankings as one text file, each under its own header."""
    return _write_lines([
        _header(spark, "model,failures_count", 0),
        _body(q21, csv_line(F.col("model"), F.col("failures_count")), 1),
        _header(spark, "vault_id,failures_count,list_of_models", 2),
        _body(q22, csv_line(F.col("vault_id"), F.col("failures_count"), F.col("list_of_models")), 3),
    ], path, mode)


def _duck_field(x: str) -> str:
    text = f"CAST({x} AS VARCHAR)"
    return (
        f"coalesce(CASE WHEN regexp_matches({text}, '[,\"' || chr(13) || chr(10) || ']') "
        f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' ELSE {text} END, '')"
    )


def _export_sql() -> tuple[str, str]:
    from drivestats.operators.failures import DAILY_VAULT_FAILURES_SQL, TOP_FAILED_MODELS_SQL, TOP_FAILED_VAULTS_SQL

    clean = DAILY_VAULT_FAILURES_SQL.split("\n", 1)[0]

    def body(sql):
        return sql.split("\n", 1)[1]

    daily = f"""{clean}, q1 AS ({body(DAILY_VAULT_FAILURES_SQL)})
SELECT 1 AS line_no, 'date,vault_id,count' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY count DESC, date NULLS FIRST, vault_id NULLS FIRST) AS INTEGER),
       {_duck_field("strftime(date, '%Y-%m-%d')")} || ',' || {_duck_field('vault_id')} || ',' || {_duck_field('count')}
FROM q1"""
    report = f"""{clean}, q21 AS ({body(TOP_FAILED_MODELS_SQL)}), q22 AS ({body(TOP_FAILED_VAULTS_SQL)}),
m AS (SELECT row_number() OVER (ORDER BY failures_count DESC NULLS LAST, model NULLS FIRST) AS n,
             {_duck_field('model')} || ',' || {_duck_field('failures_count')} AS line FROM q21),
v AS (SELECT row_number() OVER (ORDER BY failures_count DESC NULLS LAST, vault_id NULLS FIRST) AS n,
             {_duck_field('vault_id')} || ',' || {_duck_field('failures_count')} || ',' || {_duck_field('list_of_models')} AS line FROM q22)
SELECT 1 AS line_no, 'model,failures_count' AS line
UNION ALL SELECT CAST(1 + n AS INTEGER), line FROM m
UNION ALL SELECT CAST(2 + (SELECT count(*) FROM m) AS INTEGER), 'vault_id,failures_count,list_of_models'
UNION ALL SELECT CAST(2 + (SELECT count(*) FROM m) + n AS INTEGER), line FROM v"""
    return daily, report


DAILY_FAILURES_CSV_SQL, RANKING_REPORT_SQL = _export_sql()
