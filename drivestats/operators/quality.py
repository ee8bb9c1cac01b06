"""Data-quality views of the landed readings: repeated drive days, late
arrivals, per-file validation counts and health-counter summaries.

These operators take *valid landed lines* (raw text columns, filtered by
:func:`drivestats.operators.prepare.valid_lines`) or the raw lines
themselves, because they look at fields the curated layout drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.functions.parsing import reading_day, strict_bigint, strict_int, trim_space
from drivestats.operators.prepare import DUCK_DAY, DUCK_VALID, duck_int, is_header_line, is_valid_line
from drivestats.schema import RAW_TEXT_COLUMNS, SMART_COUNTERS

_VALUE_COLUMNS = tuple(c for c in RAW_TEXT_COLUMNS if c != "source_file")


def repeated_readings(valid: DataFrame) -> DataFrame:
    """Drive days reported more than once.

    One aggregate by ``(date, serial_number)``: the row count, the set of
    distinct lines (``collect_set`` dedupes map-side, so copies of one line
    never pile up; the files are read from it), and the smallest and
    largest raw value tuple, which differ exactly when two rows differ in
    some field.
    """
    values = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    rows = valid.select(
        reading_day("date").alias("day"),
        "serial_number",
        "source_file",
        "line_no",
        strict_int("failure").alias("failure_value"),
        values.alias("values"),
    ).filter(F.col("day").isNotNull() & F.col("serial_number").isNotNull())
    per_day = rows.groupBy("day", "serial_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.struct("source_file", "line_no")).alias("lines"),
        F.min("values").alias("lo"),
        F.max("values").alias("hi"),
        F.max("failure_value").alias("failure_max"),
    )
    files = F.array_distinct(F.transform("lines", lambda line: line["source_file"]))
    return per_day.filter(F.col("rows") > 1).select(
        F.col("day").alias("date"),
        "serial_number",
        "rows",
        F.size("lines").cast("bigint").alias("distinct_lines"),
        F.size(files).cast("bigint").alias("files"),
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing"),
        "failure_max",
    )


def late_readings_by_day(valid: DataFrame) -> DataFrame:
    """Per reading day: files holding it, readings, and readings that came in
    a file later (by name) than the first file holding that day."""
    per_file = (
        valid.select(reading_day("date").alias("date"), "source_file")
        .filter(F.col("date").isNotNull())
        .groupBy("date", "source_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_file.groupBy("date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").alias("readings"),
        F.min(F.struct("source_file", "n")).alias("first"),
    )
    return per_day.select(
        "date", "files", "readings", (F.col("readings") - F.col("first.n")).alias("late_readings")
    )


def ingest_validation_report(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, kept rows, embedded headers, invalid vault ids,
    unreadable dates, missing failure flags and repeated lines."""
    valid = is_valid_line()
    header = ~valid & is_header_line()
    bad = ~valid & ~is_header_line()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(valid).alias("kept"),
        count_if(header).alias("headers"),
        count_if(bad).alias("bad_vault_id"),
        count_if(valid & reading_day("date").isNull()).alias("null_date"),
        count_if(valid & strict_int("failure").isNull()).alias("null_failure"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_lines"),
    )


def health_summary_by_model(valid: DataFrame) -> DataFrame:
    """Per model: readings, temperature average and maximum, average power-on
    hours and share of readings with reallocated sectors."""
    temp = strict_bigint("s194_temperature_c")
    hours = strict_bigint("s9_power_on_hours")
    realloc = strict_bigint("s5_reallocated_sectors")
    return valid.groupBy("model").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(temp).alias("avg_temperature"),
        F.max(temp).alias("max_temperature"),
        F.avg(hours).alias("avg_power_on_hours"),
        (F.sum(F.when(realloc > 0, 1).otherwise(0)) / F.nullif(F.count(realloc), F.lit(0))).alias("reallocated_share"),
    )


COVERAGE_ATTRIBUTES = ("capacity_bytes",) + SMART_COUNTERS


def attribute_coverage_by_model(valid: DataFrame) -> DataFrame:
    """Share of each model's readings that report each health counter.

    One aggregate computes every counter's coverage per model; the result
    is then unpivoted to one row per (model, attribute).
    """
    reported = {
        a: F.sum(F.when(trim_space(a).rlike(r"\A-?[0-9]+\z"), 1).otherwise(0)).cast("bigint").alias(a)
        for a in COVERAGE_ATTRIBUTES
    }
    wide = valid.groupBy("model").agg(F.count(F.lit(1)).alias("readings"), *reported.values())
    long = wide.unpivot(["model", "readings"], list(COVERAGE_ATTRIBUTES), "attribute", "reported")
    return long.select("model", "attribute", "readings", "reported", (F.col("reported") / F.col("readings")).alias("share"))


# Expected-result SQL (DuckDB) over a view ``drive_readings`` of the landed lines.
_VALID = f"valid AS (SELECT *, {DUCK_DAY} AS day FROM drive_readings WHERE {DUCK_VALID})"

REPEATED_READINGS_SQL = f"""WITH {_VALID}
SELECT day AS date, serial_number, count(*) AS rows,
       count(DISTINCT (source_file, line_no)) AS distinct_lines, count(DISTINCT source_file) AS files,
       count(DISTINCT ({", ".join(_VALUE_COLUMNS)})) > 1 AS differing,
       max({duck_int('failure')}) AS failure_max
FROM valid WHERE day IS NOT NULL AND serial_number IS NOT NULL
GROUP BY day, serial_number HAVING count(*) > 1"""

LATE_READINGS_BY_DAY_SQL = f"""WITH {_VALID},
d AS (SELECT day AS date, source_file FROM valid WHERE day IS NOT NULL),
f AS (SELECT date, min(source_file) AS first_file FROM d GROUP BY date)
SELECT date, count(DISTINCT source_file) AS files, count(*) AS readings,
       count(*) FILTER (WHERE source_file > first_file) AS late_readings
FROM d JOIN f USING (date) GROUP BY date"""

INGEST_VALIDATION_REPORT_SQL = f"""WITH r AS (
  SELECT *, {DUCK_VALID} AS ok,
         coalesce(date = 'date' AND serial_number = 'serial_number' AND model = 'model'
                  AND failure = 'failure' AND vault_id = 'vault_id', false) AS hdr
  FROM drive_readings)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE ok) AS kept,
       count(*) FILTER (WHERE NOT ok AND hdr) AS headers, count(*) FILTER (WHERE NOT ok AND NOT hdr) AS bad_vault_id,
       count(*) FILTER (WHERE ok AND {DUCK_DAY} IS NULL) AS null_date,
       count(*) FILTER (WHERE ok AND {duck_int('failure')} IS NULL) AS null_failure,
       count(*) - count(DISTINCT line_no) AS repeated_lines
FROM r GROUP BY source_file"""

HEALTH_SUMMARY_BY_MODEL_SQL = f"""WITH v AS (SELECT model, {duck_int('s194_temperature_c', 'BIGINT')} AS temp,
       {duck_int('s9_power_on_hours', 'BIGINT')} AS hours, {duck_int('s5_reallocated_sectors', 'BIGINT')} AS realloc
  FROM drive_readings WHERE {DUCK_VALID})
SELECT model, count(*) AS readings, avg(temp) AS avg_temperature, max(temp) AS max_temperature,
       avg(hours) AS avg_power_on_hours,
       count(*) FILTER (WHERE realloc > 0) / nullif(count(realloc), 0) AS reallocated_share
FROM v GROUP BY model"""

_REPORTED = " UNION ALL ".join(
    f"SELECT model, '{a}' AS attribute, regexp_full_match(trim({a}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '-?[0-9]+') AS ok FROM v"
    for a in COVERAGE_ATTRIBUTES
)

ATTRIBUTE_COVERAGE_BY_MODEL_SQL = f"""WITH v AS (SELECT * FROM drive_readings WHERE {DUCK_VALID}),
a AS ({_REPORTED})
SELECT model, attribute, count(*) AS readings, count(*) FILTER (WHERE coalesce(ok, false)) AS reported,
       count(*) FILTER (WHERE coalesce(ok, false)) / count(*) AS share
FROM a GROUP BY model, attribute"""
