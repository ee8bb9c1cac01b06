"""Preparation of landed readings: validation, conversion and quarantine.

Landed lines are read as text (see :data:`drivestats.schema.RAW_SCHEMA`)
and converted by name, never by position, so an extra or reordered
column cannot shift a value into the wrong field.

Two preparations exist:

* strict (:func:`clean_readings`): keeps a line only when its vault id is
  plain ASCII digits that fit an INT.  This drops the header lines that
  recur inside each landed file, and every other unusable vault id.
* lenient (:func:`project_readings`): keeps every line and turns
  unreadable values into NULL.

:func:`quarantine_invalid_readings` returns exactly the lines strict
preparation drops, with the reason, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.functions.parsing import WHITE_SPACE, plain_digits, reading_day, strict_bigint, strict_int
from drivestats.schema import READING_COLUMNS, SMART_COUNTERS


def reading_values(strict: bool = False) -> list[Column]:
    """The five curated columns as expressions over a landed line.

    With ``strict`` the line is known to be valid, so its vault id is plain
    digits and converts with a direct cast, without the lenient checks.
    """
    vault = F.col("vault_id").try_cast("int") if strict else strict_int("vault_id")
    return [
        reading_day("date").alias("date"),
        F.col("serial_number"),
        F.col("model"),
        strict_int("failure").alias("failure"),
        vault.alias("vault_id"),
    ]


def is_valid_line() -> Column:
    """Strict validity of a landed line: its vault id is plain digits within INT."""
    return F.col("vault_id").isNotNull() & plain_digits("vault_id")


def valid_lines(raw: DataFrame) -> DataFrame:
    """Landed lines kept by strict validation, all raw columns unchanged."""
    return raw.filter(is_valid_line())


def clean_readings(raw: DataFrame, *extra: str | Column) -> DataFrame:
    """Strict preparation of landed readings into the five curated columns.

    ``date`` is the day in the first 10 characters (NULL when they are not
    a real ``YYYY-MM-DD``), ``failure`` the trimmed signed integer or NULL,
    ``vault_id`` the integer value of its digits.  Repeated lines and
    re-sent readings are kept as they are.  ``extra`` appends further
    columns or expressions over the raw line (for example ``"source_file"``).
    """
    return valid_lines(raw).select(*reading_values(strict=True), *extra)


def project_readings(raw: DataFrame) -> DataFrame:
    """Lenient preparation: every line, the five columns selected by name.

    A recurring header line becomes ``(NULL, 'serial_number', 'model',
    NULL, NULL)``; ``-5`` and `` 1040`` read as numbers, ``1012.0`` and
    non-ASCII digits as NULL.  No line raises.
    """
    return raw.select(*reading_values())


def with_counters(df: DataFrame, counters: tuple[str, ...] = SMART_COUNTERS) -> DataFrame:
    """Replace raw health counter text by BIGINT values (NULL when unreadable)."""
    return df.withColumns({c: strict_bigint(c) for c in counters})


def is_header_line() -> Column:
    """True when each of the five reading fields equals its own column name."""
    cond = F.lit(True)
    for name in READING_COLUMNS:
        cond = cond & F.coalesce(F.col(name) == F.lit(name), F.lit(False))
    return cond


def quarantine_invalid_readings(raw: DataFrame) -> DataFrame:
    """Lines that strict preparation drops, with the reason.

    ``reason`` is ``header`` for an embedded header line and
    ``bad_vault_id`` otherwise.  Together with :func:`clean_readings`
    this accounts for every landed line exactly once.
    """
    return raw.filter(~is_valid_line()).select(
        "source_file",
        "line_no",
        F.when(is_header_line(), F.lit("header")).otherwise(F.lit("bad_vault_id")).alias("reason"),
        F.col("vault_id").alias("raw_vault_id"),
    )


# Expected-result SQL (DuckDB) for the two preparations and the quarantine, over
# a view ``drive_readings`` of the landed lines.  Other modules build on
# these fragments.
_DUCK_SPACE = " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE)


def duck_int(column: str, sql_type: str = "INTEGER") -> str:
    """DuckDB form of :func:`strict_int` / :func:`strict_bigint`."""
    trimmed = f"trim({column}, {_DUCK_SPACE})"
    return f"(CASE WHEN regexp_full_match({trimmed}, '-?[0-9]+') THEN TRY_CAST({trimmed} AS {sql_type}) END)"


DUCK_DAY = (
    "(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(substr(date, 1, 10) AS DATE) END)"
)
DUCK_VALID = (
    "coalesce(regexp_full_match(vault_id, '[0-9]+') AND TRY_CAST(vault_id AS INTEGER) IS NOT NULL, false)"
)
DUCK_READING_VALUES = (
    f"{DUCK_DAY} AS date, serial_number, model, {duck_int('failure')} AS failure, "
    f"{duck_int('vault_id')} AS vault_id"
)

CLEAN_READINGS_SQL = f"SELECT {DUCK_READING_VALUES} FROM drive_readings WHERE {DUCK_VALID}"

PROJECT_READINGS_SQL = f"SELECT {DUCK_READING_VALUES} FROM drive_readings"

QUARANTINE_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN coalesce(date = 'date' AND serial_number = 'serial_number' AND model = 'model'
                          AND failure = 'failure' AND vault_id = 'vault_id', false)
            THEN 'header' ELSE 'bad_vault_id' END AS reason,
       vault_id AS raw_vault_id
FROM drive_readings WHERE NOT {DUCK_VALID}
"""


def clean_with(*extra: str) -> str:
    """DuckDB strict preparation keeping extra raw columns (as text)."""
    cols = "".join(f", {c}" for c in extra)
    return f"SELECT {DUCK_READING_VALUES}{cols} FROM drive_readings WHERE {DUCK_VALID}"
