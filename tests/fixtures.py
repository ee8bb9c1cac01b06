"""Small landed tables built by the tests.

All rows here are made up for the tests: drive ids, models and vaults
are invented, and the dirty values imitate what upstream exports send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivestats.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS

# (date, serial_number, model, failure, vault_id) lines of one landed file,
# with a recurring header line and two invalid vault ids.
DIRTY_LINES = [
    ("2023-04-01T00:00:00.000000", "S01", "ALPHA", "1", "1000"),
    ("2023-04-01T00:00:00.000000", "S02", "BETA X", "1", "1000"),
    ("2023-04-01T00:00:00.000000", "S03", "GAMMA", "0", "1000"),
    ("2023-04-01T23:59:59.000000", "S04", "ALPHA", "1", "1001"),
    ("date", "serial_number", "model", "failure", "vault_id"),
    ("2023-04-02T00:00:00.000000", "S05", "BETA X", "1", "1001"),
    ("2023-04-02T12:00:00.000000", "S06", "BETA X", "1", "1001"),
    ("2023-04-02T23:59:59.000000", "S07", "ALPHA", "1", "1001"),
    ("2023-04-02T00:00:00.000000", "S08", "ALPHA2", "1", "1002"),
    ("2023-04-02T00:00:00.000000", "S09", "ALPHA2", "1", "1002"),
    ("2023-04-02T00:00:00.000000", "S10", "ALPHA2", "1", "1002"),
    ("2023-04-02T00:00:00.000000", "S11", "ALPHA2", "1", "1002"),
    ("2023-04-03T00:00:00.000000", "S12", "DELTA", "1", "1003"),
    ("2023-04-03T00:00:00.000000", "S13", "DELTA", "1", "1003"),
    ("2023-04-03T00:00:00.000000", "S14", "DELTA", "1", "1003"),
    ("2023-04-03T00:00:00.000000", "S15", "DELTA", "1", "1003"),
    ("2023-04-03T00:00:00.000000", "S16", "DELTA", "1", "1003"),
    ("2023-04-03T00:00:00.000000", "S17", "GAMMA", "0", "1004"),
    ("2023-04-03T00:00:00.000000", "S18", "ALPHA", "1", ""),
    ("2023-04-03T00:00:00.000000", "S19", "ALPHA", "1", "-5"),
]


def landed(spark: SparkSession, lines, source_file: str = "landed_a.csv", first_line: int = 2, extra=None) -> DataFrame:
    """A landed table from 5-field lines; other text columns are NULL unless
    ``extra`` maps a column to a list of values."""
    rows = []
    for i, line in enumerate(lines):
        values = dict(zip(("date", "serial_number", "model", "failure", "vault_id"), line))
        for col, vals in (extra or {}).items():
            values[col] = vals[i]
        values["source_file"] = source_file
        rows.append(tuple(values.get(c) for c in RAW_TEXT_COLUMNS) + (first_line + i,))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def dirty(spark: SparkSession) -> DataFrame:
    return landed(spark, DIRTY_LINES)
