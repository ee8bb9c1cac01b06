"""CSV line formatting with built-in expressions.

Spark's ``to_csv`` trims white space and escapes quotes with a
backslash by default; exported files here follow RFC 4180 instead and
keep every character of a field, because model names differ by a
trailing space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(c: Column) -> Column:
    """One CSV field: NULL and ``""`` give an empty field; a field with a
    comma, double quote or line break is quoted, inner quotes doubled."""
    text = c.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*cols: Column) -> Column:
    """Join several fields into one CSV line."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
