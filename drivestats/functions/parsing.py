"""Parsing of raw reading text into typed values.

All conversions are total: unreadable text becomes NULL instead of
raising, which matters because ANSI mode is on by default and a cast
that throws would fail the whole job on one dirty line.  Each check is
a plain regular expression followed by ``try_cast``, so everything stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from numeric fields: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def reading_day(c: str | Column) -> Column:
    """The calendar day in the first 10 characters, else NULL.

    Accepts ``YYYY-MM-DD`` followed by anything (a time of day, ``T...``),
    and rejects impossible days such as ``2026-02-30``.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DAY), head.try_cast("date"))


def plain_digits(c: str | Column) -> Column:
    """True when the text is ASCII digits only and fits an INT.

    No sign, space, dot or other script's digits; NULL text is false.
    ``\\A`` and ``\\z`` anchor the whole text, because ``$`` would also
    match before a trailing newline.
    """
    text = _col(c)
    return F.coalesce(text.rlike(_DIGITS) & text.try_cast("int").isNotNull(), F.lit(False))


def _strict(c: str | Column, type_name: str) -> Column:
    text = trim_space(c)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast(type_name))


def strict_int(c: str | Column) -> Column:
    """INT value of an optional minus sign and ASCII digits, trimmed; else NULL.

    ``try_cast`` alone is looser: it accepts ``+5`` and decimals, which a
    reading never holds.
    """
    return _strict(c, "int")


def strict_bigint(c: str | Column) -> Column:
    """BIGINT value under the same rule as :func:`strict_int`."""
    return _strict(c, "bigint")
