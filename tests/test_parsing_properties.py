"""Parsing rules against a plain-Python statement of the same rules, on
generated text (digits, signs, spaces, other scripts' digits, dates)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from drivestats.functions import parsing

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
WHITE = " \t\n\r\f\v"


def expected_int(text):
    if text is None:
        return None
    t = text.strip(WHITE)
    if not re.fullmatch(r"-?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def expected_digits(text):
    return bool(text is not None and re.fullmatch(r"[0-9]+", text, flags=re.ASCII) and int(text) <= INT_MAX)


def expected_day(text):
    if text is None:
        return None
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head, flags=re.ASCII):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


pieces = st.sampled_from(["0", "1", "7", "42", "-", "+", " ", "\t", ".", "١", "٣", "x", "2147483647", "2147483648", "00"])
numbers = st.lists(pieces, min_size=0, max_size=6).map("".join)
days = st.builds(
    lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", "T00:00:00.000000", " 00:00:00", "junk"]),
)
texts = st.one_of(st.none(), numbers, days, st.text(max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_parsing_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v",
        parsing.strict_int("v").alias("i"),
        parsing.plain_digits("v").alias("d"),
        parsing.reading_day("v").alias("day"),
    ).collect()
    for row in got:
        assert row["i"] == expected_int(row["v"]), row
        assert row["d"] == expected_digits(row["v"]), row
        assert row["day"] == expected_day(row["v"]), row
