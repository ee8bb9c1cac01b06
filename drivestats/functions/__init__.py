"""Column expressions, built from Spark's built-in functions except for :mod:`drivestats.functions.poisson`."""

from drivestats.functions.parsing import (
    plain_digits,
    reading_day,
    strict_bigint,
    strict_int,
    trim_space,
)
from drivestats.functions.lists import model_list, model_set_text, sorted_join

__all__ = [
    "model_list",
    "model_set_text",
    "plain_digits",
    "reading_day",
    "sorted_join",
    "strict_bigint",
    "strict_int",
    "trim_space",
]
