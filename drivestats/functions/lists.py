"""Model lists: arrays internally, comma-joined text only for output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_join(models: Column) -> Column:
    """Sort an array of models by code point and join it with ``,``.

    A NULL array gives ``""``, the published form of "no failed model".
    """
    return F.concat_ws(",", F.array_sort(models))


def model_list(text: Column) -> Column:
    """Split a saved ``list_of_models`` at every comma, dropping empty pieces.

    Order is kept as saved.  A model name that itself contains a comma
    is split like any other, because the saved text cannot tell them
    apart.
    """
    return F.filter(F.split(text, ",", -1), lambda m: m != F.lit(""))


def model_set_text(text: Column) -> Column:
    """Canonical text of a saved list as a set: distinct, sorted, joined."""
    return F.concat_ws(",", F.array_sort(F.array_distinct(model_list(text))))
