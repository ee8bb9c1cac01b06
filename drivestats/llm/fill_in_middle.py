"""Turn texts into fill-in-the-middle training examples.

A text is cut into units (lines by default) and at two of their borders,
chosen by a hash of its ``doc_id``: what comes before is the prefix, what
lies between is the middle, the rest is the suffix.  The example asks a
model to write the middle after it has seen both sides.  Every Arrow
batch is rewritten as a whole: its units lie in one flat array, each with
its ordinal in its text, and the three roles are filtered out of it and
joined again.

A text that is empty (or NULL), holds one of the marks, or is not chosen
stays as it is.  Repeated rows give repeated examples.  A NULL ``doc_id``
is hashed like an empty one.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import whole_text, with_fields

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and percent of those that show the suffix first.
CHOSEN = 100
SUFFIX_FIRST = 50
SEED = 7
#: Texts rewritten at once.
TEXTS_AT_ONCE = 256


def _rest(values: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, by), by))


def units(texts: pa.Array, end: str) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The units of all texts in one array, the text each comes from, and the number of units of each text.

    A unit closes with ``end``; what follows the last ``end`` is a unit too, unless it is empty.
    """
    pieces = pc.split_pattern(texts, end)
    flat, parent = pc.list_flatten(pieces), pc.list_parent_indices(pieces).cast(pa.int64())
    last = pc.subtract(pc.cumulative_sum(pc.list_value_length(pieces).cast(pa.int64())), 1)
    closing = pc.equal(pa.array(np.arange(len(flat))), pc.take(last, parent))
    whole = pc.binary_join_element_wise(flat, pc.if_else(closing, "", end).cast(flat.type), pa.scalar("", flat.type))
    real = pc.invert(pc.and_(closing, pc.equal(pc.binary_length(flat), 0)))
    counts = pc.subtract(pc.list_value_length(pieces).cast(pa.int64()), pc.invert(pc.take(real, last)).cast(pa.int64()))
    return pc.filter(whole, real), pc.filter(parent, real), counts


def _joined(flat: pa.Array, chosen: pa.Array, counts: pa.Array) -> pa.Array:
    """One text per row from the chosen units, of which each row has ``counts``."""
    ends = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts)])
    return pc.binary_join(pa.LargeListArray.from_arrays(ends, pc.filter(flat, chosen)), pa.scalar("", flat.type))


def rearranged(texts: pa.Array, draws: list[pa.Array], end: str, chosen: int, suffix_first: int) -> list[pa.Array]:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of texts with four random numbers each."""
    flat, parent, n = units(texts, end)
    borders = [_rest(draw, pc.add(n, 1)) for draw in draws[:2]]
    low, high = pc.min_element_wise(*borders), pc.max_element_wise(*borders)
    first = pc.subtract(pc.cumulative_sum(n), n)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(first, parent))
    in_prefix, in_suffix = pc.less(ordinal, pc.take(low, parent)), pc.greater_equal(ordinal, pc.take(high, parent))
    prefix = _joined(flat, in_prefix, low)
    middle = _joined(flat, pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low))
    suffix = _joined(flat, in_suffix, pc.subtract(n, high))

    hundred = pa.scalar(100, pa.int64())
    plain = pc.or_(pc.equal(n, 0), pc.greater_equal(_rest(draws[2], hundred), chosen))
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    spm = pc.less(_rest(draws[3], hundred), suffix_first)

    def example(*parts: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(*[pa.scalar(p, texts.type) if isinstance(p, str) else p for p in parts], pa.scalar("", texts.type))

    output = pc.if_else(plain, texts, pc.if_else(
        spm, example(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), example(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
    form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
    chars = [pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return [n, form, *chars, output]


def fill_in_middle(
    docs: DataFrame, end: str = "\n", chosen: int = CHOSEN, suffix_first: int = SUFFIX_FIRST, seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (unchanged; both counts are NULL).  The same ``seed`` and
    ``doc_id`` always give the same cut.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = rearranged(
                    part.column("text").cast(pa.large_string()), [part.column(f"draw{i}") for i in range(4)], end, chosen, suffix_first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns[:-1], columns[-1].cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", whole_text().alias("text"), *draws).mapInArrow(rewritten, with_fields(
        docs.select("doc_id"), "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    ordered = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(ordered)


def example_digest(examples: DataFrame) -> DataFrame:
    """Counts and digests of :func:`fill_in_middle`."""
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
