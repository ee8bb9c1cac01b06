"""Remove long passages that repeat across documents.

Every string of ``LENGTH`` bytes has an anchor, the gram inside it with
the smallest hash, so equal strings meet at equal anchors.  Stretches
around anchors that occur once are left alone.  Equal stretches are
merged; the different ones of an anchor are compared by a
Burrows-Wheeler transform of their bytes: repeated strings are extended
backwards, one byte at a time, until they reach the length.  A common
phrase can be an anchor with any number of different stretches.  Their
strings are dealt out one by one and meet by their hashes, so that no
task holds the whole anchor.

A string that starts earlier (in a smaller ``doc_id``, or before in the
same text) wins; every byte that a later one covers is removed.  Texts
are compared as UTF-8 and NULL counts as empty.  A repeated row gets the
result of its document, whose ``doc_id`` must always carry the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import stored, whole_text, with_fields
from drivestats.llm.shingles import mixed

LENGTH = 100
#: Bytes of a gram, a power of 2.
GRAM = 32
#: String starts handled at once in very long texts.
STARTS_AT_ONCE = 1 << 18
#: Bytes of stretches after which a transform takes no further anchor.
TRANSFORM_BYTES = 250_000
#: Different stretches that one anchor brings to a transform; a stretch has less than twice ``LENGTH`` bytes.
CROWDED = 5_000
#: Stretches whose strings are hashed at once.
STRETCHES_AT_ONCE = 500


def anchored(text: bytes) -> Iterator[tuple[int, int, int]]:
    """The anchor hash, first start and number of starts of each run of strings with one anchor."""
    for base in range(0, len(text) - LENGTH + 1, STARTS_AT_ONCE):
        grams = mixed(np.frombuffer(text[base:base + STARTS_AT_ONCE + LENGTH - 1], np.uint8).astype(np.uint64) + np.uint64(1))
        width = 1
        while width < GRAM:
            grams = mixed(grams[:-width] * np.uint64(3) + grams[width:])
            width *= 2
        place = np.arange(len(grams), dtype=np.uint64)
        least = (grams & ~np.uint64(2**23 - 1)) | place
        span, reach = LENGTH - GRAM + 1, 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[:reach - span], least[span - reach:])
        at = (least & np.uint64(2**23 - 1)).astype(int)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        counts = np.diff(np.append(first, len(at)))
        yield from zip(grams[at[first]].astype(np.int64).tolist(), (first + base).tolist(), counts.tolist(), strict=True)


def suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` codes or more, by doubling the compared length.

    Suffixes that are equal so far keep the order of their places.
    """
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    step = 1
    while step < length and rank.max(initial=0) < len(rank) - 1:
        later = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1]
        step *= 2
    order = np.argsort(rank, kind="stable")
    rank[order] = np.arange(len(rank))
    return rank


def repeated_strings(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places in the joined ``texts`` where a string of ``length`` starts that occurs twice or more, and its group.

    Texts are joined with one separator each.  Intervals of suffixes that
    share a prefix are extended backwards through the transform, all of
    one prefix length at a time; intervals of one suffix are dropped.
    """
    codes = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.int64), 256 + i) for i, t in enumerate(texts)])
    rank = suffix_order(codes, length)
    suffix = np.empty_like(rank)
    suffix[rank] = np.arange(len(rank))
    before = codes[suffix - 1]
    back = rank[suffix - 1]
    alive = np.arange(len(rank))
    key = codes[suffix]
    held = np.empty_like(rank)
    for size in range(1, length + 1):
        if size > 1:
            place = back[alive]
            held[place] = before[alive] * (len(rank) + 1) + group
            alive = np.sort(place)
            key = held[alive]
        starts = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        group = np.cumsum(starts)
        many = np.bincount(group, minlength=1)[group] > 1
        alive, group = alive[many], group[many]
    return suffix[alive], group


def later_starts(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """``doc`` and start of every string of the stretches (``doc``, start, bytes) that also starts earlier."""
    places, group = repeated_strings([row[2] for row in rows])
    ends = np.cumsum([len(row[2]) + 1 for row in rows])
    row = np.searchsorted(ends, places, side="right")
    start = places - (ends[row] - np.array([len(r[2]) + 1 for r in rows])[row]) + np.array([r[1] for r in rows])[row]
    doc = np.array([r[0] for r in rows])[row]
    order = np.lexsort((start, doc, group))
    doc, start, group = doc[order], start[order], group[order]
    later = np.concatenate([[False], group[1:] == group[:-1]]) if len(group) else np.zeros(0, bool)
    return zip(doc[later].tolist(), start[later].tolist(), strict=True)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            found = [anchor for anchor, _, _ in anchored(text.as_py().encode())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([doc] * len(found), pa.int64()), pa.array(found, pa.int64())], names=["doc", "anchor"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, shared in zip(*(batch.column(c) for c in ("doc", "text", "anchors")), strict=True):
            content, shared = text.as_py().encode(), set(shared.as_py())
            rows = [(a, doc.as_py(), start, content[start:start + n + LENGTH - 1])
                    for a, start, n in anchored(content) if a in shared]
            anchor, docs, starts, parts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int64()),
                pa.array([xxhash.xxh3_128_digest(p) for p in parts], pa.binary()), pa.array(parts, pa.binary())],
                names=["anchor", "doc", "start", "kind", "part"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows sorted by anchor, cut between anchors, through the transform."""
    held: list[tuple[int, int, bytes]] = []
    room, last = TRANSFORM_BYTES, None

    def done() -> pa.RecordBatch:
        found = list(later_starts(held))
        return pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            + [pa.array([f[1] + LENGTH for f in found], pa.int64())], names=["doc", "start", "end"])

    for batch in batches:
        for anchor, doc, start, part in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "start", "part")), strict=True):
            if room < 0 and anchor != last:
                yield done()
                held, room = [], TRANSFORM_BYTES
            held.append((doc, start, part))
            room, last = room - len(part), anchor
    if held:
        yield done()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of every string of the stretches."""
    for batch in (b.slice(at, STRETCHES_AT_ONCE) for b in batches for at in range(0, b.num_rows, STRETCHES_AT_ONCE)):
        rows = [(doc, start + i, xxhash.xxh3_128_digest(part[i:i + LENGTH]))
                for doc, start, part in zip(*(batch.column(c).to_pylist() for c in ("doc", "start", "part")), strict=True)
                for i in range(len(part) - LENGTH + 1)]
        docs, starts, hashes = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(hashes, pa.binary())], names=["doc", "start", "string"])


def covered_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of byte ranges that repeat earlier text; ranges may overlap.

    ``docs`` has distinct texts (``doc_id``, ``text``).
    """
    anchors = stored(docs.mapInArrow(_anchors, "doc bigint, anchor bigint"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    texts = docs.join(wanted, F.col("doc_id") == F.col("doc")).select("doc", "text", "anchors")
    found = stored(texts.mapInArrow(_stretches, "anchor bigint, doc bigint, start bigint, kind binary, part binary"), "stretches")
    place = F.struct("doc", "start")
    firsts = stored(found.groupBy("anchor", "kind").agg(F.min(place).alias("first"), F.count("*").alias("n")), "firsts")
    again = found.select("anchor", "kind", "doc", "start", F.length("part").alias("bytes")).join(
        firsts.where("n > 1"), ["anchor", "kind"]).where(place != F.col("first")).select(
        "doc", "start", (F.col("start") + F.col("bytes")).alias("end"))
    several = stored(firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "several")

    def different(anchors: DataFrame) -> DataFrame:
        return found.join(firsts.join(anchors, "anchor").select(
            F.col("first.doc").alias("doc"), F.col("first.start").alias("start"), "anchor"), ["doc", "start", "anchor"]).select(
            "anchor", "doc", "start", "part")

    spans = different(several.where(F.col("kinds") <= CROWDED)).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compared, "doc bigint, start bigint, end bigint").union(again)
    crowded = several.where(F.col("kinds") > CROWDED)
    if crowded.isEmpty():
        return spans
    strings = stored(different(crowded).mapInArrow(_strings, "doc bigint, start bigint, string binary"), "strings")
    repeated = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return spans.union(strings.join(repeated, "string").where(place != F.col("first")).select(
        "doc", "start", (F.col("start") + LENGTH).alias("end")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            content, kept, at, runs, end = text.as_py().encode(), [], 0, 0, -1
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if span[0] > end:
                    runs += 1
                    kept.append(content[at:span[0]])
                at = end = max(end, span[1])
            rest = b"".join([*kept, content[at:]])
            rows.append((len(content), len(content) - len(rest), runs, rest))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    hashed = texts.select("doc_id", F.sha1("text").alias("sha"))
    first = hashed.groupBy("sha").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    copies = stored(hashed.join(first, "sha").where("doc_id != first").select("doc_id").distinct(), "copies")
    different = texts.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    spans = stored(covered_spans(different).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    whole = copies.select(F.col("doc_id").alias("doc"), F.lit(True).alias("copy"))
    size = F.octet_length("text").cast("long")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    marked = texts.join(spans, F.col("doc_id") == F.col("doc"), "left").drop("doc").join(
        whole, F.col("doc_id") == F.col("doc"), "left").select(
        "doc_id", "text", F.when(F.col("copy") & (size >= LENGTH), everything).otherwise(F.col("spans")).alias("spans"))
    return marked.mapInArrow(_cut, with_fields(
        docs.select("doc_id"), "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
