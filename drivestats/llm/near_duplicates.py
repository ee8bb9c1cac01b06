"""Group near-duplicate documents with bottom-k sketches from one hash function.

A document is the set of its word shingles.  The ``SKETCH`` smallest
hashes of the set are its sketch, a uniform sample.  Documents with equal
sets form one class, so exact copies meet once.

The retained values of a class are dealt into ``PARTS`` parts, and each
part is an entry of an inverted list.  Two similar sets differ in too few
values to spoil every part, so they share a list; a pair at the threshold
misses all of them about once in 30 million.

Every list first links its members to one of them, which joins a large
group of copies without forming its pairs.  A parity signature of the
sketches and then the sketch of the union sort out unlikely pairs, and
the full sets decide.  Where a list still holds several components, their
members are compared in blocks, inside tasks.  The signatures leave those
that may have a partner; only these bring their full sets, to one place
for all lists that a small group shares, and the tasks return only the
links that join components.

Documents without words have an empty set and stay alone.  Repeated rows
belong to the same class.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestats.llm.common import stored, with_fields
from drivestats.llm.components import components
from drivestats.llm.shingles import mixed, shingle_set

WIDTH = 5
SIMILARITY = 0.8
SKETCH, PARTS, BITS = 96, 48, 512
#: Standard deviations of slack that an estimate from a sketch gets.
SLACK = 6
#: Partners that a class is linked to before lists are compared as a whole.
PARTNERS = 1
#: The smallest keys of a class that tell whether a pair meets elsewhere too.
FIRST_KEYS = 12
#: Members of a list that meet in one task at a time.
BLOCK = 500


def list_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for the values of each part that has any."""
    if not len(sketch):
        return sketch.astype(np.int64)
    part = mixed(sketch) % np.uint64(PARTS)
    order = np.argsort(part)
    held, starts = np.unique(part[order], return_index=True)
    sums = np.add.reduceat(mixed(sketch ^ np.uint64(0x9E3779B97F4A7C15))[order], starts)
    return mixed(sums + held).astype(np.int64)


def parities(sketch: np.ndarray) -> np.ndarray:
    """``BITS`` bits, each saying whether an odd number of values falls on it.

    Two signatures differ in no more bits than their sketches differ in values.
    """
    counts = np.bincount((mixed(sketch + np.uint64(1)) % np.uint64(BITS)).astype(int), minlength=BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _digest(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def sketches(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, the size ``n`` of its set, the ``class`` of equal sets, the ``sketch``, its ``parities`` and the ``keys`` of its lists.

    The sketch keeps the upper half of each value, which is enough to compare and order them.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_digest, sets), pa.binary()),
                pa.array([(s[:SKETCH] >> np.uint64(33)).astype(np.int32) for s in sets], pa.list_(pa.int32())),
                pa.array([parities(s[:SKETCH]) for s in sets], pa.list_(pa.int64())),
                pa.array([list_keys(s[:SKETCH]) for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n", "class", "sketch", "parities", "keys"])

    schema = with_fields(docs.select("doc_id"), "n bigint, class binary, sketch array<int>, parities array<bigint>, keys array<bigint>")
    return docs.select("doc_id", "text").mapInArrow(sketched, schema)


def full_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``node`` and the whole ``shingles`` of documents that carry their ``class``; other texts of the same id are left out.

    Half of each hash is kept.  Two shingles of a pair of ordinary texts then look alike about once in 40,000 pairs.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(node.as_py(), s) for node, kind, text in zip(*(batch.column(c) for c in ("node", "class", "text")), strict=True)
                     if _digest(s := shingle_set(text.as_py(), width)) == kind.as_py()]
            yield pa.RecordBatch.from_arrays([
                pa.array([node for node, _ in found], pa.int64()),
                pa.array([(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for _, s in found], pa.list_(pa.int32()))],
                names=["node", "shingles"])

    return docs.select("node", "class", "text").mapInArrow(read, "node bigint, shingles array<int>")


def _shared_at_least(n: Column, similarity: float) -> Column:
    """How many values of the union's sketch a set of size ``n`` shares with any similar set.

    The union has from ``n`` to ``n / similarity`` values.  If it fits into
    the sketch, at least ``n * similarity`` are shared; if not, the count is
    that of a sample drawn without replacement, less some deviations.  Either
    may hold for the same ``n``, so the smaller count is asked for.
    """
    union = n / similarity
    deviation = F.sqrt(similarity * (1 - similarity) / SKETCH * (1 - SKETCH / F.greatest(union, F.lit(SKETCH))))
    return F.ceil(F.least(n * similarity, SKETCH * (similarity - SLACK * deviation)) - 1e-9)


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Pairs (``a``, ``b``) with the columns of both members."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs that signatures and sketches don't rule out."""
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    need = _shared_at_least(smaller, similarity)
    apart = F.aggregate(F.zip_with("parities_a", "parities_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda x, y: x + y)
    values = F.least(smaller, F.lit(SKETCH)) + F.least(larger, F.lit(SKETCH))
    near = stored(_with_both(pairs, classes, "n", "parities").where(
        (smaller >= similarity * larger - 1e-9) & (apart <= values - 2 * need)).select("a", "b", need.alias("need")), "near")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return _with_both(near, classes, "sketch").where(common >= F.col("need")).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - shared
    return _with_both(pairs, sets, "shingles").where(100 * shared >= round(100 * similarity) * either).select("a", "b")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``cell``, some whole cells at a time, and their cells."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*rest, batch])
        cell = rows.column("cell").to_numpy()
        end = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        if end:
            yield rows.slice(0, end), cell[:end]
        rest = rows.slice(end).to_batches()
    if rest:
        rows = pa.Table.from_batches(rest)
        yield rows, rows.column("cell").to_numpy()


def _possible(members: DataFrame) -> DataFrame:
    """The members of each cell whose signature is near that of a member of another component.

    Two members that share a smaller key are compared there instead, as
    far as their smallest keys tell.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell in _whole_cells(batches):
            key, component, size, need = (rows.column(c).to_numpy() for c in ("key", "component", "size", "need"))
            bits, firsts = (rows.column(c).combine_chunks() for c in ("parities", "firsts"))
            bits = bits.flatten().to_numpy().reshape(len(rows), -1)
            smallest = np.full((len(rows), FIRST_KEYS), np.iinfo(np.int64).max)
            lengths = firsts.value_lengths().to_numpy()
            smallest[np.arange(FIRST_KEYS) < lengths[:, None]] = firsts.flatten().to_numpy()
            found = np.zeros(len(rows), bool)
            a = np.arange(len(rows))
            for step in range(1, len(rows)):
                a = a[:np.searchsorted(a, len(rows) - step)]
                a = a[cell[a] == cell[a + step]]
                if not len(a):
                    break
                b = a + step
                apart = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
                near = (component[a] != component[b]) & (apart <= size[a] + size[b] - 2 * np.minimum(need[a], need[b]))
                x, y = a[near], b[near]
                before = np.where(smallest[x] < key[x, None], smallest[x], np.iinfo(np.int64).min)
                here = ~(before[:, :, None] == smallest[y][:, None]).any((1, 2))
                found[x[here]] = found[y[here]] = True
            yield from rows.select(["cell", "node", "component"]).filter(pa.array(found)).to_batches()

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(chosen, "cell bigint, node bigint, component bigint")


def _joining_links(components: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the components of some classes, no more than it takes to join them."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(values), np.int64)
    groups, links = components.copy(), []
    for row in range(1, len(sets)):
        own = place[ends[row - 1]:ends[row]]
        held[own] = 1
        shared = np.add.reduceat(held[place[:ends[row - 1]]], ends[:row] - sizes[:row])
        held[own] = 0
        similar = 100 * shared >= percent * (sizes[:row] + sizes[row] - shared)
        for other in np.flatnonzero(similar & (groups[:row] != groups[row])):
            if groups[other] != groups[row]:
                links.append(tuple(sorted((int(components[other]), int(components[row])))))
                groups[groups == groups[other]] = groups[row]
    return links


def _links_within(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs of components with a link between members of a cell (``cell``, ``component``, ``shingles``)."""
    percent = round(100 * similarity)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell in _whole_cells(batches):
            sets = [s.values.to_numpy() for s in rows.column("shingles")]
            components = rows.column("component").to_numpy()
            starts = [0, *np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell)]
            links = [link for i, j in zip(starts, starts[1:], strict=False)
                     for link in _joining_links(components[i:j], sets[i:j], percent)]
            links = sorted(set(links))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "a bigint, b bigint").distinct()


def _cells(members: DataFrame) -> DataFrame:
    """Where the members (``key``, ``node``, ``component``) of lists with several components meet.

    A short list is one cell.  In a long one, those outside its largest
    component are dealt into blocks that meet each other and each block of
    the largest component, whose own members never meet.
    """
    counts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    lists = counts.groupBy("key").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("groups")).where("groups > 1")
    inner, outer = F.ceil(F.col("most.n") / BLOCK), F.ceil((F.col("all") - F.col("most.n")) / BLOCK)
    placed = members.join(lists.select("key", "all", F.col("most.component").alias("largest"), inner.alias("inner"), outer.alias("outer")), "key")
    short, outside = F.col("all") <= BLOCK, F.col("component") != F.col("largest")
    block = F.pmod(F.xxhash64("node"), F.when(outside, F.col("outer")).otherwise(F.col("inner")))

    def up_to(count: str, cell) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), cell)

    with_inner = up_to("inner", lambda i: F.struct(F.lit(1).alias("kind"), block.alias("x"), i.alias("y")))
    with_outer = up_to("outer", lambda i: F.struct(F.lit(2).alias("kind"), F.least(block, i).alias("x"), F.greatest(block, i).alias("y")))
    from_inner = up_to("outer", lambda i: F.struct(F.lit(1).alias("kind"), i.alias("x"), block.alias("y")))
    zero = F.lit(0).cast("long")
    cells = F.when(short, F.array(F.struct(F.lit(0).alias("kind"), zero.alias("x"), zero.alias("y")))).when(
        outside, F.concat(with_inner, with_outer)).otherwise(from_inner)
    return placed.select(F.explode(cells).alias("at"), "key", "node", "component").select(
        F.when(F.col("at.kind") == 0, F.col("key")).otherwise(F.xxhash64("key", "at")).alias("cell"), "key", "node", "component")


def _gathered(possible: DataFrame) -> DataFrame:
    """The same members (``cell``, ``node``, ``component``) in fewer cells, so that full sets move less often.

    Cells with members in common become one, as long as it has no more
    than ``BLOCK`` members.  All others stay as they are.
    """
    # Members that share many cells mostly agree on a nearby one, so links grow with the members, not with their pairs.
    met = possible.select("cell", "node")
    for name, of, by in (("first", "node", "cell"), ("near", "first", "node"), ("hub", "near", "cell")):
        met = met.withColumn(name, F.min(of).over(Window.partitionBy(by)))
    ends = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("near", "node"), ("hub", "near"))]
    links = stored(met.select(F.inline(F.array(*ends))).where("a != b").distinct(), "meetings")
    if links.isEmpty():
        return possible
    groups = components(links).withColumnRenamed("component", "group")
    small = groups.groupBy("group").agg(F.count("*").alias("members")).where(F.col("members") <= BLOCK)
    return possible.join(groups.join(small, "group").select("node", "group"), "node", "left").select(
        F.coalesce("group", "cell").alias("cell"), "node", "component").distinct()


def similar_classes(docs: DataFrame, classes: DataFrame, width: int, similarity: float) -> DataFrame:
    """``node`` and ``component`` of every class that is linked with another."""
    listed = classes.select("node", F.explode("keys").alias("key"))
    # A member number mixed with the key picks another first member in every list.
    pick = F.col("node").bitwiseXOR(F.col("key"))
    shared = listed.groupBy("key").agg(F.min(pick).alias("first"), F.max(pick).alias("last")).where("first != last")
    lists = stored(listed.join(shared, "key").select("key", "node", F.col("first").bitwiseXOR(F.col("key")).alias("pivot")), "lists")

    def sets_of(nodes: DataFrame, name: str) -> DataFrame:
        texts = docs.select("doc_id", "text").join(classes.select("node", "class", "doc_id").join(nodes.distinct(), "node"), "doc_id")
        return stored(full_sets(texts, width).dropDuplicates(["node"]), name)

    best = Window.partitionBy("node").orderBy(F.desc("keys"), "pivot")
    pairs = lists.where("node != pivot").groupBy("node", "pivot").agg(F.count("*").alias("keys")).withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= PARTNERS).select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    likely = stored(_likely(pairs, classes, similarity), "likely")
    sets = sets_of(likely.select(F.explode(F.array("a", "b")).alias("node")), "sets")
    links = stored(_confirmed(likely, sets, similarity), "links")
    labels = components(links)

    members = stored(lists.join(labels, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")), "members")
    signed = classes.select("node", "parities", F.slice(F.sort_array("keys"), 1, FIRST_KEYS).alias("firsts"), F.least("n", F.lit(SKETCH)).cast("long").alias("size"),
                            _shared_at_least(F.col("n"), similarity).cast("long").alias("need"))
    possible = stored(_possible(_cells(members).join(signed, "node")), "possible")
    met = _gathered(possible).join(sets_of(possible.select("node"), "more-sets"), "node").select("cell", "component", "shingles")
    more = stored(_links_within(met, similarity), "more-links")
    if more.isEmpty():
        return labels
    # Only components are joined now, so the links of their members need no further pass.
    joined = components(more).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    alone = joined.join(labels, F.col("node") == joined.component, "left_anti").select(F.col("component").alias("node"), "component")
    return labels.union(alone).join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest ``doc_id`` that chains of similar
    documents reach, the document itself included; that one is kept.
    """
    sketched = stored(sketches(docs, width), "sketches")
    first = sketched.where("n > 0").groupBy("class").agg(F.min(F.struct("doc_id", "n", "sketch", "parities", "keys")).alias("first"))
    classes = stored(first.select("class", "first.*").withColumn("node", F.monotonically_increasing_id()), "classes")
    linked = similar_classes(docs, classes, width, similarity)
    group = classes.join(linked, "node", "left").select("class", "doc_id", F.coalesce("component", "node").alias("component"))
    lowest = group.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = group.join(lowest, "component").select("class", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return sketched.select("doc_id", "n", "class").join(named, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))
