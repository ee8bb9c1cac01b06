"""Compress vectors into short codes with one codebook per part.

A vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in its codebook.  The codebooks start from the first
vectors and are refined by averaging what each entry stands for, a few
rounds long.  All arithmetic is in whole numbers, so the result never
depends on how Spark deals out the rows.

The nearest entry is found by Orchard's search.  Every entry has a list of
the others, nearest first.  A search walks the list of its best entry so
far and jumps to the list of a better one as soon as it meets it.  It
marks what it has measured and stops where the list goes beyond twice the
current distance, since nothing further out can be nearer.

Vectors that are NULL or hold a NULL or non-finite component are dropped.
Shorter vectors than the longest count as padded with zeros.  Components
beyond 131,071 in size count as that, so that no sum overflows.  Repeated
rows count and return as often as they occur.  With fewer vectors than
entries, the codebooks are that small.  An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import stored, with_fields

PARTS = 4
#: Entries of a codebook; a number has two hex digits, so 256 at most.
ENTRIES = 256
ROUNDS = 4
#: A component is counted in steps of one part in so many.
SCALE = 1024
LARGEST = 2**27 - 1
#: Vectors searched side by side, and list entries that each looks at in one step.
ROWS_AT_ONCE, STEP = 2048, 8


class Codebook:
    """The entries of one part, with the sorted neighbour list of each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.array([((entries - e) ** 2).sum(1) for e in entries], np.int64).reshape(len(entries), len(entries))
        self.near = np.argsort(apart, axis=1, kind="stable")
        # The lists end with entries out of reach, so that a step never runs over.
        self.gap = np.pad(np.take_along_axis(apart, self.near, 1), ((0, 0), (0, STEP)), constant_values=np.iinfo(np.int64).max)
        self.near = np.pad(self.near, ((0, 0), (0, STEP)))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry of each row, the smallest of equals, and the squared distance."""
        best = np.zeros(len(rows), np.int64)
        distance = ((rows - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((len(rows), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(rows), np.int64)
        going = np.arange(len(rows))
        while len(going):
            at = best[going, None], place[going, None] + np.arange(STEP)
            listed, within = self.near[at], self.gap[at] <= 4 * distance[going, None]
            row, column = np.nonzero(within & ~seen[going[:, None], listed])
            entry = listed[row, column]
            seen[going[row], entry] = True
            measured = np.full(listed.shape, np.iinfo(np.int64).max)
            measured[row, column] = ((rows[going[row]] - self.entries[entry]) ** 2).sum(1)
            least = measured.min(1)
            number = np.where(measured == least[:, None], listed, len(self.entries)).min(1)
            better = (least < distance[going]) | ((least == distance[going]) & (number < best[going]))
            best[going[better]], distance[going[better]] = number[better], least[better]
            place[going] = np.where(better, 0, place[going] + STEP)
            going = going[better | within[:, -1]]
        return best, distance


def whole_numbers(vectors: DataFrame, column: str) -> DataFrame:
    """The complete vectors of ``column`` as the whole numbers ``vector``, all of one length that :data:`PARTS` divides."""
    usable = F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(column, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.lit(float(SCALE)) * x.cast("double")))).cast("int"))
    kept = stored(vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", "label", scaled.alias("vector")), "vectors")
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    length = -(-longest // PARTS) * PARTS
    padding = F.array_repeat(F.lit(0), F.lit(length) - F.size("vector"))
    return kept.withColumn("vector", F.concat("vector", padding))


def _parts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """(part, row, position) of some rows at a time."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        rows = batch.column("vector").slice(start, ROWS_AT_ONCE)
        flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        yield flat.reshape(len(rows), PARTS, -1).swapaxes(0, 1)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` (part, entry, position) with each entry replaced by the mean of the parts it is nearest to.

    Every task sends one sum per entry it has used, never its vectors.
    """
    width = books.shape[2]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(book) for book in books]
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for parts in _parts(batch):
                for part, rows in enumerate(parts):
                    number, _ = searched[part].nearest(rows)
                    np.add.at(sums[part], number, rows)
                    counts[part] += np.bincount(number, minlength=len(counts[part]))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    totals = vectors.select("vector").mapInArrow(summed, "part int, entry int, n bigint, sums array<bigint>").groupBy(
        "part", "entry").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
    new = books.copy()
    for part, entry, n, *sums in totals.collect():  # one row per entry of the codebooks
        new[part, entry] = np.array(sums) // n
    return new


def fit_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for the output of :func:`whole_numbers`, started from the smallest ``vec_id``."""
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return np.zeros((PARTS, 0, 1), np.int64)
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    for _ in range(rounds):
        books = refined(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, the ``code`` of one byte per part and its squared ``error``."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(book) for book in books]
        for batch in batches:
            codes, errors = [], []
            for parts in _parts(batch):
                found = [searched[part].nearest(rows) for part, rows in enumerate(parts)]
                codes += [bytes(code) for code in np.stack([number for number, _ in found], 1).astype(np.uint8)]
                errors.append(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary()),
                 pa.array(np.concatenate(errors) if errors else [], pa.int64())], names=["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(coded, with_fields(vectors.select("vec_id", "label"), "code binary, error bigint"))


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with the ``vector`` that each code stands for, in the units of the original components."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.concatenate([book[n] for book, n in zip(books, code.as_py(), strict=True)]) / SCALE
                       for code in batch.column("code")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(vectors, pa.list_(pa.float64()))], names=[*batch.schema.names, "vector"])

    return codes.mapInArrow(read, with_fields(codes, "vector array<double>"))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every complete vector.

    ``label_error`` is the error of all vectors with the same label, NULL being one of them.
    """
    numbers = whole_numbers(vectors, column)
    books = fit_codebooks(numbers)
    codes = stored(encode_vectors(numbers, books), "codes")
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
