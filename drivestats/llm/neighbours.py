"""Approximate nearest neighbours by cross-polytope hashing.

Each of ``TABLES`` tables turns the unit vectors by sign flips and fast
Hadamard transforms, a pseudo-random rotation, and files every vector
under the nearest signed axis.  A query looks into the ``PROBES`` axes
nearest to it.  All candidates found are ranked by their exact cosine.
A query that finds too few is compared with all vectors.

Equal vectors are indexed once, with as many of their smallest ids as a
result can hold, which keeps results exact and hot vectors cheap.  Large
buckets are searched in blocks, so that no group grows with the table.  Vectors that are NULL, zero or hold NULL
or non-finite components take no part.  Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestats.llm.common import stored

TABLES = 12
PROBES = 8
FLIPS = 3
#: Vectors, and queries, of one bucket that meet in one group.
BLOCK = 20_000
#: Queries of a group that are scored at once.
AT_ONCE = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; its length is a power of 2."""
    rows, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, size)
        step *= 2
    return x / np.sqrt(size)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The signed axes nearest to each vector after the rotation of ``table``, nearest first."""
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    random = np.random.default_rng(table)
    for _ in range(FLIPS):
        turned = hadamard(turned * random.choice([-1.0, 1.0], size))
    return np.argsort(-np.concatenate([turned, -turned], 1), 1, kind="stable")[:, :probes]


def _filed(table: DataFrame, probes: int, kind: str) -> DataFrame:
    """``table`` (``ids``, ``embedding``) with the ``buckets`` of every row, one per table and axis."""
    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.array(batch.column("embedding").to_pylist(), float)
            buckets = np.concatenate([nearest_axes(vectors, number, probes) * TABLES + number for number in range(TABLES)], 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(buckets.astype(np.int32)), pa.list_(pa.int32()))],
                names=[*batch.schema.names, "buckets"])

    return table.mapInArrow(filed, f"ids {kind}, embedding array<double>, buckets array<int>")


def in_blocks(asking: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides (``ids``, ``embedding``, ``buckets``) with the ``bucket``, ``part`` and ``block`` in which they meet.

    Each bucket is split by its own size: its queries into parts and its
    vectors into blocks of about ``BLOCK`` rows.  Every part meets every block.
    """
    def sizes(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
            F.ceil(F.count("*") / BLOCK).alias(name))

    # One row per table and axis, however many vectors there are.
    split = F.broadcast(stored(sizes(asking, "parts").join(sizes(held, "blocks"), "bucket"), "buckets"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        rows = side.select("ids", "embedding", F.explode("buckets").alias("bucket")).join(split, "bucket")
        return rows.select(
            "ids", "embedding", "bucket", F.pmod(F.xxhash64("ids"), F.col(own)).alias(own[:-1]),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[:-1]))

    return dealt(asking, "parts", "blocks"), dealt(held, "blocks", "parts")


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``asked`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank``, ``vec_id`` and the cosine ``score``; equal scores go to the
    smaller ``vec_id``.
    """
    rows = stored(vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), asked.alias("asked")).distinct(), "vectors")
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    queries = rows.where("asked").groupBy("embedding").agg(F.min("vec_id").alias("ids"))

    probes = stored(_filed(queries.select("ids", "embedding"), PROBES, "bigint"), "probes")
    index = stored(_filed(classes.select("ids", "embedding"), 1, "array<bigint>"), "index")

    def best(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"query": [], "score": [], "ids": []}, dtype=object)
        held = held.iloc[np.argsort([ids[0] for ids in held["ids"]])]
        directions, ids, found = _unit(held["embedding"]).T, held["ids"].to_numpy(), []
        for start in range(0, len(asking), AT_ONCE):
            some = asking.iloc[start:start + AT_ONCE]
            scores = _unit(some["embedding"]) @ directions
            top = np.argsort(-scores, 1, kind="stable")[:, :k + 1]
            found.append(pd.DataFrame({
                "query": np.repeat(some["ids"].to_numpy(), top.shape[1]),
                "score": np.take_along_axis(scores, top, 1).ravel(),
                "ids": ids[top.ravel()]}))
        return pd.concat(found)

    where = ["bucket", "part", "block"]
    order = [F.col("score").desc(), F.col("vec_id")]

    def searched(asking: DataFrame, held: DataFrame) -> DataFrame:
        asking, held = in_blocks(asking, held)
        found = asking.groupBy(*where).cogroup(held.groupBy(*where)).applyInPandas(
            best, "query bigint, score double, ids array<bigint>")
        found = found.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query", "vec_id").agg(
            F.max("score").alias("score"))
        place = F.row_number().over(Window.partitionBy("query").orderBy(*order))
        return found.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")

    found = stored(searched(probes, index), "found")
    # A query finds at least itself.  One with too few others shares its own
    # buckets with fewer than k, so there are only some per axis.
    enough = found.groupBy("query").count().where(F.col("count") > k).select("query")
    short = stored(probes.join(enough, F.col("ids") == F.col("query"), "left_anti").select("ids", "embedding"), "short")
    if not short.isEmpty():
        one_bucket = F.array(F.lit(0)).alias("buckets")
        everywhere = searched(short.select("*", one_bucket), index.select("ids", "embedding", one_bucket))
        found = found.join(enough, "query").unionByName(everywhere)
    asking = rows.where("asked").select(F.col("vec_id").alias("query_id"), "embedding").join(
        queries.withColumnRenamed("ids", "query"), "embedding").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return asking.join(found, "query").where("query_id != vec_id").withColumn("rank", rank).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
