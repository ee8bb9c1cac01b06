"""Pieces that several corpus operators share."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from drivestats.session import job_dir

#: White space between words: the space and the ASCII controls TAB to CR.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: How steps are written: without leaving shuffle files, which nothing reads
#: again, and with long texts passed to Python a few at a time.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024),
}


@contextlib.contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`WRITE_SETTINGS` while a block writes."""
    before = {key: spark.conf.get(key) for key in WRITE_SETTINGS}
    try:
        for key, value in WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later steps then start from files that every executor can reach, so
    a lost executor never sends them back to the input.  Texts are packed
    with zstd, as several steps keep a copy of them.
    """
    spark, path = df.sparkSession, job_dir(df.sparkSession, name)
    with write_settings(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array; ``combine`` takes two values, as a sum or maximum does.

    Each pass reaches twice as far back, so n values take about log n passes.
    """
    def reached(totals: Column, power: Column) -> Column:
        return F.transform(totals, lambda value, i: F.coalesce(
            combine(value, F.get(totals, i - F.pow(F.lit(2), power).cast("int"))), value))

    def total(values: Column) -> Column:
        passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return F.when(F.size(values) < 2, values).otherwise(F.aggregate(F.sequence(F.lit(0), passes), values, reached))

    return bind(values, total)


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def with_fields(df: DataFrame, more: str) -> StructType:
    """The columns of ``df``, followed by ``more`` columns in DDL."""
    return StructType([StructField(f.name, f.dataType) for f in df.schema] + StructType.fromDDL(more).fields)
