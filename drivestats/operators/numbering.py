"""Consecutive row numbers over a globally sorted table, without a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.session import job_dir


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a column ``name`` that counts from 1 in the order given.

    The table is sorted by range and written to the job folder; each
    partition then numbers its own rows and adds the row count of the
    partitions before it.  Only those counts (one per partition) pass
    through the driver.  Rows that tie in ``order`` are numbered in any
    order, but each number occurs once.
    """
    spark = df.sparkSession
    place = "_place"
    path = job_dir(spark, "numbered")
    df.orderBy(*order).withColumn(place, F.monotonically_increasing_id()).write.parquet(path)
    written = spark.read.parquet(path)
    part = F.shiftright(place, 33)
    counts = sorted(written.groupBy(part.alias("part")).count().collect())
    before, offsets = 0, []
    for row in counts:
        offsets += [F.lit(row["part"]), F.lit(before)]
        before += row["count"]
    first = F.create_map(*offsets)[part] if offsets else F.lit(0)
    number = (first + F.col(place).bitwiseAND(F.lit((1 << 33) - 1)) + 1).cast("int")
    return written.withColumn(name, number).drop(place)
