"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (``a``, ``b``).

    Each pass takes the smallest label among the neighbours and then the
    label of that label, so a chain of n nodes needs about log n passes.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        new = stored(closer.join(jump, "next").select(
            "node", "old", F.least("next", "beyond").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("old != component").isEmpty():
            return labels
