"""What corpus steps leave on disk, and how many links they make, on made-up rows."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from drivestats.llm import near_duplicates
from drivestats.llm.common import WRITE_SETTINGS, stored


def _shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString(",").split(",") if "shuffle_" in name}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    settings = {key: spark.conf.get(key) for key in WRITE_SETTINGS}
    before = _shuffle_files(spark)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert {r["rest"]: r["count"] for r in counts.collect()} == {n: 143 if n < 6 else 142 for n in range(7)}
    assert {key: spark.conf.get(key) for key in WRITE_SETTINGS} == settings


def test_links_of_shared_cells_grow_with_their_members(spark, monkeypatch):
    chance = random.Random(5)
    cells = {cell: [node for node in range(100) if chance.random() < 0.3] for cell in range(1000, 1050)}
    cells |= {2000: [200, 201], 2001: [201, 202], 2002: [300, 301]}
    possible = spark.createDataFrame([(c, n, n) for c, nodes in cells.items() for n in nodes], "cell bigint, node bigint, component bigint")
    links = []
    components = near_duplicates.components
    monkeypatch.setattr(near_duplicates, "components", lambda table: links.append(table.count()) or components(table))
    place = {r["node"]: r["cell"] for r in near_duplicates._gathered(possible).collect()}
    assert links[0] <= 2 * len(place)
    assert [len({place[n] for n in nodes}) for nodes in (range(100), (200, 201, 202), (300, 301))] == [1, 1, 1]
    assert len(set(place.values())) == 3
