"""Mix document sources to target weights by entropy balancing.

Each source has a word target.  Of all ways to repeat its documents
between 0 and ``CAP`` times, the one closest in entropy to an even rate
that meets the target tilts the odds of a document exponentially in its
length.  The tilt of every source solves a convex dual, found by Newton
steps; each step is one aggregate over the table of (source, length)
counts.  The rates are then rounded into whole copies.

NULL is a source of its own.  Documents without words take no part in
the balance and are taken once.  Repeated rows count as separate
documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestats.llm.common import WORD, stored
from drivestats.operators.numbering import numbered

WEIGHTS = (5, 2, 1)
#: Words of the mix for every word of the input.
SHARE = 1.5
#: A document is taken at most so many times.
CAP = 2
#: Newton stops when no source is further than this share from its target.
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Rows of one source and length that one task numbers.
LOT_ROWS = 50_000


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source_no``, ``source``, ``source_size`` and ``target`` words per source.

    Sources in code-point order, NULL last, take ``weights`` in turn.  A
    target stops at ``CAP`` times its source; the rest is shared out anew
    among the others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = numbered(totals, [F.col("source").asc_nulls_last()], "source_no")
    turn = F.create_map(*[F.lit(x) for pair in enumerate(weights) for x in pair])
    sources = sources.withColumn("weight", turn[(F.col("source_no") - 1) % len(weights)])
    most = CAP * F.col("source_size")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_cap = F.col("weight") * F.lit(level) >= most
        now = sources.agg(
            F.count_if(at_cap), F.sum(F.when(at_cap, most)), F.sum(F.when(~at_cap, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (wanted - (now[1] or 0)) / now[2]
    target = F.least(F.col("weight") * F.lit(level), most.cast("double"))
    return sources.select("source_no", "source", "source_size", target.alias("target"))


def _rate(tilt: Column, length: Column) -> Column:
    return CAP / (1 + F.exp(-tilt * length))


def tilted_rates(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``cells`` (``source_no``, ``size``, ``docs``) with the ``rate`` that balances each source.

    Every step keeps a bracket around the tilt and halves it when a
    Newton step would leave it, so the search always converges.
    """
    mean = cells.groupBy("source_no").agg((F.sum(F.col("docs") * F.col("size")) / F.sum("docs")).alias("mean"))
    open_ = (F.col("target") > 0) & (F.col("target") < CAP * F.col("source_size"))
    state = stored(targets.where(open_).join(mean, "source_no").select(
        "source_no", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
        F.lit(1.0).alias("off")), "mix-tilt")
    for _ in range(MAX_STEPS):
        length = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), length)
        words = F.col("docs") * F.col("size")
        sums = cells.join(state, "source_no").groupBy(*state.columns).agg(
            F.sum(words * rate).alias("taken"),
            F.sum(words * length * rate * (1 - rate / CAP)).alias("slope"))
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - gap / F.col("slope"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        off = F.abs(gap) / F.col("target")
        tilt = F.when(off <= TOLERANCE, F.col("tilt")).otherwise(step)
        state = stored(sums.select(
            "source_no", "target", "mean", tilt.alias("tilt"), low.alias("low"), high.alias("high"), off.alias("off")),
            "mix-tilt")
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    found = state.select("source_no", "mean", F.round("tilt", 9).alias("tilt"))
    rate = F.when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), F.col("size") / F.col("mean")))
    ends = F.when(F.col("target") > 0, float(CAP)).otherwise(0.0)
    return cells.join(targets, "source_no").join(found, "source_no", "left").select(
        *cells.columns, "target", F.coalesce(rate, ends).alias("rate"))


def _copies(rated: DataFrame) -> DataFrame:
    """Whole copies per cell: rounded along the lengths of a source, then mended one copy at a time.

    Rounding a running total keeps the error of a source below its
    longest document; three mending passes each move the one copy that
    brings the source closest to its target.
    """
    along = Window.partitionBy("source_no").orderBy("size")
    total = F.floor(F.round(F.sum(F.col("docs") * F.col("rate")).over(along), 6) + 0.5)
    cells = rated.withColumn("_total", total)
    cells = stored(cells.withColumn(
        "copies", F.col("_total") - F.coalesce(F.lag("_total").over(along), F.lit(0))).drop("_total", "rate"), "mix-cells")
    for _ in range(3):
        gaps = cells.groupBy("source_no").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        change = F.when(F.col("gap") > 0, 1).otherwise(-1)
        possible = F.when(F.col("gap") > 0, F.col("copies") < CAP * F.col("docs")).otherwise(F.col("copies") > 0)
        left = F.abs(F.col("gap") - change * F.col("size"))
        best = cells.join(gaps, "source_no").where(possible & (left < F.abs("gap"))).groupBy("source_no").agg(
            F.min(F.struct(left.alias("left"), "size", change.alias("change"))).alias("best"))
        best = best.select("source_no", F.col("best.size").alias("size"), F.col("best.change").alias("change"))
        cells = stored(cells.join(best, ["source_no", "size"], "left").withColumn(
            "copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change"), "mix-cells")
    return cells


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (see :func:`document_sizes`).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``copies``.  Within one source and length, the documents that get
    one copy more than the rest are numbered in lots, so that a hot
    length is spread over many tasks.  Equal input gives equal copies.
    """
    sizes = stored(sizes, "mix-sizes")
    targets = stored(source_targets(sizes, weights, share), "mix-targets")
    docs = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    cells = docs.where("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("docs"))
    copies = _copies(tilted_rates(stored(cells, "mix-lengths"), targets)).select("source_no", "size", "docs", "copies")

    lots = F.ceil(F.col("docs") / LOT_ROWS)
    placed = docs.join(copies, ["source_no", "size"], "left").withColumn("lot", F.pmod(F.xxhash64("doc_id"), lots))
    lot = ["source_no", "size", "lot"]
    counts = placed.where("size > 0").groupBy(*lot, "docs", "copies").agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("source_no", "size").orderBy("lot"))
    extra = F.col("copies") % F.col("docs")
    quota = F.floor(extra * upto / F.col("docs")) - F.floor(extra * (upto - F.col("rows")) / F.col("docs"))
    counts = counts.select(*lot, quota.alias("quota"))
    rank = F.row_number().over(Window.partitionBy(*lot).orderBy("doc_id"))
    ranked = placed.where("size > 0").withColumn("rank", rank).join(counts, lot)
    taken = F.floor(F.col("copies") / F.col("docs")) + (F.col("rank") <= F.col("quota")).cast("int")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return ranked.select(*columns, taken.cast("int").alias("copies")).unionByName(
        docs.where("size = 0").select(*columns, F.lit(1).alias("copies")))
