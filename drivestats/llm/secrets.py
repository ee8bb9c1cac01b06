"""Find secrets in texts through a trigram inverted index.

Each rule's pattern is turned into a Boolean trigram query
(:mod:`drivestats.llm.trigrams`).  The index holds one posting per
document and trigram that any rule asks for.  Intersecting the postings
leaves the candidates of each rule, and only those texts are searched
with the pattern itself.  Rules that promise no trigram search every
text.  All of it runs as built-in Spark functions.

A NULL text counts as empty and holds no secret.  Repeated rows each get
the result of their own text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import bind, running, stored, whole_text
from drivestats.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """``pattern`` finds a secret; matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]
BASE_KINDS = ("assign", "access", "hex")

SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def _no_spans() -> Column:
    return F.array().cast(SPAN)


def find_spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans of the leftmost non-overlapping matches of a rule, in code points, end exclusive.

    The text is split around its matches; running totals of the lengths of
    the pieces and of the matches give the positions.
    """
    def placed(matches: Column) -> Column:
        pieces = F.transform(F.split(text, rule.pattern, -1), F.length)
        kept = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
        passed = bind(pieces, lambda p: F.transform(matches, lambda m, i: F.length(m) + F.get(p, i)))
        rows = F.arrays_zip(matches.alias("m"), running(passed, lambda a, b: a + b).alias("end"), kept.alias("kept"))
        return F.transform(F.filter(rows, lambda row: row["kept"] >= rule.least), lambda row: F.struct(
            (row["end"] - F.length(row["m"])).alias("start"), F.lit(place).alias("place"),
            row["end"].alias("end"), F.lit(rule.kind).alias("kind"))).cast(SPAN)

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.when(text.rlike(rule.pattern), bind(matches, placed)).otherwise(_no_spans())


def _candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Texts that satisfy a rule's trigram query, with the kinds of those rules."""
    spark = docs.sparkSession
    needs = [
        (rule.kind, clause_no, set_no, trigram, len(trigrams), len(clauses))
        for rule in rules
        for clauses in [trigram_query(rule.pattern)]
        for clause_no, clause in enumerate(clauses)
        for set_no, trigrams in enumerate(sorted(map(sorted, clause)))
        for trigram in trigrams
    ]
    query = spark.createDataFrame(
        needs, "kind string, clause int, choice int, trigram string, trigrams int, clauses int")
    wanted = sorted({row[3] for row in needs})
    lower = F.lower(F.col("text"))
    held = bind(lower, lambda text: F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), t) for t in wanted])))
    listed = docs.select("key", "text", held.alias("held")).where(F.size("held") > 0)

    postings = listed.select("key", F.explode("held").alias("trigram")).distinct()
    # The query has a few dozen rows, as many as the rules' own letters give.
    choices = postings.join(F.broadcast(query), "trigram").groupBy(
        "key", "kind", "clauses", "clause", "choice", "trigrams").agg(F.count("*").alias("n")).where("n = trigrams")
    kinds = choices.groupBy("key", "kind", "clauses").agg(F.count_distinct("clause").alias("n")).where("n = clauses")
    return listed.select("key", "text").join(kinds.groupBy("key").agg(F.collect_set("kind").alias("kinds")), "key")


def scan_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, sorted by start, then by the order of the rules."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    texts = texts.withColumn("key", F.to_json(F.struct("doc_id", F.xxhash64("text").alias("text"))))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    place = {rule.kind: n for n, rule in enumerate(rules)}

    def spans(chosen: list[tuple[Rule, Column]]) -> Column:
        text = F.col("text")
        return F.concat(_no_spans(), *[
            F.when(when, find_spans(text, rule, place[rule.kind])).otherwise(_no_spans()) for rule, when in chosen])

    scanned = texts.select("doc_id", "key", spans([(r, F.lit(True)) for r in rules if r not in indexed]).alias("spans"))
    if indexed:
        verified = _candidates(texts, indexed).select(
            "key", spans([(r, F.array_contains("kinds", r.kind)) for r in indexed]).alias("more"))
        verified = stored(verified.where(F.size("more") > 0), "secrets").dropDuplicates(["key"])
        scanned = scanned.join(verified, "key", "left").withColumn(
            "spans", F.concat("spans", F.coalesce("more", _no_spans())))
    return scanned.select("doc_id", F.array_sort("spans").alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts and digests of :func:`scan_secrets`."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))


def masked(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.concat(state["text"], between, F.when(span["end"] > state["at"], F.when(
                (span["start"] >= state["at"]), mark).otherwise("")).otherwise("")).alias("text"),
            F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
