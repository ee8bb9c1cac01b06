"""Find license notices with an ordered table of signatures.

The words of a text decide which of the few hundred rules can match at
all; only those are searched for.  Where matches overlap, one that lies
within another is dropped, and of two that merely overlap, the rule that
stands later in the table gives way.  All of it runs inside the scan, as
built-in Spark functions.

A NULL text counts as empty and has neither words nor licenses.  Repeated
rows each get the result of their own text.  An empty table gives an
empty result.
"""

from __future__ import annotations

import json
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import bind, running, whole_text
from drivestats.llm.license_rules import Rule, signature_rules

#: What parts words: ASCII characters other than letters and digits.
PARTING = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

FOUND = "array<struct<start:int,back:int,place:int,label:string,sure:double,always:boolean>>"


def _needed(rule: Rule) -> tuple[str, ...]:
    """The rule's own words, or for an address all words that its pattern spells out."""
    return rule.words or tuple(w for w in rule.pattern.split() if w.isalnum())


def _rule_table(rules: list[Rule]) -> Column:
    rows = [{"place": n, "label": r.label, "words": _needed(r), "pattern": f"(?<= )(?:{r.pattern})(?= )", "sure": r.sure, "always": r.always}
            for n, r in enumerate(rules)]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<" + (
        "place:int,label:string,words:array<string>,pattern:string,sure:double,always:boolean>>"))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(text: Column, rule: Column) -> Column:
    """Every match of one rule in ``text``; ``start`` counts words, ``back`` is the end with its sign turned."""
    pieces = F.split(text, rule["pattern"], -1)

    def placed(matches: Column) -> Column:
        wide = F.transform(matches, _spaces)
        passed = bind(pieces, lambda p: F.transform(wide, lambda w, i: w + _spaces(F.get(p, i))))
        return bind(running(passed, lambda a, b: a + b), lambda upto: F.transform(wide, lambda w, i: F.struct(
            (F.get(upto, i) - w - 1).alias("start"), (-F.get(upto, i)).alias("back"), rule["place"].alias("place"),
            rule["label"].alias("label"), rule["sure"].alias("sure"), rule["always"].alias("always"))))

    return bind(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), placed).cast(FOUND)


def _settled(found: Column) -> Column:
    """Sorted matches without those that lie within another or give way to a neighbour."""
    def outermost(found: Column) -> Column:
        reach = running(F.transform(found, lambda f: -f["back"]), F.greatest)
        return bind(reach, lambda reach: F.filter(
            found, lambda f, i: F.coalesce(F.get(reach, i - 1) < -f["back"], F.lit(True))))

    def strongest(found: Column) -> Column:
        def stays(f: Column, i: Column) -> Column:
            before, after = F.get(found, i - 1), F.get(found, i + 1)
            weaker = ((-before["back"] > f["start"]) & (before["place"] < f["place"]),
                      (after["start"] < -f["back"]) & (after["place"] < f["place"]))
            return ~reduce(lambda a, b: a | b, (F.coalesce(w, F.lit(False)) for w in weaker))

        return F.filter(found, stays)

    return bind(bind(found, outermost), strongest)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``general`` and ``licenses`` of every document.

    ``licenses`` holds the matches that remain, ``general`` all matches of
    rules that always count; both are sorted by place and give the first
    word, the label and how sure it is.
    """
    rules = signature_rules() if rules is None else rules
    keywords = sorted({word for rule in rules for word in _needed(rule)})

    def searched(words: Column, held: Column) -> Column:
        possible = F.filter(_rule_table(rules), lambda rule: F.size(F.array_except(rule["words"], held)) == 0)
        text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return bind(text, lambda text: F.array_sort(F.flatten(F.transform(possible, lambda rule: _places(text, rule)))))

    def result(words: Column) -> Column:
        held = F.array_intersect(words, F.split(F.lit(" ".join(keywords)), " "))
        found = bind(held, lambda held: F.when(F.size(held) > 0, searched(words, held)).otherwise(F.array().cast(FOUND)))
        return bind(found, lambda found: F.struct(
            F.size(words).cast("long").alias("n_words"), F.filter(found, lambda f: f["always"]).alias("general"),
            _settled(found).alias("licenses")))

    words = F.array_remove(F.split(F.translate(whole_text(), ascii_uppercase, ascii_lowercase), PARTING), "")
    return docs.select("doc_id", bind(words, result).alias("r")).select("doc_id", "r.*")


def license_digest(scanned: DataFrame) -> DataFrame:
    """Counts, places and labels of :func:`scan_licenses`; ``score`` is that of the surest match."""
    def labels(*found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(f, lambda m: m["label"]) for f in found]))), ",")

    starts = F.transform("general", lambda m: m["start"].cast("long"))
    sure = F.transform(F.concat("general", "licenses"), lambda m: m["sure"])
    return scanned.select(
        "doc_id", "n_words", F.size("general").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("general").alias("base_labels"),
        labels("general", "licenses").alias("labels"), F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"))
