"""Vector codes, license scans and fill-in-the-middle examples against plain calculations, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from drivestats.llm import fill_in_middle, licenses, vector_codes
from drivestats.llm.license_rules import signature_rules

DOCS = "doc_id bigint, text string, n int, start string"


def plain_codes(vectors, labels, rounds=4):
    """Codes, errors and codebooks by measuring every distance."""
    ids = sorted(vectors)
    parts = np.array([vectors[i] for i in ids]).reshape(len(ids), 4, -1).swapaxes(0, 1)
    books = parts[:, :256].copy()
    for turn in range(rounds + 1):
        apart = [((p[:, None] - b[None]) ** 2).sum(2) for p, b in zip(parts, books)]
        near = [a.argmin(1) for a in apart]
        for book, part, number in zip(books, parts, near):
            for entry in set(number.tolist()) if turn < rounds else ():
                book[entry] = part[number == entry].sum(0) // (number == entry).sum()
    codes = {v: "".join(f"{n[row]:02x}" for n in near) for row, v in enumerate(ids)}
    errors = {v: sum(int(a[row].min()) for a in apart) for row, v in enumerate(ids)}
    return codes, errors, {k: sum(errors[v] for v in ids if labels[v] == k) for k in set(labels.values())}, books


@pytest.mark.parametrize("rows", [3, 700])
def test_codes_equal_those_by_all_distances(spark, rows):
    rng = np.random.default_rng(1)
    made = {i: (rng.integers(-3, 4, 16) / rng.choice([4, 1024, 3000])).tolist() for i in range(rows)}
    labels = {i: [None, 1, 2][i % 3] for i in made}
    odd = [(900, None, 1), (901, [1.0] * 15 + [None], 1), (902, [float("nan")] * 16, 1), (903, [float("-inf")] * 16, None)]
    table = spark.createDataFrame([(i, made[i], labels[i]) for i in made] + odd, "vec_id bigint, embedding array<double>, label int")
    codes, errors, sums, books = plain_codes({i: np.floor(1024 * np.array(v)).astype(int) for i, v in made.items()}, labels)
    found = vector_codes.compress_vectors(table.repartition(5)).collect()
    assert sorted(r["vec_id"] for r in found) == sorted(made)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    for r in found:
        assert (r["code"].hex(), r["error"], r["label_error"], r["codebooks_sha256"]) == (
            codes[r["vec_id"]], errors[r["vec_id"]], sums[labels[r["vec_id"]]], digest)


def test_codes_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [], None), (3, [1e30, 0.0, 0.0, 0.0, 1.0], 1)]
    assert sorted(r["error"] for r in vector_codes.compress_vectors(spark.createDataFrame(rows, schema)).collect()) == [0, 0, 0, 0]


def test_decoded_vectors_are_near(spark):
    rng = np.random.default_rng(2)
    table = spark.createDataFrame([(i, rng.normal(size=8).tolist(), 0) for i in range(100)], "vec_id bigint, embedding array<double>, label int")
    numbers = vector_codes.whole_numbers(table, "embedding")
    books = vector_codes.fit_codebooks(numbers)
    for r in vector_codes.decode_vectors(vector_codes.encode_vectors(numbers, books), books).join(table, "vec_id").collect():
        assert np.abs(np.array(r["vector"]) - r["embedding"]).max() <= 1 / 1024


def test_licenses_are_found_and_settled(spark):
    texts = {
        None: "", "": "", "Nothing here, mit freundlichen Worten": "", "x" * 70_000 + " MIT license": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "see https://opensource.org/licenses/MIT": "mit", "GNU General Public License": "gpl",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0", "the MİT license": "",
    }
    rows = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r for r in licenses.license_digest(licenses.scan_licenses(rows)).collect()}
    for i, want in enumerate(texts.values()):
        assert found[i]["labels"] == want
        assert (found[i]["score"] > 0) == bool(want)
    assert licenses.scan_licenses(rows.limit(0)).count() == 0
    assert len(signature_rules()) > 200


def test_general_names_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["GNU", "general", "public", "License", "apache", "license", "cc", "by", "mit", "é", "𝔘x", "-", ", ", "\n", "data"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(60)] + ["cc by " * 3000]
    rows = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for r in licenses.license_digest(licenses.scan_licenses(rows)).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        at = [(i, label) for name, label in names.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in at]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(at), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))


def test_examples_match_a_plain_cut(spark):
    rng = random.Random(4)
    texts = [None, "", "\n", "\n\n", "one", "one\n", "with <S> inside\nx"] + [
        "".join(rng.choice(["é", "a b", "\n", "𝔘", "\r\n", "<", "S>"]) for _ in range(rng.randint(1, 60))) for _ in range(200)] + ["line\n" * 50_000]
    rows = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r for r in fill_in_middle.fill_in_middle(rows).collect()}
    digests = {r["doc_id"]: r for r in fill_in_middle.example_digest(fill_in_middle.fill_in_middle(rows)).collect()}
    forms = set()
    for i, text in enumerate(t or "" for t in texts):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        low, high = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
            want = (len(lines), "plain", None, None, text)
        elif h[3] % 100 < 50:
            want = (len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = (len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(found[i])[1:] == want
        assert digests[i]["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        forms.add(want[1])
    assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(rows.limit(0)).count() == 0
