"""The corpus pipeline's stages on made-up rows with NULL and repeated ids and clashing column names."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id bigint, text string, source string, spans int, copies int, copy string, severity string, toxic string, component_id int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(60)) for _ in range(12)]
    texts += [None, "", texts[0], texts[1] + " more"]
    texts[2] += " password = abcdefghijklmnop1"  # made up for the test
    ids = [None, None, 3, 3, *range(4, len(texts))]
    return [(i, t, "a", 1, 2, "c", "s", "t", 5) for i, t in zip(ids, texts, strict=True)]


def test_stages_keep_every_other_document(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(repr, left.collect())) == sorted(repr(r) for r in docs.collect() if r["text"] not in (rows[14][1], rows[15][1]) or r["doc_id"] is None)
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == len(rows)
    assert sum("[SECRET]" in (r["text"] or "") for r in masked.collect()) == 1
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert len(rows) <= mixed.count() <= 2 * len(rows)
