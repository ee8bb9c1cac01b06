"""Round trips through every source and sink, in fresh folders."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from drivestats.operators import failures, prepare
from drivestats.plans import export, ingest, publish
from drivestats.schema import CURATED_SCHEMA, RESULT_SCHEMAS
from drivestats.sources import documents
from tests.fixtures import dirty, landed

# Made-up readings whose text must survive every format unchanged.
TRICKY = [
    (dt.date(2024, 1, 1), "S1", "NORDVAL NV14000S ", 1, 10),
    (dt.date(2024, 1, 1), "S2", "ORBIS 6T,R2", 0, 10),
    (dt.date(2024, 1, 2), "S3", 'QUOTE "Q" 1', None, 11),
    (None, "S4", " LEAD", 1, 12),
    (dt.date(2024, 1, 2), None, "plain", 1, 12),
]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_documents_overwrite_and_append(spark, scratch):
    q22 = failures.top_failed_vaults(prepare.clean_readings(dirty(spark)))
    documents.save_documents(q22, scratch, "query_2_2")
    documents.save_documents(q22, scratch, "query_2_2")
    schema = RESULT_SCHEMAS["query_2_2"]
    back = documents.load_documents(spark, scratch, "query_2_2", schema)
    assert back.schema == schema
    assert back.count() == 5
    documents.save_documents(q22, scratch, "query_2_2", mode="append")
    back = documents.load_documents(spark, scratch, "query_2_2", schema)
    assert back.count() == 10
    assert _multiset(back.distinct()) == _multiset(q22)
    with pytest.raises(ValueError):
        documents.save_documents(q22, scratch, "x", mode="upsert")


def test_publish_documents_append_twice(spark, scratch):
    clean = prepare.clean_readings(dirty(spark))
    publish.publish_documents(clean, scratch)
    publish.publish_documents(clean, scratch, mode="append")
    back = documents.load_documents(spark, scratch, "query_1", RESULT_SCHEMAS["query_1"])
    assert back.count() == 6


def _file_lines(folder):
    parts = glob.glob(os.path.join(folder, "part-*"))
    assert len(parts) == 1
    return open(parts[0], encoding="utf-8").read().splitlines()


def test_export_daily_csv_single_ordered_file(spark, scratch):
    q1 = failures.daily_vault_failures(prepare.clean_readings(dirty(spark)))
    path = os.path.join(scratch, "query_1.csv")
    lines = [r["line"] for r in export.export_daily_failures_csv(spark, q1, path).orderBy("line_no").collect()]
    assert lines == ["date,vault_id,count", "2023-04-02,1002,4", "2023-04-02,1001,3", "2023-04-01,1000,2"]
    assert _file_lines(path) == lines


def test_export_ranking_report_quotes_fields(spark, scratch):
    made_up = [
        ("2024-01-01", "S1", 'A,"B"', "1", "5"),
        ("2024-01-01", "S2", "C", "0", "6"),
    ]
    clean = prepare.clean_readings(landed(spark, made_up))
    path = os.path.join(scratch, "query_2.csv")
    out = export.export_ranking_report(spark, failures.top_failed_models(clean), failures.top_failed_vaults(clean), path)
    lines = [r["line"] for r in out.orderBy("line_no").collect()]
    assert lines == [
        "model,failures_count", '"A,""B""",1', "C,0",
        "vault_id,failures_count,list_of_models", '5,1,"A,""B"""', "6,0,",
    ]
    assert _file_lines(path) == lines


def test_mongodb_backend_needs_the_connector(spark, scratch):
    df = spark.createDataFrame(TRICKY, CURATED_SCHEMA)
    with pytest.raises(Exception, match="(?i)mongodb"):
        documents.save_documents(df, scratch, "query_1", backend="mongodb", options={"connection.uri": "mongodb://example.invalid"})
    with pytest.raises(ValueError):
        documents.save_documents(df, scratch, "query_1", backend="couch")


def test_publishing_passes_the_document_backend_on(spark, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(publish, "save_documents", lambda df, root, name, **how: seen.append((name, how["backend"], how["options"])))
    readings = spark.createDataFrame([], CURATED_SCHEMA)
    publish.publish_documents(readings, scratch, backend="mongodb", options={"connection.uri": "mongodb://store"})
    assert seen == [(name, "mongodb", {"connection.uri": "mongodb://store"}) for name in ("query_1", "query_2_1", "query_2_2")]
