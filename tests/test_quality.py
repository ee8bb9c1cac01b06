"""Data-quality reports account for every landed line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drivestats.operators import prepare, quality
from drivestats.tables import landed_readings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_and_quarantined_lines_cover_input_once(spark, data_root, folder):
    raw = landed_readings(spark, f"{data_root}/{folder}")
    kept = prepare.valid_lines(raw).select("source_file", "line_no")
    dropped = prepare.quarantine_invalid_readings(raw).select("source_file", "line_no")
    both = kept.unionByName(dropped).groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    lines = raw.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    assert both.exceptAll(lines).count() == 0 and lines.exceptAll(both).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_report_identities(spark, data_root, folder):
    raw = landed_readings(spark, f"{data_root}/{folder}")
    report = quality.ingest_validation_report(raw).collect()
    assert sum(r["lines"] for r in report) == raw.count()
    for r in report:
        assert r["lines"] == r["kept"] + r["headers"] + r["bad_vault_id"]
        assert 0 <= r["null_date"] <= r["kept"] and 0 <= r["null_failure"] <= r["kept"]
        assert r["repeated_lines"] >= 0
    assert sum(r["kept"] for r in report) == prepare.clean_readings(raw).count()


def test_repeated_readings_flags_resent_values(spark):
    from tests.fixtures import landed

    # Made-up drive day sent three times: a copy of one line and a re-send with a changed failure.
    a = landed(spark, [("2024-05-01", "S1", "M", "0", "3"), ("2024-05-01", "S1", "M", "0", "3")], source_file="f1")
    a = a.withColumn("line_no", F.lit(2).cast("long"))
    b = landed(spark, [("2024-05-01T00:00:00.000000", "S1", "M", "1", "3")], source_file="f2")
    c = landed(spark, [("2024-05-02", "S2", "M", "0", "3")], source_file="f2", first_line=3)
    rows = quality.repeated_readings(a.unionByName(b).unionByName(c)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["rows"], r["distinct_lines"], r["files"], r["differing"], r["failure_max"]) == (3, 2, 2, True, 1)
