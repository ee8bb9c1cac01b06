"""The command line runs the pipelines end to end."""

from __future__ import annotations

import os

from drivestats.__main__ import main
from drivestats.plans.ingest import curated_paths
from drivestats.tables import table_path


def test_ingest_save_and_query(spark, small_tables, scratch):
    landed = table_path(small_tables, "drive_readings")
    assert main(["ingest", landed, scratch]) == 0
    curated = curated_paths(scratch)
    assert all(os.path.exists(p) for p in curated.values())
    out = os.path.join(scratch, "results")
    assert main(["save", curated["avro"], out, "--sink", "documents"]) == 0
    assert os.path.exists(os.path.join(out, "spark", "query_2_2"))
    assert main(["query", "top_failed_models", small_tables, "--out", os.path.join(scratch, "q")]) == 0
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == 10
    assert main(["query", "no_such_query", small_tables]) == 2


def test_check_and_compare_commands(spark, small_tables, scratch, capsys):
    landed = table_path(small_tables, "drive_readings")
    assert main(["ingest", landed, scratch]) == 0
    assert main(["compare", landed, scratch]) == 0
    out = capsys.readouterr().out
    assert "query_2_2" in out and "parquet" in out
    assert main(["check", landed]) == 0
    assert "status" in capsys.readouterr().out
