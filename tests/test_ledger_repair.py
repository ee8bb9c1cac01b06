"""The vault ledger and the repair of vault ids, on made-up readings with results worked out by hand."""

from __future__ import annotations

import datetime

from drivestats.plans.ingest import curated_paths, quarantine_path
from drivestats.plans.ledger import vault_drive_ledger
from drivestats.plans.repair import ingest_with_repairs
from drivestats.schema import RAW_SCHEMA


def _day(n):
    return datetime.date(2026, 2, n)


def test_ledger_follows_moves_failures_and_silent_drives(spark):
    rows = [  # drive, day, failure, vault
        ("A", 1, 0, 7), ("A", 2, 0, 8), ("A", 4, 0, 8),  # moves, skips a day, stays to the end
        ("B", 1, 0, 7), ("B", 2, 1, 7), ("B", 3, 0, 9),  # fails; the later row doesn't count
        ("C", 1, None, 7), ("C", 2, 0, 7),  # stops reporting
        ("D", 2, 0, 8), ("D", 3, 1, 7),  # moves and fails on one day
    ]
    table = spark.createDataFrame([(s, _day(d), f, v) for s, d, f, v in rows], "serial_number string, date date, failure int, vault_id int")
    got = {(r["date"].day, r["vault_id"]): tuple(r)[2:] for r in vault_drive_ledger(table).collect()}
    assert got == {  # added, failed, removed, drives
        (1, 7): (3, 0, 0, 3), (2, 7): (0, 1, 1, 1), (2, 8): (2, 0, 0, 2), (3, 7): (1, 1, 1, 0), (3, 8): (0, 0, 1, 1)}
    assert vault_drive_ledger(table.where("false")).count() == 0


def test_repair_takes_the_vault_of_the_nearest_day(spark, scratch):
    lines = [  # day, drive, vault, expected vault of unreadable ones
        ("2026-02-02", "S", "7", ...), ("2026-02-04", "S", "8", ...), ("2026-02-04", "S", "9", ...), ("2026-02-06", "S", "8", ...),
        ("2026-02-01", "S", "?", 7), ("2026-02-02", "S", None, 7), ("2026-02-03", "S", "", 7), ("2026-02-03", "S", "", 7),
        ("2026-02-05", "S", "x", None), ("2026-02-09", "S", "-1", 8), ("2026-02-05", "S", " 12\t", 12),
        (None, "S", "x", None), ("2026-02-05", None, "x", None), ("2026-02-05", "T", "x", None), (None, None, "5 ", 5),
    ]
    raw = [(day, drive, "M", "0", vault, *[None] * 9, "f", n) for n, (day, drive, vault, _) in enumerate(lines)]
    header = ("date", "serial_number", "model", "failure", "vault_id", *[None] * 9, "f", 99)
    got = ingest_with_repairs(spark, spark.createDataFrame([*raw, header], RAW_SCHEMA), scratch).collect()
    assert {r["line_no"]: r["vault_id"] for r in got} == {n: line[3] for n, line in enumerate(lines) if line[3] is not ...}
    assert len(got) == 11
    assert spark.read.parquet(curated_paths(scratch)["parquet"]).count() == 4 + 7
    left = {(r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine_path(scratch)).collect()}
    assert left == {(8, "bad_vault_id"), (11, "bad_vault_id"), (12, "bad_vault_id"), (13, "bad_vault_id"), (99, "header")}
