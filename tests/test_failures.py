"""Failure queries on small landed tables with dirty lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from drivestats.operators import failures, prepare
from tests.fixtures import dirty, landed

D = dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_strict_preparation_drops_headers_and_bad_vaults(spark):
    raw = dirty(spark)
    assert prepare.clean_readings(raw).count() == 17
    assert prepare.project_readings(raw).count() == 20
    reasons = sorted(r["reason"] for r in prepare.quarantine_invalid_readings(raw).collect())
    assert reasons == ["bad_vault_id", "bad_vault_id", "header"]


def test_daily_vault_failures_exact_counts_in_order(spark):
    got = rows(failures.daily_vault_failures(prepare.clean_readings(dirty(spark))))
    assert got == [(D(2023, 4, 2), 1002, 4), (D(2023, 4, 2), 1001, 3), (D(2023, 4, 1), 1000, 2)]


def test_top_failed_models_keeps_healthy_models_and_cuts_ties(spark):
    clean = prepare.clean_readings(dirty(spark))
    assert rows(failures.top_failed_models(clean)) == [
        ("DELTA", 5), ("ALPHA2", 4), ("ALPHA", 3), ("BETA X", 3), ("GAMMA", 0)
    ]
    assert rows(failures.top_failed_models(clean, k=3)) == [("DELTA", 5), ("ALPHA2", 4), ("ALPHA", 3)]


def test_top_failed_vaults_lists_sorted_distinct_failed_models(spark):
    clean = prepare.clean_readings(dirty(spark))
    expected = [
        (1003, 5, "DELTA"), (1001, 4, "ALPHA,BETA X"), (1002, 4, "ALPHA2"), (1000, 2, "ALPHA,BETA X"), (1004, 0, "")
    ]
    assert rows(failures.top_failed_vaults(clean)) == expected
    assert rows(failures.top_failed_vaults_failed_only(clean)) == expected[:4]


def test_lenient_preparation_keeps_false_header_model(spark):
    lenient = prepare.project_readings(dirty(spark))
    models = rows(failures.top_failed_models(lenient))
    assert ("ALPHA", 5) in models
    assert models[-1] == ("model", None)
    vaults = dict((v, (c, m)) for v, c, m in rows(failures.top_failed_vaults(lenient)))
    assert vaults[None] == (1, "")
    assert vaults[-5] == (1, "ALPHA")


def test_header_only_input_gives_typed_empty_results(spark):
    # A made-up landed file holding only its header line.
    raw = landed(spark, [("date", "serial_number", "model", "failure", "vault_id")])
    clean = prepare.clean_readings(raw)
    q1 = failures.daily_vault_failures(clean)
    assert q1.count() == 0
    assert [f.dataType.simpleString() for f in q1.schema.fields] == ["date", "int", "bigint"]
    assert failures.top_failed_models(clean).count() == 0
    assert failures.top_failed_vaults(clean).count() == 0


def test_repeats_nulls_and_unreadable_values(spark):
    # Made-up lines with the kinds of damage that landed files carry.
    lines = [
        ("2023-04-05", "S1", "M,1", "1", "7"),
        ("2023-04-05", "S1", "M,1", "1", "7"),  # the same failed line twice counts twice
        ("2023-04-05", "S2", "M2", None, "7"),  # NULL failure: kept, ignored by sums
        ("2023-04-05", "S3", None, "1", "7"),  # NULL model on a failed row
        ("2023-02-30", "S4", "M2", "1", "8"),  # impossible day reads as NULL
        ("junk", "S5", "M2", "1", "8"),
        ("2023-04-05", "S6", "M2", "1", " 12"),
        ("2023-04-05", "S7", "M2", "1", "1.0"),
        ("2023-04-05", "S8", "M2", "1", "99999999999"),
        ("2023-04-05", "S9", "M2", "1", "١٠"),
    ]
    clean = prepare.clean_readings(landed(spark, lines))
    assert clean.count() == 6
    assert rows(failures.daily_vault_failures(clean)) == [(D(2023, 4, 5), 7, 3), (None, 8, 2)]
    daily = dict(((d, v), c) for d, v, c in rows(failures.daily_vault_failures(clean, counts=(2, 3))))
    assert daily == {(D(2023, 4, 5), 7): 3, (None, 8): 2}
    vaults = rows(failures.vault_failed_models(clean).orderBy("vault_id"))
    assert vaults == [(7, 3, ["M,1"], 1), (8, 2, ["M2"], 1)]
    models = dict(rows(failures.model_failure_totals(clean)))
    assert models == {"M,1": 2, "M2": 2, None: 1}


def test_five_or_more_is_not_at_least_four(spark):
    # Made-up failed readings of one vault day.
    lines = [("2023-04-01", f"S{i}", "M", "1", "9") for i in range(5)]
    assert failures.daily_vault_failures(prepare.clean_readings(landed(spark, lines))).count() == 0


def test_zero_in_counts_keeps_healthy_groups(spark):
    # Made-up readings of two vaults.
    lines = [("2023-04-01", "S1", "M", "0", "9"), ("2023-04-01", "S2", "M", "1", "10")]
    got = rows(failures.daily_vault_failures(prepare.clean_readings(landed(spark, lines)), counts=(0, 1)))
    assert got == [(D(2023, 4, 1), 10, 1), (D(2023, 4, 1), 9, 0)]


def test_parsing_rules(spark):
    from drivestats.functions import parsing

    df = spark.createDataFrame(
        [("2026-02-03T00:00:00.000000", " 12", "-5"), ("2026-02-03 00:00:00", "+5", "1.0"), ("2026-02-30", "\t7\n", "")],
        "d string, a string, b string",
    )
    got = df.select(
        parsing.reading_day("d"), parsing.strict_int("a"), parsing.strict_int("b"), parsing.plain_digits("a")
    ).collect()
    assert [tuple(r) for r in got] == [
        (D(2026, 2, 3), 12, -5, False), (D(2026, 2, 3), None, None, False), (None, 7, None, False)
    ]
    assert spark.range(1).select(parsing.plain_digits(F.lit("0042"))).first()[0] is True
