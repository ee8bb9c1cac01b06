"""Streams over landed files built by the tests, stopped and restarted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from drivestats.operators import failures, prepare
from drivestats.streaming import alerts, ingest, silent, totals
from tests.fixtures import landed

# Made-up landed files: the second re-sends a reading late and repeats a line.
FILE_A = [
    ("2024-03-01", "S1", "A", "1", "1"),
    ("2024-03-01", "S2", "B", "1", "1"),
    ("2024-03-02", "S3", "A", "0", "2"),
    ("date", "serial_number", "model", "failure", "vault_id"),
    ("2024-03-02", "S4", "B", "1", "2"),
]
FILE_B = [
    ("2024-03-01", "S5", "A", "1", "1"),  # late reading for an earlier day
    ("2024-03-02", "S6", "C", "1", "2"),
    ("2024-03-02", "S7", "C", "1", "x"),
]
FILE_C = [
    ("2024-03-01", "S8", "A", "1", "1"),
    ("2024-03-01", "S9", "A", "1", "1"),  # pushes (03-01, 1) past 4 failures
    ("2024-03-03", "S1", "A", "1", "3"),
]


def _land(spark, root, name, lines, first_line=2, folder=None):
    path = os.path.join(root, "landing", folder or name)
    landed(spark, lines, source_file=name, first_line=first_line).coalesce(1).write.parquet(path)
    return landed(spark, lines, source_file=name, first_line=first_line)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_failures_stream_restarts_without_double_counting(spark, scratch):
    a = _land(spark, scratch, "f_a.csv", FILE_A)
    b = _land(spark, scratch, "f_b.csv", FILE_B)
    args = (spark, os.path.join(scratch, "landing", "*"), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    first = totals.stream_daily_vault_failures(*args)
    assert _rows(first) == _rows(failures.daily_vault_failures(prepare.clean_readings(a.unionByName(b))))
    c = _land(spark, scratch, "f_c.csv", FILE_C)
    again = totals.stream_daily_vault_failures(*args)
    everything = a.unionByName(b).unionByName(c)
    assert _rows(again) == _rows(failures.daily_vault_failures(prepare.clean_readings(everything)))
    assert (None, None) not in {(r["date"], r["vault_id"]) for r in again.collect()}


def test_rankings_and_totals_streams(spark, scratch):
    parts = [_land(spark, scratch, n, lines) for n, lines in (("f_a.csv", FILE_A), ("f_b.csv", FILE_B))]
    landing = os.path.join(scratch, "landing", "*")
    models = totals.stream_model_failure_totals(spark, landing, os.path.join(scratch, "m"), os.path.join(scratch, "mk"))
    vaults = totals.stream_vault_rankings(spark, landing, os.path.join(scratch, "v"), os.path.join(scratch, "vk"))
    clean = prepare.clean_readings(parts[0].unionByName(parts[1]))
    assert _rows(models) == _rows(failures.model_failure_totals(clean))
    assert [tuple(r) for r in vaults.collect()] == [tuple(r) for r in failures.top_failed_vaults(clean).collect()]


def test_ingest_stream_drops_lines_seen_before(spark, scratch):
    a = _land(spark, scratch, "f_a.csv", FILE_A)
    args = (spark, os.path.join(scratch, "landing", "*"), os.path.join(scratch, "cur"), os.path.join(scratch, "q"),
            os.path.join(scratch, "ck"))
    ingest.stream_ingest_dedup(*args)
    # Part of the same file lands again in another folder: every line is a repeat.
    _land(spark, scratch, "f_a.csv", FILE_A[:2], folder="f_a_again")
    out = ingest.stream_ingest_dedup(*args)
    assert out.count() == prepare.clean_readings(a).count() == 4
    quarantined = spark.read.parquet(os.path.join(scratch, "q"))
    assert [r["reason"] for r in quarantined.collect()] == ["header"]


def test_alerts_fire_once_at_the_first_reaching_row(spark, scratch):
    _land(spark, scratch, "f_a.csv", FILE_A)
    args = (spark, os.path.join(scratch, "landing", "*"), os.path.join(scratch, "alerts"), os.path.join(scratch, "ck"))
    alerts.stream_failure_alerts(*args)
    _land(spark, scratch, "f_b.csv", FILE_B)
    got = {(str(r["date"]), r["vault_id"]): (r["source_file"], r["line_no"], r["failures_at_alert"])
           for r in alerts.stream_failure_alerts(*args).collect()}
    assert got == {
        ("2024-03-01", 1): ("f_a.csv", 3, 2),
        ("2024-03-02", 2): ("f_b.csv", 3, 2),
    }


def test_compacted_totals_read_the_same(spark, scratch):
    a = _land(spark, scratch, "f_a.csv", FILE_A)
    landing = os.path.join(scratch, "landing", "*")
    out, ck = os.path.join(scratch, "m"), os.path.join(scratch, "mk")
    totals.stream_model_failure_totals(spark, landing, out, ck)
    totals.compact(spark, out, ["model"], ["failures_count"])
    b = _land(spark, scratch, "f_b.csv", FILE_B)
    after = totals.stream_model_failure_totals(spark, landing, out, ck)
    expected = failures.model_failure_totals(prepare.clean_readings(a.unionByName(b)))
    assert _rows(after) == _rows(expected)
    totals.compact(spark, out, ["model"], ["failures_count"])
    assert _rows(totals.latest(spark, out, ["model"], ["failures_count"])) == _rows(expected)


def test_streams_with_only_invalid_lines(spark, scratch):
    _land(spark, scratch, "f_h.csv", [("date", "serial_number", "model", "failure", "vault_id"), ("2024-03-01", "S1", "A", "1", "x")])
    landing = os.path.join(scratch, "landing", "*")
    curated = ingest.stream_ingest_dedup(
        spark, landing, os.path.join(scratch, "c"), os.path.join(scratch, "q"), os.path.join(scratch, "ck")
    )
    assert curated.count() == 0 and curated.columns == ingest.CURATED_COLUMNS
    fired = alerts.stream_failure_alerts(spark, landing, os.path.join(scratch, "a"), os.path.join(scratch, "ak"))
    assert fired.count() == 0


def test_totals_compact_on_their_own(spark, scratch):
    parts = [_land(spark, scratch, n, lines) for n, lines in (("f_a.csv", FILE_A), ("f_b.csv", FILE_B), ("f_c.csv", FILE_C))]
    from drivestats.streaming.source import landed_stream

    landing = os.path.join(scratch, "landing", "*")
    out, ck = os.path.join(scratch, "m"), os.path.join(scratch, "mk")
    rows = prepare.clean_readings(landed_stream(spark, landing))
    totals.maintain(rows, ["model"], [F.sum("failure").alias("failures_count")], out, ck)
    assert os.path.isdir(out + "_snapshots")
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert _rows(totals.latest(spark, out, ["model"], ["failures_count"])) == _rows(
        failures.model_failure_totals(prepare.clean_readings(everything))
    )


def test_totals_before_anything_has_landed(spark, scratch):
    os.makedirs(os.path.join(scratch, "landing"))
    args = (spark, os.path.join(scratch, "landing", "*"), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert totals.stream_daily_vault_failures(*args).count() == 0
    a = _land(spark, scratch, "f_a.csv", FILE_A)
    assert _rows(totals.stream_daily_vault_failures(*args)) == _rows(failures.daily_vault_failures(prepare.clean_readings(a)))


def test_silent_drives_are_withdrawn_when_they_return_or_failed(spark, scratch):
    args = (spark, os.path.join(scratch, "landing", "*"), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))

    def silent_now():
        return {r["serial_number"]: (r["last_date"].day, r["vault_id"], r["silent_days"]) for r in silent.stream_silent_drives(*args).collect()}

    _land(spark, scratch, "f_a.csv", [
        ("2024-03-01", "back", "A", "0", "1"), ("2024-03-01", "failed", "A", "0", "1"),
        ("2024-03-02", "gone", "A", None, "9"), ("2024-03-02", "gone", "A", "0", "8"), ("2024-03-01", "gone", "A", "0", "1"),
        ("2024-03-03", "late", "A", "0", "1"), ("2024-03-05", "here", "A", "0", "1"), (None, "undated", "A", "0", "1")])
    assert silent_now() == {"back": (1, 1, 4), "failed": (1, 1, 4), "gone": (2, 8, 3)}
    _land(spark, scratch, "f_b.csv", [
        ("2024-03-04", "back", "A", "0", "1"), ("2024-02-01", "failed", "A", "1", "1"), ("2024-03-06", "here", "A", "0", "1")])
    assert silent_now() == {"gone": (2, 8, 4), "late": (3, 1, 3)}
    assert silent_now() == {"gone": (2, 8, 4), "late": (3, 1, 3)}


def test_files_that_wait_are_taken_together_in_order_of_arrival(spark, scratch):
    # The first file to arrive sorts last by name.
    _land(spark, scratch, "z.csv", [("2024-03-01", "S1", "A", "1", "1"), ("2024-03-01", "S2", "A", "1", "1")])
    _land(spark, scratch, "a.csv", [("2024-03-01", "S3", "A", "1", "1"), ("2024-03-01", "S4", "A", "1", "1")])
    landing, ck = os.path.join(scratch, "landing", "*"), os.path.join(scratch, "ck")
    fired = alerts.stream_failure_alerts(spark, landing, os.path.join(scratch, "alerts"), ck).collect()
    assert [(r["source_file"], r["line_no"], r["failures_at_alert"]) for r in fired] == [("z.csv", 3, 2)]
    assert [name for name in os.listdir(os.path.join(ck, "commits")) if name.isdigit()] == ["0"]


def test_ingest_writes_few_files(spark, scratch):
    _land(spark, scratch, "f_a.csv", [("2024-03-01", f"S{i}", "A", "0", "1") for i in range(500)])
    curated = ingest.stream_ingest_dedup(spark, os.path.join(scratch, "landing", "*"), *(os.path.join(scratch, d) for d in ("c", "q", "ck")))
    assert curated.count() == 500 and len(curated.inputFiles()) == 1
