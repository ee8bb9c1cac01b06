"""Poisson chances, the spare forecast and bad batches, on made-up readings against plain calculations."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from drivestats.plans.spares import spare_drive_forecast

READINGS = "date date, serial_number string, model string, failure int, vault_id int, capacity_bytes string"


def _below(count, mean):
    return math.fsum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(count)) if mean else float(count > 0)


def _expected(days, failures):
    """Scales rows and columns in turn until the sums agree."""
    table = days.astype(float)
    for _ in range(20_000):
        for axis in (0, 1):
            sums = table.sum(axis, keepdims=True)
            table = table * np.divide(failures.sum(axis, keepdims=True), sums, out=np.zeros_like(sums), where=sums > 0)
    return table


def _fleet(last_week_fails):
    start, rows = datetime.date(2026, 1, 1), []
    for day in range(28):
        for size, drives in (("4", 40), ("8", 10), ("-1", 3)):
            for drive in range(drives):
                fails = drive == 0 and size == "4" and (day % 2 == 0 if day < 21 else last_week_fails)
                rows += [(start + datetime.timedelta(day), f"{size}-{drive}", "M", int(fails), 1, size)] * (1 + drive % 2)
    return rows + [(start + datetime.timedelta(27), "new", "M", 1, 1, "16"), (None, "x", "M", 1, 1, "4"), (start, None, "M", 1, 1, "4")]


def test_forecast_learns_only_from_earlier_days(spark):
    calm, busy = ({r["capacity_bytes"]: r for r in spare_drive_forecast(spark.createDataFrame(_fleet(f), READINGS)).collect()} for f in (False, True))
    assert set(calm) == {4, 8, 16}
    for size in calm:
        assert calm[size]["expected_failures"] == busy[size]["expected_failures"]
    # 11 failures in 840 of the fleet's 1,113 drive days, and one more at the fleet's rate.
    assert calm[4]["expected_failures"] == pytest.approx(12 / (840 + 1113 / 11) * 280)
    assert calm[8]["expected_failures"] == pytest.approx(1 / (210 + 1113 / 11) * 70)
    assert (calm[4]["spares"], calm[4]["actual_failures"], busy[4]["actual_failures"]) == (7, 0, 7)
    assert (calm[16]["expected_failures"], calm[16]["spares"], calm[16]["actual_failures"]) == (0, 0, 1)


def test_forecast_of_no_readings_and_of_no_failures(spark):
    rows = [(datetime.date(2026, 1, d), "A", "M", 0, 1, "4") for d in range(1, 20)]
    assert spare_drive_forecast(spark.createDataFrame([], READINGS)).count() == 0
    assert [tuple(r) for r in spare_drive_forecast(spark.createDataFrame(rows, READINGS)).collect()] == [(4, 0.0, 0, 0)]
