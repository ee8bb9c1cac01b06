"""The fused DataFrame operators agree with the independent SQL forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drivestats.operators import failures, failures_sql, prepare
from drivestats.tables import landed_readings
from tests.fixtures import dirty


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def readings(spark, tables):
    return prepare.clean_readings(landed_readings(spark, tables))


def test_daily_and_models_agree(readings):
    assert _rows(failures.daily_vault_failures(readings)) == _rows(failures_sql.daily_vault_failures_sql(readings))
    assert _rows(failures.top_failed_models(readings)) == _rows(failures_sql.top_failed_models_sql(readings))


def test_left_join_form_equals_fused_ranking(readings):
    assert _rows(failures.top_failed_vaults(readings)) == _rows(failures_sql.top_vaults_left_join(readings))


def test_inner_join_form_equals_failed_only_ranking(readings):
    assert _rows(failures.top_failed_vaults_failed_only(readings)) == _rows(failures_sql.top_vaults_inner_join(readings))


def test_left_and_inner_differ_on_a_sparse_slice(spark, readings):
    first_day = readings.agg(F.min("date")).first()[0]
    low_vaults = [r["vault_id"] for r in readings.select("vault_id").distinct().orderBy("vault_id").limit(12).collect()]
    sparse = readings.filter((F.col("date") == F.lit(first_day)) & F.col("vault_id").isin(low_vaults))
    left = _rows(failures_sql.top_vaults_left_join(sparse))
    inner = _rows(failures_sql.top_vaults_inner_join(sparse))
    assert left == _rows(failures.top_failed_vaults(sparse))
    assert inner == _rows(failures.top_failed_vaults_failed_only(sparse))
    assert len(inner) <= len(left)
    assert all(count > 0 for _, count, _ in inner)


def test_forms_agree_on_dirty_lines(spark):
    clean = prepare.clean_readings(dirty(spark))
    assert _rows(failures.top_failed_vaults(clean)) == _rows(failures_sql.top_vaults_left_join(clean))
    assert _rows(failures.top_failed_vaults_failed_only(clean)) == _rows(failures_sql.top_vaults_inner_join(clean))
