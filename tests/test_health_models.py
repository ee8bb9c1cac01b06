"""Learned models: the risk score ranks failing drives first."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from drivestats.operators import prepare
from drivestats.plans import health_models
from drivestats.schema import SMART_COUNTERS
from drivestats.tables import landed_readings


def _readings(spark, tables):
    return prepare.with_counters(prepare.clean_readings(landed_readings(spark, tables), *SMART_COUNTERS))


def test_risk_model_scores_last_week_with_auc(spark, tables, scratch):
    path = os.path.join(scratch, "risk")
    scored = health_models.failure_risk_model(_readings(spark, tables), path).cache()
    assert PipelineModel.load(path) is not None
    dates = [r["date"] for r in scored.select("date").distinct().collect()]
    assert len(dates) == 7
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.7
    # Drive days that are alike train as one row, and each of them counts.
    days = spark.read.parquet(f"{path}-features")
    training = spark.read.parquet(f"{path}-training")
    earlier = days.where(F.col("date") < F.date_sub(F.lit(min(dates)), 7)).count()
    assert training.agg(F.sum("drive_days")).first()[0] == earlier > training.count()


def test_ranges_keep_rare_high_values_apart(spark):
    # Made-up counters: missing, mostly 0 and a few errors.
    values = [-1] * 5 + [0] * 1000 + [1, 2, 50, 900]
    ranges = health_models.value_ranges(df := spark.createDataFrame([(v,) for v in values], "errors long"), ["errors"])
    found = {r["errors"]: r["errors_range"] for r in ranges.transform(df).distinct().collect()}
    assert len(set(found.values())) == len(found) <= 32


def test_health_clusters_cover_every_drive(spark, tables, scratch):
    readings = _readings(spark, tables)
    clusters = health_models.drive_health_clusters(readings, os.path.join(scratch, "clusters"), k=4)
    drives = readings.filter("serial_number IS NOT NULL AND date IS NOT NULL").select("serial_number").distinct()
    assert clusters.count() == drives.count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= set(range(4))


def test_features_are_written_once_and_read_from_there(spark, small_tables, scratch):
    clusters = health_models.drive_health_clusters(_readings(spark, small_tables), os.path.join(scratch, "clusters"), k=2)
    assert clusters.inputFiles() and all("/clusters-features/" in f for f in clusters.inputFiles())
