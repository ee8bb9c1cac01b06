"""Learned views of drive health: a failure-risk classifier and health
profiles by clustering.

Both train with Spark ML on features built by DataFrame operations: one
row per drive day, counters of that day, and running maxima over the
drive's earlier days (a window per drive, bounded by the day span).
Training passes over the features many times, so they are written once,
beside the model, and read from there.  Trained models are saved, so
scoring can be repeated without training.

Trees only ask on which side of a bound a value lies.  So the classifier's
features are cut into ranges first, and drive days that agree in all of
them train as one row that weighs as much as they do.  Every drive day
counts, but the trees pass over far fewer rows, whose number soon stops
growing with the table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivestats.session import tasks_for

COUNTERS = (
    "s5_reallocated_sectors",
    "s187_uncorrectable_errors",
    "s188_command_timeouts",
    "s194_temperature_c",
    "s197_pending_sectors",
    "s198_offline_uncorrectable",
    "s199_crc_errors",
    "s9_power_on_hours",
)
ERROR_COUNTERS = (
    "s5_reallocated_sectors",
    "s187_uncorrectable_errors",
    "s188_command_timeouts",
    "s197_pending_sectors",
    "s198_offline_uncorrectable",
    "s199_crc_errors",
)
#: Ranges that half of the bounds of a feature would make; a tree looks at up to 32 in all.
HALF = 16


def drive_days(readings: DataFrame) -> DataFrame:
    """One row per drive day: counters (largest that day), model, failed flag.

    ``readings`` are curated readings carrying numeric counters
    (:func:`drivestats.operators.prepare.with_counters`).
    """
    rows = readings.filter(F.col("date").isNotNull() & F.col("serial_number").isNotNull())
    # With each drive in one place, what follows its days needs no shuffle of its own.
    return rows.repartition("serial_number").groupBy("serial_number", "date").agg(
        F.min("model").alias("model"),
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failed"),
        *[F.max(c).alias(c) for c in COUNTERS],
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as the new Parquet folder ``path``."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def risk_features(days: DataFrame, horizon: int = 7) -> DataFrame:
    """Drive-day features from that day and earlier ones, and the label:
    whether the drive fails on that day or within ``horizon`` days after."""
    by_drive = Window.partitionBy("serial_number").orderBy("day_no")
    history = by_drive.rowsBetween(Window.unboundedPreceding, 0)
    ahead = by_drive.rangeBetween(0, horizon)
    df = days.withColumn("day_no", F.unix_date("date"))
    cols = {f"{c}_max": F.max(c).over(history) for c in ERROR_COUNTERS}
    cols.update({f"{c}_rise": F.col(c) - F.lag(c).over(by_drive) for c in ERROR_COUNTERS})
    cols["age_days"] = F.col("day_no") - F.min("day_no").over(history)
    cols["label"] = F.max("failed").over(ahead).cast("int")
    return df.withColumns(cols)


def _numeric_features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("s") and c[1:2].isdigit()] + ["age_days"]


def scoring_start(days: DataFrame, window_days: int = 7) -> DataFrame:
    """The first of the last ``window_days`` distinct days present, as one row.

    The distinct days are few (the day span), so the top-k runs on one
    small aggregate.
    """
    last = days.select("date").distinct().orderBy(F.desc("date")).limit(window_days)
    return last.agg(F.min("date").alias("score_from"))


def value_ranges(df: DataFrame, features: list[str]) -> Bucketizer:
    """Cuts each feature ``c`` into at most 32 ranges, numbered in ``c_range``.

    Half of the bounds split all rows evenly, the others those above 0, so
    a counter that is mostly 0 keeps its few high values apart.
    """
    every = [i / HALF for i in range(1, HALF)]
    above = [i / (HALF - 1) for i in range(HALF - 1)]
    found = df.agg(*[
        F.percentile_approx(value, shares, 1000).alias(f"{c}_{name}") for c in features
        for name, value, shares in (("every", F.col(c), every), ("above", F.when(F.col(c) > 0, F.col(c)), above))]).first()
    bounds = [sorted({0.0, *map(float, found[f"{c}_every"] or []), *map(float, found[f"{c}_above"] or [])}) for c in features]
    return Bucketizer(inputCols=features, outputCols=[f"{c}_range" for c in features],
                      splitsArray=[[-float("inf"), *b, float("inf")] for b in bounds])


def failure_risk_model(readings: DataFrame, model_path: str, horizon: int = 7, seed: int = 7) -> DataFrame:
    """Train on drive days before the last week and score the last week.

    Training days end ``horizon`` days before the scored week, so no
    training label looks into the scored days.  The fitted pipeline is
    saved to ``model_path``.  Returns ``date, serial_number, risk, label``
    for every scored drive day.
    """
    feats = _written(risk_features(drive_days(readings), horizon), f"{model_path}-features")
    score_from = scoring_start(feats).first()["score_from"]
    numeric = _numeric_features(feats)
    feats = feats.fillna(-1, numeric).fillna("(no model)", ["model"])
    train = feats.filter(F.col("date") < F.date_sub(F.lit(score_from), horizon))
    score = feats.filter(F.col("date") >= F.lit(score_from))
    ranges = value_ranges(train, numeric)
    inputs = ranges.getOutputCols()
    alike = ranges.transform(train).groupBy("model", "label", *inputs).agg(F.count("*").cast("double").alias("drive_days"))
    alike = _written(alike, f"{model_path}-training")
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="model", outputCol="model_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["model_ix"], outputCols=["model_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=inputs + ["model_vec"], outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", weightCol="drive_days", maxIter=40, maxDepth=4, seed=seed),
        ]
    )
    fitted = pipeline.fit(alike.repartition(tasks_for(alike.sparkSession, alike.count())))
    model = PipelineModel([ranges, *fitted.stages])
    model.write().save(model_path)
    scored = PipelineModel.load(model_path).transform(score)
    return scored.select(
        "date", "serial_number", vector_to_array("probability")[1].alias("risk"), F.col("label").cast("int")
    )


def drive_health_clusters(readings: DataFrame, model_path: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster drives by their latest health counters into ``k`` profiles.

    Each drive's latest drive day is taken (one aggregate per drive);
    counters are log-scaled and standardised before k-means.  Returns one
    row per drive with its profile, and saves the fitted pipeline.
    """
    days = drive_days(readings)
    latest = days.groupBy("serial_number").agg(F.max_by(F.struct(*days.columns), "date").alias("d")).select("d.*")
    logged = latest.select(
        "serial_number", "model", F.col("date").alias("last_date"),
        *[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))).alias(f"log_{c}") for c in COUNTERS],
    )
    logged = _written(logged, f"{model_path}-features")
    inputs = [f"log_{c}" for c in COUNTERS]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(logged)
    model.write().save(model_path)
    return model.transform(logged).select("serial_number", "model", "last_date", F.col("cluster").cast("int"), *inputs)
