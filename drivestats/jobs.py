"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder of Parquet tables named as in
:mod:`drivestats.tables`.  Each job reads the whole tables it needs and
returns the query's result as a lazy DataFrame; jobs that publish or
stage files write below the session's shared checkpoint folder
(:func:`drivestats.session.job_dir`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivestats.operators import approx, drives, failures, fleet, history, prepare, quality, reconcile, saved
from drivestats.plans import checks, drive_days, excess, export, health_models, incremental, ingest, ledger, maintenance, publish, repair, spares
from drivestats.schema import SMART_COUNTERS
from drivestats.session import job_dir
from drivestats.tables import LANDED_FILES, RUNS, SAVED_DAILY, SAVED_MODELS, SAVED_VAULTS, files_by_arrival, landed_readings, load_table, with_arrival


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return prepare.clean_readings(landed_readings(spark, tables))


def _drive_days(spark: SparkSession, tables: str) -> DataFrame:
    """The drive-day table after taking in all landed readings."""
    return drive_days.add_landed(spark, landed_readings(spark, tables), job_dir(spark, "drive-days"))


# Preparation ---------------------------------------------------------------

def clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Strictly validated readings: plain-digit vault ids only, five curated columns."""
    return _clean(spark, tables)


def project_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed line as the five curated columns, unreadable values NULL."""
    return prepare.project_readings(landed_readings(spark, tables))


def quarantine_invalid_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Ingests the landed lines and returns the quarantine written beside the curated copy."""
    root = job_dir(spark, "ingest")
    ingest.ingest(spark, landed_readings(spark, tables), root, formats=("parquet",))
    return spark.read.parquet(ingest.quarantine_path(root))


# Failure queries -------------------------------------------------------------

def daily_vault_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Days and vaults with exactly 2, 3 or 4 failures, by failures, day and vault."""
    return failures.daily_vault_failures(_clean(spark, tables))


def top_failed_models(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 models with most failures."""
    return failures.top_failed_models(_clean(spark, tables))


def top_failed_vaults(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 vaults with most failures and their failed models; healthy vaults eligible."""
    return failures.top_failed_vaults(_clean(spark, tables))


def top_failed_vaults_failed_only(spark: SparkSession, tables: str) -> DataFrame:
    """The 10-vault ranking among vaults with at least one failure."""
    return failures.top_failed_vaults_failed_only(_clean(spark, tables))


def model_failure_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total failures of every model."""
    return failures.model_failure_totals(_clean(spark, tables))


def vault_failed_models(spark: SparkSession, tables: str) -> DataFrame:
    """Every vault's failures and sorted failed models, with no cut."""
    return failures.vault_failed_models(_clean(spark, tables))


def daily_vault_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Failures, readings and distinct drives per day and vault."""
    return failures.daily_vault_totals(_clean(spark, tables))


# Fleet analytics -------------------------------------------------------------

def daily_fleet_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: readings, drives, failures, vaults and models reporting."""
    return fleet.daily_fleet_summary(_clean(spark, tables))


def model_failure_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Drive days, failed drive days and annualised failure rate per model."""
    return fleet.model_failure_rates(_drive_days(spark, tables))


def model_afr_confidence(spark: SparkSession, tables: str) -> DataFrame:
    """Annualised failure rate per model with a 95% Poisson interval."""
    return fleet.model_afr_confidence(_drive_days(spark, tables))


def vault_failure_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Drive days, failed drive days and failures per 1000 drive days per vault."""
    return fleet.vault_failure_rates(_drive_days(spark, tables))


def failures_by_capacity(spark: SparkSession, tables: str) -> DataFrame:
    """Drive days and failed drive days per drive capacity."""
    return fleet.failures_by_capacity(prepare.clean_readings(landed_readings(spark, tables), "capacity_bytes"))


def spare_drive_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Failures expected in the last week per capacity, spares to stock, and what happened."""
    return spares.spare_drive_forecast(prepare.clean_readings(landed_readings(spark, tables), "capacity_bytes"))


def vault_model_excess(spark: SparkSession, tables: str) -> DataFrame:
    """Models that fail more in one vault than the vault's and the model's failure levels explain."""
    return excess.vault_model_excess(_drive_days(spark, tables))


def drive_temperature_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Failed drive days per 1000 drive days by model and 5-degree temperature band."""
    return fleet.drive_temperature_risk(prepare.clean_readings(landed_readings(spark, tables), "s194_temperature_c"))


def daily_failures_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Failures and readings per day and model."""
    return fleet.daily_failures_by_model(_clean(spark, tables))


def rolling_vault_failures_7d(spark: SparkSession, tables: str) -> DataFrame:
    """Per vault and day, failures over that day and the six before."""
    return fleet.rolling_vault_failures_7d(_clean(spark, tables))


def cumulative_model_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Running total of failures per model by day."""
    return fleet.cumulative_model_failures(_clean(spark, tables))


def top_models_per_vault(spark: SparkSession, tables: str) -> DataFrame:
    """The three models with most failures in each vault."""
    return fleet.top_models_per_vault(_clean(spark, tables))


def vault_failure_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Vault days with at least 2 failures and 3 times the vault's daily mean."""
    return fleet.vault_failure_spikes(_clean(spark, tables))


def vault_failure_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Vault days whose failures exceed their model-mix expectation by 3 standard deviations."""
    return fleet.vault_failure_anomalies(_drive_days(spark, tables))


def failed_model_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of models failing in the same vault on the same day, counted over vault days."""
    return fleet.failed_model_pairs(_clean(spark, tables))


def vault_model_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How each vault's drives divide among models."""
    return fleet.vault_model_mix(_clean(spark, tables))


# Drives ----------------------------------------------------------------------

def drive_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """Per drive: first and last day, days reported, failure day and vaults."""
    return drives.drive_lifecycle(_drive_days(spark, tables))


def readings_after_failure(spark: SparkSession, tables: str) -> DataFrame:
    """Readings a drive sent on days after its failure day."""
    return drives.readings_after_failure(_clean(spark, tables))


def drive_reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of missing days between a drive's first and last day."""
    return drives.drive_reporting_gaps(_clean(spark, tables))


def pre_failure_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Error counters of failed drives on the failure day and seven days before."""
    readings = prepare.clean_readings(landed_readings(spark, tables), *SMART_COUNTERS)
    return drives.pre_failure_trend(prepare.with_counters(readings))


def survival_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Kaplan-Meier survival of drives by model over days since first seen."""
    return drives.survival_by_model(_clean(spark, tables))


# Data quality ----------------------------------------------------------------

def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return prepare.valid_lines(landed_readings(spark, tables))


def repeated_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Drive days reported more than once, and whether the copies differ."""
    return quality.repeated_readings(_valid(spark, tables))


def late_readings_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, readings that arrived in a later file than the day's first."""
    return quality.late_readings_by_day(_valid(spark, tables))


def ingest_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: lines, kept rows, headers, invalid vault ids and more."""
    return quality.ingest_validation_report(landed_readings(spark, tables))


def health_summary_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Per model: readings, temperature, power-on hours and reallocation share."""
    return quality.health_summary_by_model(_valid(spark, tables))


def attribute_coverage_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each model's readings that report each health counter."""
    return quality.attribute_coverage_by_model(_valid(spark, tables))


# Saved results ---------------------------------------------------------------

def _saved(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return load_table(spark, tables, name)


def failure_series(spark: SparkSession, tables: str) -> DataFrame:
    """Saved daily failure counts of all vaults, as a dashboard series."""
    return saved.failure_series(_saved(spark, tables, SAVED_DAILY))


def daily_vault_options(spark: SparkSession, tables: str) -> DataFrame:
    """Vault choices per run from the saved daily results."""
    return saved.daily_vault_options(_saved(spark, tables, SAVED_DAILY))


def select_models(spark: SparkSession, tables: str) -> DataFrame:
    """Saved model rankings, all models selected."""
    return saved.select_models(_saved(spark, tables, SAVED_MODELS))


def model_options(spark: SparkSession, tables: str) -> DataFrame:
    """Model choices per run from the saved model rankings."""
    return saved.model_options(_saved(spark, tables, SAVED_MODELS))


def select_vaults(spark: SparkSession, tables: str) -> DataFrame:
    """Saved vault rankings with their model lists as arrays, all selected."""
    return saved.select_vaults(_saved(spark, tables, SAVED_VAULTS))


def ranked_vault_options(spark: SparkSession, tables: str) -> DataFrame:
    """Vault choices per run from the saved vault rankings."""
    return saved.ranked_vault_options(_saved(spark, tables, SAVED_VAULTS))


def listed_models(spark: SparkSession, tables: str) -> DataFrame:
    """Model choices per run from the saved vault model lists."""
    return saved.listed_models(_saved(spark, tables, SAVED_VAULTS))


def dedupe_saved_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrites the collections without copies below the shared folder."""
    return maintenance.dedupe_collections(
        _saved(spark, tables, SAVED_DAILY),
        _saved(spark, tables, SAVED_MODELS),
        _saved(spark, tables, SAVED_VAULTS),
        job_dir(spark, "dedupe"),
    )


def latest_vault_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """The saved vault ranking of each dataset's latest run."""
    return saved.latest_vault_ranking(load_table(spark, tables, RUNS), _saved(spark, tables, SAVED_VAULTS))


def vault_rank_history(spark: SparkSession, tables: str) -> DataFrame:
    """Place of each vault in every saved vault ranking."""
    return saved.vault_rank_history(load_table(spark, tables, RUNS), _saved(spark, tables, SAVED_VAULTS))


# Reconciliation --------------------------------------------------------------

def _pair(spark: SparkSession, tables: str, left_run: int | None, right_run: int | None) -> tuple[int, int]:
    """The runs to compare: the given ones, else :func:`reconcile.run_pair`'s default."""
    if left_run is not None and right_run is not None:
        return left_run, right_run
    pair = reconcile.run_pair(load_table(spark, tables, RUNS))
    if pair is None:
        raise ValueError("no dataset label has two runs to compare")
    return pair


def reconcile_daily_failures(
    spark: SparkSession, tables: str, left_run: int | None = None, right_run: int | None = None
) -> DataFrame:
    """Saved daily results of two runs of one dataset, compared key by key."""
    pair = _pair(spark, tables, left_run, right_run)
    return reconcile.reconcile_daily_failures(_saved(spark, tables, SAVED_DAILY), *pair)


def reconcile_model_rankings(
    spark: SparkSession, tables: str, left_run: int | None = None, right_run: int | None = None
) -> DataFrame:
    """Saved model rankings of two runs of one dataset, compared."""
    pair = _pair(spark, tables, left_run, right_run)
    return reconcile.reconcile_model_rankings(_saved(spark, tables, SAVED_MODELS), *pair)


def reconcile_vault_rankings(
    spark: SparkSession, tables: str, left_run: int | None = None, right_run: int | None = None
) -> DataFrame:
    """Saved vault rankings of two runs of one dataset, lists as sets."""
    pair = _pair(spark, tables, left_run, right_run)
    return reconcile.reconcile_vault_rankings(_saved(spark, tables, SAVED_VAULTS), *pair)


def reconcile_summary(
    spark: SparkSession, tables: str, left_run: int | None = None, right_run: int | None = None
) -> DataFrame:
    """Counts and first mismatch of the comparison of two runs, per collection."""
    return reconcile.reconcile_summary(
        _saved(spark, tables, SAVED_DAILY),
        _saved(spark, tables, SAVED_MODELS),
        _saved(spark, tables, SAVED_VAULTS),
        *_pair(spark, tables, left_run, right_run),
    )


def reconcile_runs_by_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Every run compared with its dataset's reference run."""
    return reconcile.reconcile_runs_by_dataset(
        load_table(spark, tables, RUNS),
        _saved(spark, tables, SAVED_DAILY),
        _saved(spark, tables, SAVED_MODELS),
        _saved(spark, tables, SAVED_VAULTS),
    )


def run_agreement_by_input(spark: SparkSession, tables: str) -> DataFrame:
    """Share of runs agreeing with their reference, by input format and API."""
    runs = load_table(spark, tables, RUNS)
    return reconcile.run_agreement_by_input(runs, reconcile_runs_by_dataset(spark, tables))


# Pipelines -------------------------------------------------------------------

def ingest_curated_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Curated Parquet, Avro and CSV copies written below the shared folder; returns the rows."""
    return ingest.ingest(spark, landed_readings(spark, tables), job_dir(spark, "ingest"))


def _curated_parquet(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.ingest(spark, landed_readings(spark, tables), job_dir(spark, "ingest"), formats=("parquet",))


def publish_results_files(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest, then publish the three results as CSV folders; returns the published rows."""
    return publish.publish_files(_curated_parquet(spark, tables), job_dir(spark, "results"))


def publish_results_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest, then save the three results as document collections; returns the rows."""
    return publish.publish_documents(_curated_parquet(spark, tables), job_dir(spark, "documents"))


def cross_check_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Every result after lenient and after strict preparation, compared."""
    return checks.cross_check(landed_readings(spark, tables))


def compare_input_formats(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest three formats, then compare each input's results with Parquet's."""
    raw = landed_readings(spark, tables)
    root = job_dir(spark, "ingest")
    ingest.ingest(spark, raw, root)
    paths = ingest.curated_paths(root)
    inputs = {"csv": paths["csv"], "avro": paths["avro"], "parquet": paths["parquet"], "raw": prepare.clean_readings(raw)}
    return checks.compare_sources(spark, inputs)


def export_daily_failures_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The daily result written as one ordered CSV file; returns its lines."""
    q1 = failures.daily_vault_failures(_clean(spark, tables))
    return export.export_daily_failures_csv(spark, q1, job_dir(spark, "export") + "/query_1.csv")


def export_ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """Both rankings written as one two-section report; returns its lines."""
    readings = _clean(spark, tables)
    return export.export_ranking_report(
        spark, failures.top_failed_models(readings), failures.top_failed_vaults(readings),
        job_dir(spark, "export") + "/query_2.csv",
    )


def incremental_ingest_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files applied one at a time to the curated table keyed by day and drive."""
    arrivals = load_table(spark, tables, LANDED_FILES)
    return incremental.incremental_ingest(
        spark, landed_readings(spark, tables), job_dir(spark, "upsert"), arrivals=arrivals)


def vault_drive_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Drives added to, failed in and removed from each vault by day, and how many remain."""
    return ledger.vault_drive_ledger(incremental_ingest_upsert(spark, tables))


def repair_vault_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with an unreadable vault id, with the vault that the drive's other readings tell."""
    return repair.ingest_with_repairs(spark, landed_readings(spark, tables), job_dir(spark, "repair"))


def retract_landed_file(spark: SparkSession, tables: str, source_file: str | None = None) -> DataFrame:
    """The curated table after a landed file, by default the last to arrive, is taken back out."""
    raw, arrivals, root = landed_readings(spark, tables), load_table(spark, tables, LANDED_FILES), job_dir(spark, "retract")
    table = incremental.incremental_ingest(spark, raw, root, arrivals=arrivals)
    files = [source_file] if source_file else files_by_arrival(with_arrival(raw, arrivals))
    return incremental.retract_file(spark, raw, root, files[-1], arrivals) if files else table


# Drive days over time ---------------------------------------------------------

def drive_day_table(spark: SparkSession, tables: str) -> DataFrame:
    """One row per day, drive, model and vault, as ingest keeps them."""
    return _drive_days(spark, tables).select(*drive_days.COLUMNS)


def life_table_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """Failure rate and survival of each model by year of operating age."""
    return history.life_table_by_age(landed_readings(spark, tables))


def failure_warning_signs(spark: SparkSession, tables: str) -> DataFrame:
    """Which error counters rise before drives fail, compared with healthy drives."""
    return history.failure_warning_signs(landed_readings(spark, tables))


def daily_failure_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of the daily failure totals as late and corrected files arrived."""
    return history.daily_failure_revisions(
        with_arrival(landed_readings(spark, tables), load_table(spark, tables, LANDED_FILES)))


# Approximate and learned -----------------------------------------------------

def approx_drives_per_vault_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct drives per vault and day (HLL sketch)."""
    return approx.approx_drives_per_vault_day(_clean(spark, tables))


def approx_temperature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate temperature median, 90th and 99th percentile per model."""
    return approx.approx_temperature_quantiles(_valid(spark, tables))


def approx_top_failed_models(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy-hitter models by failures in one bounded-memory pass."""
    return approx.approx_top_failed_models(_clean(spark, tables))


def _with_counters(spark: SparkSession, tables: str) -> DataFrame:
    return prepare.with_counters(prepare.clean_readings(landed_readings(spark, tables), *SMART_COUNTERS))


def failure_risk_model(spark: SparkSession, tables: str) -> DataFrame:
    """Failure risk of the last week's drive days from a model trained on earlier days."""
    return health_models.failure_risk_model(_with_counters(spark, tables), job_dir(spark, "risk-model"))


def drive_health_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Health profile of each drive by clustering its latest counters."""
    return health_models.drive_health_clusters(_with_counters(spark, tables), job_dir(spark, "health-clusters"))
