"""Reconciliation of two results, key by key, as one distributed join.

Each side is grouped by its key (``NULL`` equal to ``NULL``) into the set
of distinct values it holds, so copies count once.  A full outer join on
null-safe keys then labels every key ``match``, ``changed``,
``left_only`` or ``right_only``.  Nothing is collected: mismatches come
back as rows, and summaries are aggregates over them.

The same comparison runs for one pair of runs or for every run against
its dataset's reference run at once (``pair`` columns), so comparing
thousands of runs is one job rather than a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivestats.functions.lists import model_set_text

STATUSES = ("match", "changed", "left_only", "right_only")


def _side(df: DataFrame, group: Sequence[str], value: Column) -> DataFrame:
    return df.groupBy(*group).agg(
        F.array_sort(F.collect_set(F.struct(value.alias("v")))).alias("vals"),
        F.min(value).alias("first_value"),
    )


def compare_keyed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value: Column,
    pair: Sequence[str] = (),
    single_value: bool = False,
) -> DataFrame:
    """Label every key on either side by comparing the sets of ``value``.

    Returns ``pair + keys`` and ``left_value``, ``right_value`` (the
    smallest value on each side, NULL when absent), ``left_vals``,
    ``right_vals`` and ``status``.  With ``single_value``, a side holding
    several different values for a key is ``changed`` even when the other
    side holds the same values.
    """
    group = list(pair) + list(keys)
    lhs = _side(left, group, value).select(*[F.col(c).alias(f"l_{c}") for c in group], "vals", "first_value")
    lhs = lhs.withColumnsRenamed({"vals": "left_vals", "first_value": "left_value"})
    rhs = _side(right, group, value).select(*[F.col(c).alias(f"r_{c}") for c in group], "vals", "first_value")
    rhs = rhs.withColumnsRenamed({"vals": "right_vals", "first_value": "right_value"})
    on = [F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")) for c in group]
    joined = lhs.join(rhs, on, "full")
    same = F.col("left_vals").eqNullSafe(F.col("right_vals"))
    if single_value:
        same = same & (F.size("left_vals") == 1)
    status = (
        F.when(F.col("right_vals").isNull(), F.lit("left_only"))
        .when(F.col("left_vals").isNull(), F.lit("right_only"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("changed"))
    )
    in_left = F.col("left_vals").isNotNull()
    return joined.select(
        *[F.when(in_left, F.col(f"l_{c}")).otherwise(F.col(f"r_{c}")).alias(c) for c in group],
        "left_value",
        "right_value",
        "left_vals",
        "right_vals",
        status.alias("status"),
    )


def day_key(c: Column, data_type: T.DataType) -> Column:
    """A day as a midnight timestamp, whether saved as text, date or timestamp."""
    if isinstance(data_type, T.StringType):
        day = F.substring(c, 1, 10).try_cast("date")
    else:
        day = c.cast("date")
    return day.cast("timestamp_ntz")


def _run_docs(saved: DataFrame, run_id: int) -> DataFrame:
    return saved.filter(F.col("run_id") == F.lit(run_id))


def _daily_side(saved_daily: DataFrame) -> DataFrame:
    return saved_daily.withColumn("date", day_key(F.col("date"), saved_daily.schema["date"].dataType))


def _vault_value() -> Column:
    return F.struct(F.col("failures_count").alias("count"), model_set_text(F.col("list_of_models")).alias("models"))


def reconcile_daily_failures(saved_daily: DataFrame, left_run: int, right_run: int) -> DataFrame:
    """Compare the saved daily results of two runs by ``(date, vault_id)``."""
    d = _daily_side(saved_daily)
    cmp = compare_keyed(_run_docs(d, left_run), _run_docs(d, right_run), ["date", "vault_id"], F.col("count"))
    return cmp.select(
        "date", "vault_id", F.col("left_value").alias("left_count"), F.col("right_value").alias("right_count"), "status"
    )


def reconcile_model_rankings(saved_models: DataFrame, left_run: int, right_run: int) -> DataFrame:
    """Compare the saved model rankings of two runs model by model."""
    cmp = compare_keyed(
        _run_docs(saved_models, left_run), _run_docs(saved_models, right_run), ["model"], F.col("failures_count")
    )
    return cmp.select(
        "model", F.col("left_value").alias("left_count"), F.col("right_value").alias("right_count"), "status"
    )


def reconcile_vault_rankings(saved_vaults: DataFrame, left_run: int, right_run: int) -> DataFrame:
    """Compare the saved vault rankings of two runs, model lists as sets."""
    cmp = compare_keyed(
        _run_docs(saved_vaults, left_run),
        _run_docs(saved_vaults, right_run),
        ["vault_id"],
        _vault_value(),
        single_value=True,
    )
    return cmp.select(
        "vault_id",
        F.col("left_value.count").alias("left_count"),
        F.col("right_value.count").alias("right_count"),
        F.col("left_value.models").alias("left_models"),
        F.col("right_value.models").alias("right_models"),
        "status",
    )


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def _distinct_docs(saved: DataFrame, run_id: int) -> DataFrame:
    return _run_docs(saved, run_id).drop("doc_id").distinct()


def _summary(
    name: str,
    cmp: DataFrame,
    key_text: Column,
    key_order: list[Column],
    left_docs: DataFrame,
    right_docs: DataFrame,
) -> DataFrame:
    """One summary row: document counts, keys per status and the first
    mismatch in result order, computed by a single global aggregate over
    the labelled keys and the two runs' distinct documents."""
    right_only = F.col("status") == "right_only"
    count = F.when(right_only, F.col("right_count")).otherwise(F.col("left_count"))
    order = F.struct(
        right_only.alias("ro"), count.isNull().alias("count_null"), (-count).alias("neg_count"),
        *key_order, key_text.alias("key_text"),
    )
    keyed = cmp.select(
        F.col("status"), F.when(F.col("status") != "match", order).alias("order"), F.lit(None).cast("string").alias("side")
    )
    null_order = F.lit(None).cast(keyed.schema["order"].dataType)
    docs = left_docs.select(F.lit("left").alias("side")).unionByName(right_docs.select(F.lit("right").alias("side")))
    docs = docs.select(F.lit(None).cast("string").alias("status"), null_order.alias("order"), "side")

    def n(column, value):
        return F.sum(F.when(F.col(column) == value, 1).otherwise(0)).cast("bigint")

    return keyed.unionByName(docs).agg(
        F.lit(name).alias("collection"),
        n("side", "left").alias("left_rows"), n("side", "right").alias("right_rows"),
        n("status", "match").alias("matches"), n("status", "changed").alias("changed"),
        n("status", "left_only").alias("left_only"), n("status", "right_only").alias("right_only"),
        F.min("order").getField("key_text").alias("first_mismatch"),
    )


def reconcile_summary(
    saved_daily: DataFrame, saved_models: DataFrame, saved_vaults: DataFrame, left_run: int, right_run: int
) -> DataFrame:
    """Per collection: distinct documents of each run, keys per status and
    the first mismatching key in result order (left side's values first,
    then right-only keys in the right side's order)."""
    daily = reconcile_daily_failures(saved_daily, left_run, right_run)
    daily_key = F.concat(
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("NULL")), F.lit("|"), _text(F.col("vault_id"))
    )
    models = reconcile_model_rankings(saved_models, left_run, right_run)
    vaults = reconcile_vault_rankings(saved_vaults, left_run, right_run)
    d = _daily_side(saved_daily)
    return (
        _summary("query_1", daily, daily_key, [F.col("date"), F.col("vault_id")],
                 _distinct_docs(d, left_run), _distinct_docs(d, right_run))
        .unionByName(_summary("query_2_1", models, _text(F.col("model")), [F.col("model")],
                              _distinct_docs(saved_models, left_run), _distinct_docs(saved_models, right_run)))
        .unionByName(_summary("query_2_2", vaults, _text(F.col("vault_id")), [F.col("vault_id")],
                              _distinct_docs(saved_vaults, left_run), _distinct_docs(saved_vaults, right_run)))
    )


def reference_runs(runs: DataFrame) -> DataFrame:
    """Each run with its dataset's reference run.

    The reference run of a label is its earliest run over curated Parquet
    with the DataFrame API, else its earliest run; ties go to the smaller
    run id.
    """
    preferred = (F.col("input_file") == "filtered.parquet") & (F.col("api") == "dataframe")
    ref = runs.groupBy("dataset_label").agg(
        F.min(F.struct((~preferred).alias("not_preferred"), "started_at", "run_id")).alias("ref")
    )
    return runs.join(ref, "dataset_label").select(
        "dataset_label", "run_id", F.col("ref.run_id").alias("reference_run_id"), "input_file", "api"
    )


def _paired(saved: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left: the reference run's documents, once per compared run.  Right:
    the compared run's own documents."""
    left = saved.withColumnRenamed("run_id", "reference_run_id").join(
        pairs.select("reference_run_id", "run_id"), "reference_run_id"
    )
    right = saved.join(pairs.select("run_id"), "run_id", "left_semi")
    return left, right


def reconcile_runs_by_dataset(
    runs: DataFrame, saved_daily: DataFrame, saved_models: DataFrame, saved_vaults: DataFrame
) -> DataFrame:
    """Every run compared with its dataset's reference run, in one job.

    The run pairs (one row per compared run) are checkpointed once, since
    each of the three comparisons and the final table read them.
    """
    pairs = reference_runs(runs).filter(F.col("run_id") != F.col("reference_run_id")).checkpoint(eager=True)

    def mismatches(saved, keys, value, name, single=False):
        left, right = _paired(saved, pairs)
        cmp = compare_keyed(left, right, keys, value, pair=["run_id"], single_value=single)
        return cmp.groupBy("run_id").agg(
            F.sum(F.when(F.col("status") != "match", 1).otherwise(0)).cast("bigint").alias(name)
        )

    d = _daily_side(saved_daily)
    per_run = (
        pairs.select("dataset_label", "run_id", "reference_run_id")
        .join(mismatches(d, ["date", "vault_id"], F.col("count"), "daily_mismatches"), "run_id", "left")
        .join(mismatches(saved_models, ["model"], F.col("failures_count"), "model_mismatches"), "run_id", "left")
        .join(mismatches(saved_vaults, ["vault_id"], _vault_value(), "vault_mismatches", True), "run_id", "left")
        .fillna(0, ["daily_mismatches", "model_mismatches", "vault_mismatches"])
    )
    return per_run.select(
        "dataset_label", "run_id", "reference_run_id", "daily_mismatches", "model_mismatches", "vault_mismatches",
        ((F.col("daily_mismatches") + F.col("model_mismatches") + F.col("vault_mismatches")) == 0).alias("agrees"),
    )


def run_agreement_by_input(runs: DataFrame, by_dataset: DataFrame) -> DataFrame:
    """Share of compared runs that agree with their reference, by input and API."""
    return (
        by_dataset.join(runs.select("run_id", "input_file", "api"), "run_id")
        .groupBy("input_file", "api")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(F.when(F.col("agrees"), 1).otherwise(0)).cast("bigint").alias("agreeing"),
        )
        .withColumn("agreement_share", F.col("agreeing") / F.col("runs"))
    )


def run_pair(runs: DataFrame) -> tuple[int, int] | None:
    """A default pair of runs to compare: the reference run of the first
    dataset label (by name) that has at least two runs, and that label's
    earliest other run.  ``None`` when no label has two runs.

    This reads one row per label and returns two ids to the driver.
    """
    labels = runs.groupBy("dataset_label").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    first = labels.agg(F.min("dataset_label").alias("label")).first()
    if first is None or first["label"] is None:
        return None
    label = first["label"]
    refs = reference_runs(runs.filter(F.col("dataset_label") == label))
    left = refs.select("reference_run_id").first()["reference_run_id"]
    other = (
        runs.filter((F.col("dataset_label") == label) & (F.col("run_id") != left))
        .agg(F.min(F.struct("started_at", "run_id")).alias("o"))
        .first()["o"]
    )
    return int(left), int(other["run_id"])


# Expected-result SQL (DuckDB) over views of the run log and saved collections,
# comparing the runs chosen by :func:`run_pair`.
RUN_PAIR_SQL = """ranked AS (
  SELECT dataset_label, run_id, started_at,
         row_number() OVER (PARTITION BY dataset_label
                            ORDER BY (input_file = 'filtered.parquet' AND api = 'dataframe') DESC, started_at, run_id) AS rn
  FROM result_runs),
label AS (SELECT min(dataset_label) AS dataset_label FROM
          (SELECT dataset_label FROM result_runs GROUP BY dataset_label HAVING count(*) >= 2)),
pair AS (
  SELECT (SELECT run_id FROM ranked WHERE rn = 1 AND dataset_label = (SELECT dataset_label FROM label)) AS l,
         (SELECT run_id FROM result_runs
          WHERE dataset_label = (SELECT dataset_label FROM label)
            AND run_id <> (SELECT run_id FROM ranked WHERE rn = 1 AND dataset_label = (SELECT dataset_label FROM label))
          ORDER BY started_at, run_id LIMIT 1) AS r)"""

_STATUS = """CASE WHEN r.vals IS NULL THEN 'left_only' WHEN l.vals IS NULL THEN 'right_only'
     WHEN l.vals IS NOT DISTINCT FROM r.vals {extra} THEN 'match' ELSE 'changed' END"""

_DAILY_SIDES = """
ds AS (SELECT DISTINCT run_id, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date, vault_id, count FROM saved_daily_failures),
dl AS (SELECT date, vault_id, list_sort(list(count)) AS vals, min(count) AS c FROM ds WHERE run_id = (SELECT l FROM pair) GROUP BY ALL),
dr AS (SELECT date, vault_id, list_sort(list(count)) AS vals, min(count) AS c FROM ds WHERE run_id = (SELECT r FROM pair) GROUP BY ALL),
daily AS (
  SELECT CASE WHEN l.vals IS NOT NULL THEN l.date ELSE r.date END AS date,
         CASE WHEN l.vals IS NOT NULL THEN l.vault_id ELSE r.vault_id END AS vault_id,
         l.c AS left_count, r.c AS right_count, """ + _STATUS.format(extra="") + """ AS status
  FROM dl l FULL OUTER JOIN dr r ON l.date IS NOT DISTINCT FROM r.date AND l.vault_id IS NOT DISTINCT FROM r.vault_id)"""

_MODEL_SIDES = """
ms AS (SELECT DISTINCT run_id, model, failures_count FROM saved_model_rankings),
ml AS (SELECT model, list_sort(list(failures_count)) AS vals, min(failures_count) AS c FROM ms WHERE run_id = (SELECT l FROM pair) GROUP BY ALL),
mr AS (SELECT model, list_sort(list(failures_count)) AS vals, min(failures_count) AS c FROM ms WHERE run_id = (SELECT r FROM pair) GROUP BY ALL),
models AS (
  SELECT CASE WHEN l.vals IS NOT NULL THEN l.model ELSE r.model END AS model,
         l.c AS left_count, r.c AS right_count, """ + _STATUS.format(extra="") + """ AS status
  FROM ml l FULL OUTER JOIN mr r ON l.model IS NOT DISTINCT FROM r.model)"""

_VAULT_SIDES = """
vs AS (SELECT DISTINCT run_id, vault_id, failures_count,
         array_to_string(list_sort(list_distinct(list_filter(string_split(list_of_models, ','), lambda m: m <> ''))), ',') AS models
       FROM saved_vault_rankings),
vl AS (SELECT vault_id, list_sort(list((failures_count, models))) AS vals, min((failures_count, models)) AS c
       FROM vs WHERE run_id = (SELECT l FROM pair) GROUP BY ALL),
vr AS (SELECT vault_id, list_sort(list((failures_count, models))) AS vals, min((failures_count, models)) AS c
       FROM vs WHERE run_id = (SELECT r FROM pair) GROUP BY ALL),
vaults AS (
  SELECT CASE WHEN l.vals IS NOT NULL THEN l.vault_id ELSE r.vault_id END AS vault_id,
         l.c[1] AS left_count, r.c[1] AS right_count, l.c[2] AS left_models, r.c[2] AS right_models,
         """ + _STATUS.format(extra="AND len(l.vals) = 1") + """ AS status
  FROM vl l FULL OUTER JOIN vr r ON l.vault_id IS NOT DISTINCT FROM r.vault_id)"""

RECONCILE_DAILY_FAILURES_SQL = f"WITH {RUN_PAIR_SQL},{_DAILY_SIDES}\nSELECT * FROM daily"
RECONCILE_MODEL_RANKINGS_SQL = f"WITH {RUN_PAIR_SQL},{_MODEL_SIDES}\nSELECT * FROM models"
RECONCILE_VAULT_RANKINGS_SQL = f"WITH {RUN_PAIR_SQL},{_VAULT_SIDES}\nSELECT * FROM vaults"

_SUMMARY_ROW = """SELECT '{name}' AS collection,
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (doc_id) FROM {table} WHERE run_id = (SELECT l FROM pair))) AS left_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (doc_id) FROM {table} WHERE run_id = (SELECT r FROM pair))) AS right_rows,
  count(*) FILTER (WHERE status = 'match') AS matches, count(*) FILTER (WHERE status = 'changed') AS changed,
  count(*) FILTER (WHERE status = 'left_only') AS left_only, count(*) FILTER (WHERE status = 'right_only') AS right_only,
  (SELECT {key_text} FROM {src} WHERE status <> 'match'
   ORDER BY status = 'right_only',
            (CASE WHEN status = 'right_only' THEN right_count ELSE left_count END) DESC NULLS LAST,
            {key_order} LIMIT 1) AS first_mismatch
FROM {src}"""

RECONCILE_SUMMARY_SQL = (
    f"WITH {RUN_PAIR_SQL},{_DAILY_SIDES},{_MODEL_SIDES},{_VAULT_SIDES}\n"
    + _SUMMARY_ROW.format(
        name="query_1", table="saved_daily_failures", src="daily",
        key_text="coalesce(strftime(date, '%Y-%m-%d'), 'NULL') || '|' || coalesce(CAST(vault_id AS VARCHAR), 'NULL')",
        key_order="date NULLS FIRST, vault_id NULLS FIRST",
    )
    + "\nUNION ALL\n"
    + _SUMMARY_ROW.format(
        name="query_2_1", table="saved_model_rankings", src="models",
        key_text="coalesce(model, 'NULL')", key_order="model NULLS FIRST",
    )
    + "\nUNION ALL\n"
    + _SUMMARY_ROW.format(
        name="query_2_2", table="saved_vault_rankings", src="vaults",
        key_text="coalesce(CAST(vault_id AS VARCHAR), 'NULL')", key_order="vault_id NULLS FIRST",
    )
)

def _per_run_mismatches(name: str, docs: str, keys: list[str], value: str, single: bool = False) -> str:
    """DuckDB CTEs counting, per compared run, keys whose status is not match."""
    on = " AND ".join(f"l.{k} IS NOT DISTINCT FROM r.{k}" for k in keys)
    key_list = ", ".join(keys)
    extra = " OR len(l.vals) <> 1" if single else ""
    return f"""
{name}_s AS (SELECT run_id, {key_list}, list_sort(list(v)) AS vals FROM (SELECT DISTINCT run_id, {key_list}, {value} AS v FROM {docs}) GROUP BY ALL),
{name}_l AS (SELECT p.run_id, s.{key_list.replace(', ', ', s.')}, s.vals FROM pairs p JOIN {name}_s s ON s.run_id = p.reference_run_id),
{name}_r AS (SELECT * FROM {name}_s WHERE run_id IN (SELECT run_id FROM pairs)),
{name}_n AS (
  SELECT coalesce(l.run_id, r.run_id) AS run_id,
         count(*) FILTER (WHERE l.vals IS NULL OR r.vals IS NULL OR l.vals IS DISTINCT FROM r.vals{extra}) AS n
  FROM {name}_l l FULL OUTER JOIN {name}_r r ON l.run_id = r.run_id AND {on} GROUP BY 1)"""


_PAIRS_SQL = """ranked AS (
  SELECT dataset_label, run_id,
         first_value(run_id) OVER (PARTITION BY dataset_label
           ORDER BY (input_file = 'filtered.parquet' AND api = 'dataframe') DESC, started_at, run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS reference_run_id
  FROM result_runs),
pairs AS (SELECT * FROM ranked WHERE run_id <> reference_run_id),
daily_docs AS (SELECT run_id, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date, vault_id, count FROM saved_daily_failures),
vault_docs AS (SELECT run_id, vault_id, failures_count,
  array_to_string(list_sort(list_distinct(list_filter(string_split(list_of_models, ','), lambda m: m <> ''))), ',') AS models
  FROM saved_vault_rankings),""" + _per_run_mismatches("d", "daily_docs", ["date", "vault_id"], "count") + "," + \
    _per_run_mismatches("m", "saved_model_rankings", ["model"], "failures_count") + "," + \
    _per_run_mismatches("v", "vault_docs", ["vault_id"], "(failures_count, models)", single=True) + """,
by_run AS (
  SELECT p.dataset_label, p.run_id, p.reference_run_id,
         coalesce(d.n, 0) AS daily_mismatches, coalesce(m.n, 0) AS model_mismatches, coalesce(v.n, 0) AS vault_mismatches
  FROM pairs p LEFT JOIN d_n d USING (run_id) LEFT JOIN m_n m USING (run_id) LEFT JOIN v_n v USING (run_id))"""

RECONCILE_RUNS_BY_DATASET_SQL = f"""WITH {_PAIRS_SQL}
SELECT *, daily_mismatches + model_mismatches + vault_mismatches = 0 AS agrees FROM by_run"""

RUN_AGREEMENT_BY_INPUT_SQL = f"""WITH {_PAIRS_SQL}
SELECT r.input_file, r.api, count(*) AS runs,
       count(*) FILTER (WHERE daily_mismatches + model_mismatches + vault_mismatches = 0) AS agreeing,
       count(*) FILTER (WHERE daily_mismatches + model_mismatches + vault_mismatches = 0) / count(*) AS agreement_share
FROM by_run b JOIN result_runs r USING (run_id) GROUP BY r.input_file, r.api"""
