"""One alert per day and vault when its failures first reach a threshold.

Files are taken in the order they arrived, which their modification times
tell, lines by number.  State per
``(date, vault_id)`` is the running failure sum and whether the alert has
fired; a group's rows in each micro-batch are put in arrival order and
the first row whose running sum reaches the threshold raises the alert.
Alerts go to a file sink, which records each committed batch, so no
alert is written twice, also after a restart.

Rows with a zero or NULL failure cannot lift a running sum to a positive
threshold, so they are dropped before the state update; only the rare
failed readings reach the Python state function.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from drivestats.operators.prepare import clean_readings
from drivestats.streaming.source import landed_stream, run_until_caught_up

ALERT_SCHEMA = "date date, vault_id int, source_file string, line_no bigint, failures_at_alert bigint"
STATE_SCHEMA = "total bigint, alerted boolean"


def _alert_function(threshold: int):
    def on_rows(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, alerted = state.get if state.exists else (0, False)
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values(["arrived_at", "source_file", "line_no"], kind="stable")
        failures = rows["failure"].fillna(0).astype("int64")
        running = total + failures.cumsum()
        if not alerted:
            reached = running[running >= threshold]
            if len(reached):
                first = reached.index[0]
                alerted = True
                yield pd.DataFrame(
                    {
                        "date": [key[0]],
                        "vault_id": [key[1]],
                        "source_file": [rows.at[first, "source_file"]],
                        "line_no": [int(rows.at[first, "line_no"])],
                        "failures_at_alert": [int(running.at[first])],
                    }
                )
        state.update((int(total + failures.sum()), bool(alerted)))

    return on_rows


def failure_alerts(rows: DataFrame, threshold: int = 2) -> DataFrame:
    """Streaming alerts over validated rows carrying ``arrived_at``, ``source_file`` and ``line_no``."""
    rows = rows.filter(F.col("date").isNotNull())
    if threshold > 0:
        rows = rows.filter(F.col("failure") != 0)
    return rows.groupBy("date", "vault_id").applyInPandasWithState(
        _alert_function(threshold), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def stream_failure_alerts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, threshold: int = 2, files_per_batch: int | None = None
) -> DataFrame:
    """Raise the alerts for everything landed so far and return all alerts."""
    arrived = F.col("_metadata.file_modification_time").alias("arrived_at")
    rows = clean_readings(landed_stream(spark, landing, files_per_batch), "source_file", "line_no", arrived)
    writer = failure_alerts(rows, threshold).writeStream.format("parquet").option("path", out).outputMode("append")
    run_until_caught_up(writer, checkpoint)
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


def _alerts_sql() -> str:
    from drivestats.operators.prepare import CLEAN_READINGS_SQL

    clean = CLEAN_READINGS_SQL.replace("FROM drive_readings", ", source_file, line_no FROM drive_readings")
    return f"""WITH c AS ({clean}),
r AS (SELECT date, vault_id, source_file, line_no, coalesce(arrived_at, TIMESTAMP '1000-01-01') AS arrived,
             sum(coalesce(failure, 0)) OVER (PARTITION BY date, vault_id ORDER BY arrived_at NULLS FIRST, source_file, line_no
                                             ROWS UNBOUNDED PRECEDING) AS running
      FROM c LEFT JOIN landed_files USING (source_file) WHERE date IS NOT NULL)
SELECT date, vault_id, a.source_file AS source_file, a.line_no AS line_no, CAST(a.running AS BIGINT) AS failures_at_alert
FROM (SELECT date, vault_id, arg_min(struct_pack(source_file := source_file, line_no := line_no, running := running),
                                     (arrived, source_file, line_no, running)) AS a
      FROM r WHERE running >= 2 GROUP BY date, vault_id)"""


# Expected-result SQL (DuckDB): the alerts with the default threshold over a view ``drive_readings``.
ALERTS_SQL = _alerts_sql()
