"""Current state and overdue label of each task, maintained from a stream of versions.

Each micro-batch is reduced to its latest version per id and written to the state
table under its batch id (replaced on replay; see `layers`).  The table's current view takes, per id,
the version with the latest `updated_date` over all batches, so an older version that
arrives late never replaces a newer one and restarts change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions import overdue_label
from taskpulse.operators.dedupe import latest_by_key
from taskpulse.sources.schemas import SCHEMAS
from taskpulse.streaming import layers

STATE_COLUMNS = ["id", "status", "end_date", "actual_end_date", "updated_date"]


def _writer(table_root: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(batch.select(*STATE_COLUMNS), "id", "updated_date")
        latest.write.mode("overwrite").parquet(layers.batch_path(table_root, batch_id))
    return write_batch


def _latest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows.select(*STATE_COLUMNS), "id", "updated_date")


def read_state(spark: SparkSession, table_root: str, as_of: dt.date) -> DataFrame:
    rows = layers.read_rows(spark, table_root)
    if rows is None:
        rows = spark.createDataFrame([], SCHEMAS["tasks_task"]).select(*STATE_COLUMNS)
    current = _latest(rows)
    return current.select(*STATE_COLUMNS, overdue_label(as_of).alias("calculated_overdue"))


def compact(spark: SparkSession, table_root: str) -> int | None:
    """Snapshot the current versions so later reads skip the batches already folded in."""
    return layers.compact(spark, table_root, _latest)


def run(spark: SparkSession, tasks_path: str, checkpoint: str, table_root: str,
        max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(SCHEMAS["tasks_task"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    tasks = reader.parquet(tasks_path)
    writer = (tasks.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_writer(table_root)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
