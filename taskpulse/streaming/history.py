"""Per-task revision counts kept current from the task change history as a stream.

Each micro-batch writes the counts of its own rows into a folder that a replay replaces, so a
restart after a failure never counts a row twice. Readers add the batches up. The stream keeps no
state, so late rows count whenever they arrive and memory doesn't grow with the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.sources.schemas import SCHEMAS
from taskpulse.streaming import layers

COUNT_COLUMNS = ["history_relation_id", "num_revisions", "last_change_at"]


def revision_counts(history: DataFrame) -> DataFrame:
    return (history.groupBy("history_relation_id")
            .agg(F.count(F.lit(1)).alias("num_revisions"),
                 F.max("history_date").alias("last_change_at")))


def _writer(table_root: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        revision_counts(batch).write.mode("overwrite").parquet(
            layers.batch_path(table_root, batch_id))
    return write_batch


def _total(rows: DataFrame) -> DataFrame:
    return rows.groupBy("history_relation_id").agg(
        F.sum("num_revisions").alias("num_revisions"), F.max("last_change_at").alias("last_change_at"))


def read_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The counts table: the sums of all batches."""
    rows = layers.read_rows(spark, table_root)
    if rows is None:
        return spark.createDataFrame([], "history_relation_id bigint, num_revisions bigint, "
                                         "last_change_at timestamp")
    return _total(rows)


def compact(spark: SparkSession, table_root: str) -> int | None:
    """Snapshot the counts so later reads skip the batches already folded in."""
    return layers.compact(spark, table_root, _total)


def run(spark: SparkSession, history_path: str, checkpoint: str, table_root: str,
        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume from `checkpoint`) the stream over the history files landing in
    folder `history_path`, which may be a pattern.  With
    `available_now` it processes what has arrived and stops."""
    reader = spark.readStream.schema(SCHEMAS["tasks_task_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    history = reader.parquet(history_path)
    writer = (history.writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(_writer(table_root)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
