"""Streaming jobs run to completion over what has arrived, then read back as tables.

`source` is the folder of tables. A table is one Parquet file or a folder of part files; a job
fails if its table isn't there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskpulse.session import output_path, resolve_as_of
from taskpulse.sources.schemas import SCHEMAS
from taskpulse.streaming import history, task_state


def _files(spark: SparkSession, source: str, table: str) -> str:
    """A path pattern that a stream can read whether the table is a file or a folder."""
    path = f"{source.rstrip('/')}/{table}.parquet*"
    spark.read.schema(SCHEMAS[table]).parquet(path)  # raises if nothing is there
    return path


def history_revision_stream(spark: SparkSession, source: str, checkpoint: str | None = None,
                            table_root: str | None = None) -> DataFrame:
    """Stream the change history into per-task revision counts and return the table."""
    checkpoint = checkpoint or output_path(spark, "history_stream_checkpoint")
    table_root = table_root or output_path(spark, "history_revision_counts")
    query = history.run(spark, _files(spark, source, "tasks_task_history"), checkpoint, table_root)
    query.awaitTermination()
    return history.read_counts(spark, table_root)


def task_state_stream(spark: SparkSession, source: str, as_of=None,
                      checkpoint: str | None = None, table_root: str | None = None) -> DataFrame:
    """Stream task versions into the current task state table and return it."""
    checkpoint = checkpoint or output_path(spark, "task_state_checkpoint")
    table_root = table_root or output_path(spark, "task_state")
    query = task_state.run(spark, _files(spark, source, "tasks_task"), checkpoint, table_root)
    query.awaitTermination()
    return task_state.read_state(spark, table_root, resolve_as_of(as_of))
