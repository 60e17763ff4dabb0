"""Keeping a stored current-task table up to date by upserting newer extracts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators.dedupe import merge_latest
from taskpulse.session import output_path
from taskpulse.sources.schemas import TASK_COLUMNS


class VersionedTable:
    """A table stored as numbered versions under one folder, with an append-only log.

    Each write goes to a new version folder and is then recorded in the log; readers take
    the highest recorded version.  A failed write leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_log")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # before the first write

    def current_version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version").alias("v")).first()["v"]
        return int(v or 0)

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return self.spark.read.parquet(f"{self.root}/v{v:06d}") if v else None

    def write(self, df: DataFrame) -> DataFrame:
        v = self.current_version() + 1
        path = f"{self.root}/v{v:06d}"
        df.write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(v, path)], "version int, path string") \
            .write.mode("append").parquet(f"{self.root}/_log")
        return self.spark.read.parquet(path)


def upsert_tasks(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Merge `batch` into the stored task table: each id keeps its latest version."""
    current = table.read()
    rows = batch.select(*TASK_COLUMNS)
    merged = merge_latest(current, rows, "id", "updated_date") if current is not None else \
        merge_latest(rows.limit(0), rows, "id", "updated_date")
    return table.write(merged.select(*TASK_COLUMNS))


def refresh_task_snapshot(spark: SparkSession, target: DataFrame, batch: DataFrame,
                          root: str | None = None) -> DataFrame:
    """Store `target` as the current task table (when none is stored yet), then upsert
    `batch` into it by id.  Returns the table after the merge."""
    table = VersionedTable(spark, root or output_path(spark, "task_snapshot"))
    if table.current_version() == 0:
        table.write(target.select(*TASK_COLUMNS))
    return upsert_tasks(table, batch)
