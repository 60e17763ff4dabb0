"""Stream output tables kept as per-batch update folders plus compacted snapshots.

A micro-batch writes the rows it changed to `<root>/updates/batch=<id>`, replacing that
folder if the batch is replayed after a failure, so each batch lands exactly once.
`compact` writes the current view of all batches up to the latest one to
`<root>/compacted/upto=<id>`; readers take the newest snapshot plus only the update
folders after it, so the cost of a read stops growing with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/updates/batch={batch_id:09d}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing written yet


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest snapshot and of every later batch, with a `batch` column
    (the snapshot's rows carry the batch it covers up to)."""
    snapshots = _read_or_none(spark, f"{root}/compacted")
    updates = _read_or_none(spark, f"{root}/updates")
    upto = None
    if snapshots is not None:
        upto = snapshots.agg(F.max("upto")).first()[0]
    if snapshots is None or upto is None:
        return updates
    base = (snapshots.filter(F.col("upto") == F.lit(upto))
            .withColumnRenamed("upto", "batch"))
    if updates is None:
        return base
    return base.unionByName(updates.filter(F.col("batch") > F.lit(upto)))


def compact(spark: SparkSession, root: str,
            current_view: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write the current view as a snapshot covering every batch so far; returns its id."""
    rows = read_rows(spark, root)
    if rows is None:
        return None
    upto = rows.agg(F.max("batch")).first()[0]
    current_view(rows).write.mode("overwrite").parquet(f"{root}/compacted/upto={upto:09d}")
    return upto
