"""Writing and re-reading named tables under the shared work folder.

Writing a result and reading it back cuts the lineage: later steps and retries after a
lost executor start from the stored files instead of recomputing the whole plan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from taskpulse.session import output_path, shared_dir


def write_table(df: DataFrame, name: str, path: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write `df` as table `name`, register it as a temporary view and return it re-read."""
    spark = df.sparkSession
    target = path or output_path(spark, name)
    df.write.mode("overwrite").format(fmt).save(target)
    stored = spark.read.format(fmt).load(target)
    stored.createOrReplaceTempView(name)
    return stored


def reused_table(spark: SparkSession, name: str, made_from: Sequence,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The table `name` stored earlier from the same things, or the one that `build` makes now.

    `made_from` is whatever decides the content, such as the versions of its sources and the
    parameters.  A record of the stored path is written last, so half-written tables are never found.
    """
    digest = hashlib.sha256(repr(tuple(made_from)).encode()).hexdigest()[:32]
    record = f"{shared_dir(spark)}/taskpulse/{name}-stored/{digest}"
    try:
        return spark.read.parquet(spark.read.schema("path string").json(record).first()["path"])
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    path = output_path(spark, name)
    stored = write_table(build(), name, path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").json(record)
    return stored
