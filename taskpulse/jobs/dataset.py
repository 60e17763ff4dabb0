"""Jobs that build the analytical dataset and its parts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from taskpulse.plans import dataset as ds
from taskpulse.plans import gates
from taskpulse.session import resolve_as_of
from taskpulse.sources.extract import as_extract
from taskpulse.sources.tables import write_table

log = logging.getLogger(__name__)


def build_analytical_dataset(spark: SparkSession, source: str,
                             as_of: dt.date | str | None = None,
                             table_name: str = "analytical_dataset") -> DataFrame:
    """Build the one-row-per-task dataset, store it as a named table and gate it.

    The two gates (one row per task, label computable) are computed on the stored table,
    logged and stored beside it as `<table_name>_checks`.
    """
    as_of = resolve_as_of(as_of)
    stored = write_table(ds.analytical_dataset(as_extract(spark, source), as_of), table_name)
    checks = gates.one_row_per_task(stored).unionByName(gates.label_computable(stored))
    checks = write_table(checks, f"{table_name}_checks")
    for row in checks.collect():
        log.info("%s: observed=%s limit=%s passed=%s", row["check"], row["observed"],
                 row["limit"], row["passed"])
    return stored


def analytical_dataset(spark: SparkSession, source: str,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """The dataset as a lazy plan, without storing it."""
    return ds.analytical_dataset(as_extract(spark, source), resolve_as_of(as_of))


def dedupe_by_key(spark: SparkSession, source: str) -> DataFrame:
    """Current task table: one row per id, the latest version."""
    return as_extract(spark, source).current("tasks_task")


def bridge_pick_one(spark: SparkSession, source: str) -> DataFrame:
    return ds.bridge_pick_one(as_extract(spark, source))


def overdue_label(spark: SparkSession, source: str,
                  as_of: dt.date | str | None = None) -> DataFrame:
    return ds.overdue_labels(as_extract(spark, source), resolve_as_of(as_of))


def subtask_rollup(spark: SparkSession, source: str) -> DataFrame:
    return ds.subtask_rollup(as_extract(spark, source))


def revision_rollup(spark: SparkSession, source: str) -> DataFrame:
    return ds.revision_rollup(as_extract(spark, source))
