"""Ingest and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskpulse.plans import dataset as ds
from taskpulse.session import output_path, resolve_as_of
from taskpulse.sources import csv_io
from taskpulse.sources.extract import as_extract
from taskpulse.sources.ingest import ingest


def ingest_raw_extract(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Validate and store the twelve raw tables; one status row per table."""
    return ingest(spark, source, target or output_path(spark, "raw_extract"))


def dataset_csv_round_trip(spark: SparkSession, source: str, as_of=None,
                           path: str | None = None) -> DataFrame:
    """Write the analytical dataset as CSV with a header and read it back with its schema."""
    dataset = ds.analytical_dataset(as_extract(spark, source), resolve_as_of(as_of))
    target = path or output_path(spark, "analytical_dataset_csv")
    csv_io.write_csv(dataset, target)
    return csv_io.read_csv(spark, target, dataset.schema)
