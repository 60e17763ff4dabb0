"""Ingesting a raw extract: schema validation and raw storage of each table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.sources.schemas import ALL_TABLES, SCHEMAS


@dataclass
class SchemaCheck:
    table: str
    problems: list[str]

    @property
    def ok(self) -> bool:
        return not self.problems


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> SchemaCheck:
    """Every declared column must be present with its declared type; extras are allowed."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    return SchemaCheck(table, problems)


def ingest(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
           tables=ALL_TABLES) -> DataFrame:
    """Read each table, validate it against its declared schema and store it raw.

    One row per table: table_name, rows_read, distinct_ids (distinct non-NULL values of
    the first column) and status ('loaded' or 'rejected').  Rejected tables are not
    stored and report 0 rows.
    """
    results = None
    for table in tables:
        declared = SCHEMAS[table]
        try:
            df = spark.read.format(fmt).load(f"{source}/{table}.{fmt}")
            check = check_schema(df.schema, declared, table)
        except Exception as exc:  # an unreadable file is a rejected table
            df, check = None, SchemaCheck(table, [str(exc)])
        if check.ok:
            kept = df.select(*declared.fieldNames())
            kept.write.mode("overwrite").parquet(f"{target}/{table}")
            stored = spark.read.parquet(f"{target}/{table}")
            key = declared.fieldNames()[0]
            row = stored.agg(F.lit(table).alias("table_name"),
                             F.count(F.lit(1)).alias("rows_read"),
                             F.count_distinct(key).alias("distinct_ids"),
                             F.lit("loaded").alias("status"))
        else:
            row = spark.createDataFrame(
                [(table, 0, 0, "rejected")],
                "table_name string, rows_read bigint, distinct_ids bigint, status string")
        results = row if results is None else results.unionByName(row)
    return results
