"""Validation gates: named checks returning `check, observed, limit, passed`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import COMPLETED
from taskpulse.operators.checks import dangling

LEAKAGE_COLUMNS = ("actual_end_date", "is_overdue", "stored_overdue", "subtask_completion_pct")


def gate(observed: DataFrame, name: str, limit: int) -> DataFrame:
    """Turn a one-row, one-column count into a gate row."""
    col = observed.columns[0]
    return observed.select(
        F.lit(name).alias("check"),
        F.coalesce(F.col(col), F.lit(0)).cast("long").alias("observed"),
        F.lit(int(limit)).cast("long").alias("limit"),
    ).withColumn("passed", F.col("observed") <= F.col("limit"))


def _count(df: DataFrame, cond: Column, name: str = "n") -> DataFrame:
    return df.agg(F.count_if(cond).alias(name))


def one_row_per_task(dataset: DataFrame, key: str = "task_id") -> DataFrame:
    repeated = dataset.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return gate(_count(repeated, F.col("_rows") > 1), "one_row_per_task", 0)


def label_computable(dataset: DataFrame) -> DataFrame:
    s = F.col("status")
    computable = (s.isNull() | (s != F.lit(COMPLETED))
                  | F.col("actual_end_date").isNotNull() | F.col("updated_date").isNotNull())
    return gate(_count(dataset, computable & F.col("calculated_overdue").isNull()),
                "label_computable", 0)


def department_conflicts(consistency: DataFrame, limit: int = 31) -> DataFrame:
    return gate(consistency.select("conflicting_dept"), "department_conflicts", limit)


def no_orphaned_subtasks(sub_tasks: DataFrame, tasks: DataFrame) -> DataFrame:
    orphans = dangling(sub_tasks.select("task_id"), "task_id", tasks)
    return gate(orphans.agg(F.count(F.lit(1)).alias("n")), "no_orphaned_subtasks", 0)


def population_runway(population: DataFrame) -> DataFrame:
    no_time_left = F.col("planned_end_date") <= F.to_date(F.col("prediction_date"))
    return gate(_count(population, no_time_left), "population_runway", 0)


def leakage_count(feature_columns: Sequence[str]) -> int:
    return sum(1 for c in feature_columns if c in LEAKAGE_COLUMNS)


def no_leakage_features(matrix: DataFrame, non_features: Sequence[str] = ("task_id", "split",
                                                                          "label")) -> DataFrame:
    features = [c for c in matrix.columns if c not in non_features]
    observed = matrix.agg(F.lit(leakage_count(features)).cast("long").alias("n"))
    return gate(observed, "no_leakage_features", 0)


def matrix_nulls(matrix: DataFrame, columns: Sequence[str],
                 splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """NULL count of each column within each split; splits without rows give zeros."""
    counts = matrix.agg(*[
        F.count_if((F.col("split") == F.lit(s)) & F.col(c).isNull()).alias(f"_{i}_{j}")
        for i, s in enumerate(splits) for j, c in enumerate(columns)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), F.lit(c).alias("column_name"),
                 F.col(f"_{i}_{j}").cast("long").alias("null_count"))
        for i, s in enumerate(splits) for j, c in enumerate(columns)]))
    return counts.select(rows.alias("r")).select("r.*")
