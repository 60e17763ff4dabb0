"""Joins that keep rows with a NULL key out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nonnull(left: DataFrame, right: DataFrame, left_key: str,
                      right_key: str) -> DataFrame:
    """`left` LEFT JOIN `right` ON left_key = right_key, where NULL keys skip the join.

    A NULL key never matches, yet a hash-partitioned join sends every such row to one
    partition; when most keys are NULL (a task's own department is NULL for most tasks)
    that partition holds most of the data.  Those rows take a separate branch that only
    adds the right side's columns as NULLs.
    """
    matched = left.filter(F.col(left_key).isNotNull()).join(
        right, F.col(left_key) == right[right_key], "left")
    unmatched = left.filter(F.col(left_key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.unionByName(unmatched)
