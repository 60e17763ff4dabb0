"""Generic checks: dangling references, counts of offending rows, join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dangling(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id",
             null_is_violation: bool = False) -> DataFrame:
    """Rows of `child` whose `fk` matches no `pk` of `parent`.

    A NULL `fk` counts as a violation only when `null_is_violation` is set.  A plain
    `left_anti` join is used rather than NOT IN, which would turn into a broadcast
    null-aware anti join.
    """
    rows = child if null_is_violation else child.filter(F.col(fk).isNotNull())
    keys = parent.select(F.col(pk).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return rows.join(keys, rows[fk] == keys["_parent_key"], "left_anti")


def count_row(frames: dict[str, DataFrame]) -> DataFrame:
    """One row with one count column per named frame of offending rows.

    The frames are tagged and stacked, then counted in one global aggregate, which always
    yields exactly one row (zeros for empty frames).
    """
    stacked = None
    for name, frame in frames.items():
        tagged = frame.select(F.lit(name).alias("_check"))
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return stacked.agg(*[F.count_if(F.col("_check") == F.lit(n)).alias(n) for n in frames])


def conditional_counts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row counting the rows of `df` that meet each named condition (NULL never counts)."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def join_fanout(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows a left join of `left` to `right` would produce, without running the join.

    Each side is counted per key first (partial aggregation keeps hot keys cheap), then
    the per-key counts are joined: sum of left count times right count, or 1 when a left
    key has no partner (NULL keys included).
    """
    l = left.groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    r = (right.filter(F.col(right_key).isNotNull())
         .groupBy(F.col(right_key).alias("_rk")).agg(F.count(F.lit(1)).alias("_r")))
    joined = l.join(r, l["_k"] == r["_rk"], "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("_l") * F.coalesce(F.col("_r"), F.lit(1))), F.lit(0))
        .cast("long").alias("row_count_no_dedup"))
