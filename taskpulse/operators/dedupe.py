"""Reducing tables to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per `key`: the row with the greatest `order_col`, NULL counting as oldest.

    Rows tying on `order_col` must be identical, so any of them is right.  Written as a
    `max` over a struct led by (has value, value): the aggregate runs partially on each
    input partition before the shuffle, so a key with very many versions is collapsed
    map-side and never lands whole in one task.  Rows with a NULL key are dropped.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(
        F.col(order_col).isNotNull().alias("_has_order"),
        F.col(order_col).alias("_order"),
        *[F.col(c) for c in others],
    )
    latest = (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(packed).alias("_latest")))
    return latest.select(key, *[F.col("_latest").getField(c).alias(c) for c in others])


def dedupe_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are exact copies.

    Rows with a NULL key are dropped.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond).dropDuplicates(list(keys))


def pick_smallest(bridge: DataFrame, key: str, value: str) -> DataFrame:
    """Reduce a many-to-many bridge to one row per `key` holding its smallest `value`."""
    return bridge.groupBy(key).agg(F.min(value).alias(value))


def merge_latest(target: DataFrame, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Upsert `batch` into `target` by `key`, keeping each key's latest version.

    Keys only in the target stay, keys only in the batch are inserted, and a version older
    than the one held never replaces it.  Re-running with the same batch changes nothing,
    and merging batches in any split or order gives the same result.
    """
    return latest_by_key(target.unionByName(batch.select(*target.columns)), key, order_col)
