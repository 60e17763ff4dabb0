"""Order statistics and running totals that stay distributed.

Values are first collapsed to one row per distinct value with its counts, so a value
repeated by a third of all rows is a single row.  Running totals over that table are
computed per range partition and shifted by the totals of all earlier partitions,
instead of through one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.session import shared_dir

# Most rows that a task orders to find neighbours: some 100 MB.
ORDERED_ROWS = 400_000


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   descending: bool = False, partitions: int | None = None,
                   group: str | None = None) -> DataFrame:
    """Add `cum_<col>` (inclusive running sum in `order_col` order, within `group` when
    given) for each value column.

    `order_col` must be unique in `df` within a group (aggregate per value first).  Rows
    are range partitioned on (group, order_col), so even one very large group is spread
    over many partitions; each partition sums its own rows in order and adds the totals
    of the earlier partitions of the same group, a table with one row per partition and
    group.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    gcols = [group] if group else []
    ranged = (df.repartitionByRange(n, *[F.col(g).asc() for g in gcols], key)
              .withColumn("_part", F.spark_partition_id()))
    # Range bounds come from a sample, so both uses below must read one stored partitioning.
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    part_totals = ranged.groupBy("_part", *gcols).agg(
        *[F.sum(c).alias(f"_pt_{c}") for c in value_cols])
    before = Window.partitionBy(*gcols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        F.col("_part").alias("_opart"), *[F.col(g).alias(f"_og_{g}") for g in gcols],
        *[F.coalesce(F.sum(f"_pt_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
          for c in value_cols])
    within = Window.partitionBy("_part", *gcols).orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_loc_{c}") for c in value_cols])
    cond = local["_part"] == offsets["_opart"]
    for g in gcols:
        cond = cond & local[g].eqNullSafe(offsets[f"_og_{g}"])
    joined = local.join(offsets, cond, "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in value_cols])


def with_neighbour(df: DataFrame, group: str, order: Sequence[str], columns: Sequence[str],
                   following: bool = False, most_rows: int | None = None) -> DataFrame:
    """Add `near_<col>` for each of `columns`: its value in the row before (or, if `following`,
    after) in the order of `order` within `group`, NULL at the end.

    `near_group` tells a missing neighbour from one with NULLs.  Rows are range partitioned on
    group and order, so the log of one very busy key is spread over many partitions; only
    the last row of each partition is passed on to the next.  The number of partitions follows
    from that of rows, so that a task's memory doesn't grow with the table.  `most_rows`, a
    number that `df` doesn't exceed, saves counting it.
    """
    rows = df.count() if most_rows is None else most_rows
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1 + rows // ORDERED_ROWS)
    names = [group, *order]
    keys = [F.col(c).desc() if following else F.col(c).asc() for c in names]
    shared_dir(df.sparkSession)
    # Range bounds come from a sample, so both uses below must read one stored partitioning.
    ranged = (df.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id())
              .withColumn("_own", F.struct(*dict.fromkeys([*names, *columns]))).checkpoint())
    edge = F.min if following else F.max
    passed = (ranged.groupBy("_part").agg(edge("_own").alias("_edge"))
              .withColumn("_edge", F.lag("_edge").over(Window.orderBy("_part"))))
    near = F.lag("_own").over(Window.partitionBy("_part", group).orderBy(*keys[1:]))
    # One row per partition, whatever the data.
    joined = (ranged.repartition(parts, "_part", group).withColumn("_near", near)
              .join(F.broadcast(passed), "_part"))
    from_edge = F.when(F.col("_edge")[group].eqNullSafe(F.col(group)), F.col("_edge"))
    joined = joined.withColumn("_near", F.coalesce("_near", from_edge))
    return joined.select(*df.columns, F.col("_near")[group].alias("near_group"),
                         *[F.col("_near")[c].alias(f"near_{c}") for c in columns])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position p * (n - 1), per group.

    NULL values are ignored.  One row per group (or one row overall) with a column per
    probability, NULL when the group has no values.  For p = 0.5 this is the median: the
    middle value, or the mean of the two middle values.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    gcols = [group] if group else []
    vals = df.filter(F.col(value).isNotNull())
    per = vals.groupBy(*gcols, value).agg(F.count(F.lit(1)).alias("_c"))
    if not group:
        per = per.withColumn("_g", F.lit(0))
    # Distinct values may be nearly as many as rows: range-partitioned running totals.
    cum = running_totals(per, value, ["_c"], group=group).withColumnRenamed("cum__c", "_cum")
    cum = cum.withColumn("_prev", F.col("_cum") - F.col("_c"))
    by = gcols if group else ["_g"]
    totals = per.groupBy(*by).agg(F.sum("_c").alias("_n"))
    j = cum.join(totals, by, "inner")
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_prev") <= lo) & (lo < F.col("_cum")),
                                 F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("_prev") <= hi) & (hi < F.col("_cum")),
                                 F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.first(pos - lo).alias(f"_fr{i}"))
    res = j.groupBy(*by).agg(*aggs)
    exact_decimal = isinstance(df.schema[value].dataType, T.DecimalType)
    outs = []
    for i, name in enumerate(names):
        lo_v, hi_v, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        interp = lo_v.cast("double") + (hi_v.cast("double") - lo_v.cast("double")) * fr
        if exact_decimal:
            # The mean of two decimals is exact before the one rounding to double.
            interp = F.when(fr == F.lit(0.5), ((lo_v + hi_v) / F.lit(2)).cast("double")) \
                .otherwise(interp)
        outs.append(F.when(fr == F.lit(0.0), lo_v.cast("double")).otherwise(interp).alias(name))
    res = res.select(*by, *outs)
    if group:
        return res
    # One row even without values.
    base = df.agg(F.lit(0).alias("_g"))
    return base.join(res, "_g", "left").drop("_g")
