"""Point-in-time counting without pairwise joins.

Both operators first collapse rows to (key, day) totals, so their cost per key is bounded
by the number of calendar days, not by how many rows one key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.expressions import MICROS_PER_DAY, utc_micros


def _ceil_day(ts_col: str):
    """Index of the first UTC midnight at or after a timestamp (days since the epoch)."""
    m = utc_micros(ts_col) + F.lit(MICROS_PER_DAY - 1)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def events_up_to(points: DataFrame, point_key: str, checkpoint_date: str,
                 events: DataFrame, event_key: str, event_ts: str,
                 out_col: str) -> DataFrame:
    """Count, for each row of `points`, the `events` of its key at or before midnight UTC
    starting `checkpoint_date`.

    An event exactly at that midnight counts; one later that day does not.  Events are
    first counted per key and per "first midnight at or after the event", so a key with
    a huge history contributes at most one row per day to the join.
    """
    daily = (events.select(F.col(event_key).alias("_ek"), _ceil_day(event_ts).alias("_eday"))
             .groupBy("_ek", "_eday").agg(F.count(F.lit(1)).alias("_n")))
    p = points.select(F.col(point_key).alias("_pk"),
                      F.unix_date(F.col(checkpoint_date)).cast("long").alias("_pday"))
    matched = (p.join(daily, (p["_pk"] == daily["_ek"]) & (daily["_eday"] <= p["_pday"]),
                      "inner")
               .groupBy("_pk").agg(F.sum("_n").alias("_cnt")))
    return (points.join(matched, points[point_key] == matched["_pk"], "left")
            .withColumn(out_col, F.coalesce(F.col("_cnt"), F.lit(0)).cast("long"))
            .drop("_pk", "_cnt"))


def intervals_covering(points: DataFrame, point_group: str, point_date: str,
                       intervals: DataFrame, interval_group: str, start: str, end: str,
                       out_col: str) -> DataFrame:
    """For each row of `points`, count `intervals` of the same group with
    start <= point_date <= end (both ends included).

    Intervals with a NULL or inverted end are ignored.  Each interval adds +1 on its
    start day and -1 on the day after its end; each point adds a 0 on its day.  A running
    sum per group over days then gives the number of open intervals on every point day.
    Rows with a NULL group get NULL.
    """
    valid = intervals.filter(F.col(interval_group).isNotNull() & F.col(start).isNotNull()
                             & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    opens = valid.select(F.col(interval_group).alias("_g"),
                         F.unix_date(F.col(start)).alias("_day"), F.lit(1).alias("_delta"))
    closes = valid.select(F.col(interval_group).alias("_g"),
                          (F.unix_date(F.col(end)) + F.lit(1)).alias("_day"),
                          F.lit(-1).alias("_delta"))
    probes = (points.filter(F.col(point_group).isNotNull())
              .select(F.col(point_group).alias("_g"),
                      F.unix_date(F.col(point_date)).alias("_day"), F.lit(0).alias("_delta")))
    daily = (opens.unionByName(closes).unionByName(probes)
             .groupBy("_g", "_day").agg(F.sum("_delta").alias("_delta")))
    running = Window.partitionBy("_g").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    level = daily.select("_g", "_day", F.sum("_delta").over(running).alias("_open"))
    keyed = points.withColumn("_pday", F.unix_date(F.col(point_date)))
    joined = keyed.join(level, (keyed[point_group] == level["_g"])
                        & (keyed["_pday"] == level["_day"]), "left")
    return (joined.withColumn(out_col, F.col("_open").cast("long"))
            .drop("_g", "_day", "_open", "_pday"))


def busiest_stretch(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """When most `intervals` of a group cover the same day, both their ends included.

    One row per group with a valid interval: the group, `intervals` (how many it has), `most` (the
    largest number on one day), `first_day` (the first such day) and `last_day` (the last before
    that number changes).  Rows with a NULL group, start or end, or an end before the start, are
    ignored.
    """
    step, day = F.col("_m.step"), F.col("_m.day")
    ends = F.array(F.struct(F.unix_date(start).alias("day"), F.lit(1).alias("step")),
                   F.struct((F.unix_date(end) + F.lit(1)).alias("day"), F.lit(-1).alias("step")))
    daily = (intervals.filter(F.col(group).isNotNull() & (F.col(start) <= F.col(end)))
             .select(group, F.explode(ends).alias("_m"))
             .groupBy(group, day.alias("_day"))
             .agg(F.sum(step).alias("_step"), F.count_if(step > 0).alias("_begun")))
    in_order = Window.partitionBy(group).orderBy("_day")
    # Days on which as many end as begin change nothing, so a stretch runs on over them.
    levels = (daily.withColumn("_all", F.sum("_begun").over(Window.partitionBy(group)))
              .filter(F.col("_step") != 0)
              .select(group, "_all", "_day", F.sum("_step").over(in_order).alias("_level"),
                      F.lead("_day").over(in_order).alias("_until")))
    top = F.max(F.struct("_level", (-F.col("_day")).alias("_early"), "_until", "_all")).alias("_t")
    return levels.groupBy(group).agg(top).select(
        group, F.col("_t._all").alias("intervals"), F.col("_t._level").alias("most"),
        F.date_from_unix_date(-F.col("_t._early")).alias("first_day"),
        F.date_from_unix_date(F.col("_t._until") - F.lit(1)).alias("last_day"))
