"""What the change log of tasks tells about the past: states, backlog and moved deadlines.

A log row holds a task's status and deadline as saved by one change.  Rows may arrive late or twice;
only `history_date`, then `history_id`, order them.  One task can have a large share of all rows,
so nothing here gathers the rows of a task in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions import COMPLETED, overdue_label, utc_date
from taskpulse.operators.ordered import with_neighbour

LOG_COLUMNS = ["history_id", "history_date", "history_type", "history_relation_id", "status",
               "end_date"]
DELETED = "-"


def saved_states(history: DataFrame) -> DataFrame:
    """task_id, history_date, and what holds from then on: deleted, status and end_date (both NULL
    while deleted).  Of changes at the same moment only the last (greatest history_id) counts."""
    deleted = F.col("history_type").eqNullSafe(F.lit(DELETED))
    last = F.max(F.struct("history_id", deleted.alias("deleted"),
                          F.when(~deleted, F.col("status")).alias("status"),
                          F.when(~deleted, F.col("end_date")).alias("end_date"))).alias("s")
    return (history.filter(F.col("history_date").isNotNull()
                           & F.col("history_relation_id").isNotNull())
            .groupBy(F.col("history_relation_id").alias("task_id"), "history_date").agg(last)
            .select("task_id", "history_date", "s.deleted", "s.status", "s.end_date"))


def task_periods(history: DataFrame) -> DataFrame:
    """One row per period in which a task existed with one status and deadline: from valid_from
    up to, but not including, valid_to (NULL: still so)."""
    state = ["deleted", "status", "end_date"]
    most = history.count()
    rows = with_neighbour(saved_states(history), "task_id", ["history_date"], state, most_rows=most)
    same = F.lit(True)
    for c in state:
        same = same & F.col(c).eqNullSafe(F.col(f"near_{c}"))
    changes = rows.filter(F.col("near_group").isNull() | ~same) \
        .select("task_id", *state, F.col("history_date").alias("valid_from"))
    return (with_neighbour(changes, "task_id", ["valid_from"], ["valid_from"], following=True,
                           most_rows=most)
            .filter(~F.col("deleted"))
            .select("task_id", "status", "end_date", "valid_from",
                    F.col("near_valid_from").alias("valid_to")))


def next_month(date: Column | str) -> Column:
    """First day of the month after a date."""
    return F.add_months(F.trunc(date, "month"), 1)


def monthly_backlog(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Open, completed and overdue tasks at midnight UTC of the first day of each month.

    A task adds to the snapshots between two of its changes.  So each of its states is turned into a +1
    where it begins to count and a -1 where it ends, and running sums over the months give the
    levels.  A task has one state a month at most, the last one saved in it.
    """
    month = next_month(utc_date("history_date"))
    last = F.max(F.struct("history_date", "history_id", "history_type", "status", "end_date"))
    states = (history.filter(F.col("history_date").isNotNull()
                             & F.col("history_relation_id").isNotNull())
              .groupBy("history_relation_id", month.alias("begin")).agg(last.alias("s")))
    until = F.lead("begin").over(Window.partitionBy("history_relation_id").orderBy("begin"))
    states = states.withColumn("until", until).filter(
        ~F.col("s.history_type").eqNullSafe(F.lit(DELETED)))
    done = F.col("s.status").eqNullSafe(F.lit(COMPLETED))
    late = F.greatest(F.col("begin"), next_month(F.col("s.end_date")))

    def steps(begin, counts, measure):
        """+1 and -1 for one measure, if the state counts at all before it ends."""
        counts = counts & F.coalesce(begin < F.col("until"), F.lit(True))
        return [F.when(counts, F.struct(begin.alias("snapshot_date"), F.lit(measure).alias("m"),
                                        F.lit(1).alias("n"))),
                F.when(counts & F.col("until").isNotNull(),
                       F.struct(F.col("until").alias("snapshot_date"), F.lit(measure).alias("m"),
                                F.lit(-1).alias("n")))]

    begin = F.col("begin")
    moves = states.select(F.explode(F.array(
        *steps(begin, F.lit(True), "total"), *steps(begin, done, "completed"),
        *steps(late, ~done & F.col("s.end_date").isNotNull(), "overdue"))).alias("x")) \
        .filter("x is not null")
    per_month = moves.groupBy("x.snapshot_date").agg(*[
        F.sum(F.when(F.col("x.m") == m, F.col("x.n")).otherwise(0)).alias(m)
        for m in ("total", "completed", "overdue")])
    # From here on there is one row per month of the calendar.
    first = history.agg(F.min("history_date").alias("d")).filter("d is not null")
    months = (first.select(next_month(utc_date("d")).alias("first"))
              .filter(F.col("first") <= F.lit(as_of))
              .select(F.explode(F.sequence("first", F.lit(as_of), F.expr("interval 1 month")))
                      .alias("snapshot_date")))
    so_far = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    levels = months.join(per_month, "snapshot_date", "left").select("snapshot_date", *[
        F.sum(F.coalesce(m, F.lit(0))).over(so_far).cast("long").alias(m)
        for m in ("total", "completed", "overdue")])
    return levels.select(
        "snapshot_date", F.col("total").alias("total_tasks"),
        F.col("completed").alias("completed_tasks"),
        (F.col("total") - F.col("completed")).alias("open_tasks"),
        F.col("overdue").alias("overdue_tasks"))


def deadline_moves(history: DataFrame) -> DataFrame:
    """Per task with a recorded deadline: the first one, and how often the next differed from the one
    before.  A change delivered twice stands next to its copy, so it never counts as a move."""
    recorded = history.filter(F.col("end_date").isNotNull() & F.col("history_relation_id").isNotNull())
    recorded = recorded.select(F.col("history_relation_id").alias("_log_task"), "history_date",
                               "history_id", "end_date")
    rows = with_neighbour(recorded, "_log_task", ["history_date", "history_id"], ["end_date"])
    return rows.groupBy("_log_task").agg(
        F.min_by("end_date", F.struct("history_date", "history_id")).alias("first_end_date"),
        F.count_if(F.col("end_date") != F.col("near_end_date")).alias("num_moves"))


def deadline_slippage(tasks: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Per task with a recorded deadline: how far it moved since, and whether the task is overdue by
    its present and by its first deadline.  `tasks` has one row per id."""
    moves = deadline_moves(history)
    t = tasks.join(moves, tasks["id"] == moves["_log_task"])
    return t.select(
        F.col("id").alias("task_id"), "is_planned", "first_end_date",
        F.col("end_date").alias("planned_end_date"), F.col("num_moves").cast("long"),
        F.datediff("end_date", "first_end_date").alias("slip_days"),
        overdue_label(as_of).alias("calculated_overdue"),
        overdue_label(as_of, end_date="first_end_date").alias("overdue_at_first_date"))


def slippage_summary(slippage: DataFrame) -> DataFrame:
    """For planned and unplanned tasks: their number, mean slip in days and share overdue by the
    present and by the first deadline (of those where it can be told)."""
    return slippage.groupBy("is_planned").agg(
        F.count(F.lit(1)).alias("tasks"), F.avg("slip_days").alias("mean_slip_days"),
        F.avg(F.col("calculated_overdue").cast("int")).alias("overdue_share"),
        F.avg(F.col("overdue_at_first_date").cast("int")).alias("overdue_share_at_first_date"))
