"""Figures for planning work: how long tasks take, and when people have most to do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions import is_completed, utc_date
from taskpulse.operators.timeline import busiest_stretch
from taskpulse.plans.features import task_employees


def peak_workload(tasks: DataFrame, positions: DataFrame) -> DataFrame:
    """Per employee: when the most of their tasks are planned for the same day, whatever their
    status.  Both tables have one row per id."""
    busy = busiest_stretch(task_employees(tasks, positions), "employee", "start_date", "end_date")
    return busy.select(F.col("employee").alias("employee_id"),
                       F.col("intervals").alias("planned_tasks"), F.col("most").alias("peak_tasks"),
                       F.col("first_day").alias("peak_start"), F.col("last_day").alias("peak_end"))


def completion_curve(dataset: DataFrame, as_of: dt.date) -> DataFrame:
    """Per department and number of days: the share of tasks still open that long after their
    planned start (a Kaplan-Meier estimate).

    Unfinished tasks count as long as they have been observed, up to `as_of`.  Leaving them out
    would make tasks look quicker than they are.  Tasks are counted per department and day first,
    so the running figures read one row per day, however many tasks a department has.
    """
    done = is_completed("status")
    until = (F.when(done, F.coalesce(F.col("actual_end_date"), utc_date("updated_date")))
             .when(F.col("planned_start_date") <= F.lit(as_of), F.lit(as_of)))
    days = F.datediff(until, "planned_start_date")
    lengths = (dataset.filter(F.col("status").isNotNull())
               .select("department_name", done.alias("_done"), days.alias("days"))
               .filter(F.col("days").isNotNull())
               .groupBy("department_name", F.greatest("days", F.lit(0)).alias("days"))
               .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_done").alias("completed_tasks")))
    by_length = Window.partitionBy("department_name").orderBy("days")
    at_least = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (lengths.withColumn("tasks_observed", F.sum("_n").over(at_least))
            .filter(F.col("completed_tasks") > 0))
    stay = F.lit(1.0) - F.col("completed_tasks") / F.col("tasks_observed")
    return rows.select("department_name", "days", "tasks_observed", "completed_tasks",
                       F.product(stay).over(so_far).alias("open_share"))
