"""Point-in-time features for overdue-risk prediction.

Each eligible task is observed at its own checkpoint: midnight at the start of its
planned start date plus a horizon (7 days).  Features use only what was known then,
except where a function says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import COMPLETED, overdue_label
from taskpulse.functions.expressions import MICROS_PER_DAY, utc_micros
from taskpulse.operators.timeline import events_up_to, intervals_covering
from taskpulse.sources.extract import Extract

POPULATION_COLUMNS = [
    "task_id", "planned_start_date", "planned_end_date", "prediction_date", "actual_start_date",
    "actual_end_date", "status", "stored_overdue", "task_weight", "is_planned",
    "is_cross_department", "position_id", "department_id", "planned_duration_days",
    "days_remaining_at_pred", "created_date",
]

FEATURE_COLUMNS = POPULATION_COLUMNS + [
    "num_revisions_before_pred", "started_late", "started_late_cat", "employee_active_workload",
    "calculated_overdue",
]

# Statuses that a task only has once somebody works on it.
WORK_STATUSES = ["in_progress", COMPLETED]

# What the feature table is computed from.
SOURCE_TABLES = ["tasks_task", "tasks_task_history", "basedata_position"]

TASK_INPUT_COLUMNS = [
    "id", "start_date", "end_date", "actual_start_date", "actual_end_date", "status",
    "is_overdue", "weight", "is_planned", "position_id", "department_id",
    "derived_from_cross_department_assignment_id", "created_date", "updated_date",
]


def eligible_population(tasks: DataFrame, horizon_days: int = 7,
                        keep_label_inputs: bool = False) -> DataFrame:
    """Tasks with both planned dates and more than `horizon_days` of planned duration,
    whatever their status, each with its checkpoint."""
    duration = F.datediff(F.col("end_date"), F.col("start_date"))
    kept = tasks.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                        & (duration > F.lit(horizon_days)))
    cols = [
        F.col("id").alias("task_id"),
        F.col("start_date").alias("planned_start_date"),
        F.col("end_date").alias("planned_end_date"),
        F.date_add(F.col("start_date"), horizon_days).cast("timestamp_ntz")
        .alias("prediction_date"),
        "actual_start_date", "actual_end_date", "status",
        F.col("is_overdue").alias("stored_overdue"),
        F.col("weight").alias("task_weight"), "is_planned",
        F.col("derived_from_cross_department_assignment_id").isNotNull()
        .alias("is_cross_department"),
        "position_id", "department_id",
        duration.cast("int").alias("planned_duration_days"),
        (duration - F.lit(horizon_days)).cast("int").alias("days_remaining_at_pred"),
        "created_date",
    ]
    if keep_label_inputs:
        cols.append("updated_date")
    return kept.select(*cols)


def checkpoint_date():
    return F.to_date(F.col("prediction_date"))


def with_revision_count(population: DataFrame, history: DataFrame) -> DataFrame:
    """`num_revisions_before_pred`: raw history rows at or before the checkpoint."""
    pop = population.withColumn("_checkpoint", checkpoint_date())
    out = events_up_to(pop, "task_id", "_checkpoint", history, "history_relation_id",
                       "history_date", "num_revisions_before_pred")
    return out.drop("_checkpoint")


def with_started_late(population: DataFrame) -> DataFrame:
    start = F.col("actual_start_date")
    known = start.isNotNull() & (start <= checkpoint_date())
    late = F.when(known, start > F.col("planned_start_date"))
    cat = (F.when(F.col("started_late"), F.lit("late"))
           .when(~F.col("started_late"), F.lit("on_time")).otherwise(F.lit("unknown")))
    return population.withColumn("started_late", late).withColumn("started_late_cat", cat)


def start_unknown_reason(population: DataFrame) -> DataFrame:
    start = F.col("actual_start_date")
    reason = (F.when(start.isNull(), F.lit("not_recorded"))
              .when(start > checkpoint_date(), F.lit("after_checkpoint")))
    return population.select("task_id", reason.alias("start_unknown_reason"))


def unlogged_starts(population: DataFrame, history: DataFrame) -> DataFrame:
    """Tasks without a known start at their checkpoint, and whether the change log had shown work on
    them by then.

    Only the first change to a status that means work matters, so the log is reduced to one row
    per task before it is joined.
    """
    unknown = with_started_late(population).filter(F.col("started_late_cat") == F.lit("unknown"))
    work = (history.filter(F.col("status").isin(WORK_STATUSES))
            .groupBy(F.col("history_relation_id").alias("_log_task"))
            .agg(F.min("history_date").alias("_first")))
    checkpoint = F.unix_date(checkpoint_date()).cast("long") * F.lit(MICROS_PER_DAY)
    in_time = F.coalesce(utc_micros("_first") <= checkpoint, F.lit(False))
    return unknown.join(work, unknown["task_id"] == work["_log_task"], "left").select(
        "task_id", "prediction_date", in_time.alias("work_seen"),
        F.when(in_time, F.col("_first")).alias("first_seen_at"))


def task_employees(tasks: DataFrame, positions: DataFrame) -> DataFrame:
    """Per task: the holder of the position its position_id matches (NULL otherwise)."""
    p = positions.select(F.col("id").alias("_pid"), F.col("user_id").alias("employee"))
    return (tasks.join(p, tasks["position_id"] == p["_pid"], "left").drop("_pid"))


def with_employee_workload(population: DataFrame, tasks: DataFrame,
                           positions: DataFrame, point_in_time: bool = False) -> DataFrame:
    """`employee_active_workload`: the same employee's other open tasks whose planned
    interval covers the checkpoint.

    By default a task is open when its current status is not 'completed' (NULL counts as
    open), which reads past the checkpoint: a task finished since then no longer counts.
    With `point_in_time`, a completed task with a recorded actual end also counts as open
    on the days before that end, so the count uses only what was true at the checkpoint.
    """
    cols = ["id", "position_id", "status", "start_date", "end_date"]
    if point_in_time:
        cols.append("actual_end_date")
    all_tasks = task_employees(tasks.select(*cols), positions)
    not_done = ~F.col("status").eqNullSafe(F.lit(COMPLETED))
    if point_in_time:
        done_later = F.col("status").eqNullSafe(F.lit(COMPLETED)) \
            & F.col("actual_end_date").isNotNull()
        open_tasks = all_tasks.filter(not_done | done_later).withColumn(
            "end_date", F.when(not_done, F.col("end_date")).otherwise(
                F.least(F.col("end_date"), F.date_sub(F.col("actual_end_date"), 1))))
    else:
        open_tasks = all_tasks.filter(not_done)
    emp_cols = ["task_id", "position_id", "status", "planned_start_date", "planned_end_date",
                "prediction_date"] + (["actual_end_date"] if point_in_time else [])
    emp = task_employees(population.select(*emp_cols), positions)
    emp = emp.withColumn("_checkpoint", checkpoint_date())
    counted = intervals_covering(emp, "employee", "_checkpoint", open_tasks, "employee",
                                 "start_date", "end_date", "_covering")
    # An eligible task always covers its own checkpoint, so an open one counted itself.
    self_open = ~F.col("status").eqNullSafe(F.lit(COMPLETED))
    if point_in_time:
        self_open = self_open | (F.col("status").eqNullSafe(F.lit(COMPLETED))
                                 & (F.col("actual_end_date") > F.col("_checkpoint")))
    self_open = (self_open & (F.col("planned_start_date") <= F.col("_checkpoint"))
                 & (F.col("planned_end_date") >= F.col("_checkpoint"))).cast("long")
    workload = counted.select(
        F.col("task_id").alias("_wid"),
        F.when(F.col("employee").isNotNull(),
               F.coalesce(F.col("_covering"), F.lit(0)) - self_open)
        .cast("long").alias("employee_active_workload"))
    return population.join(workload, population["task_id"] == workload["_wid"], "left") \
        .drop("_wid")


def feature_table(extract: Extract, as_of: dt.date, horizon_days: int = 7,
                  point_in_time_workload: bool = False,
                  tasks: DataFrame | None = None) -> DataFrame:
    """Eligible tasks with every point-in-time feature and the overdue label at `as_of`.

    `point_in_time_workload` switches the workload to the mode that does not read task
    statuses from after the checkpoint (see `with_employee_workload`).  `tasks` may be a
    stored copy of the current tasks (`TASK_INPUT_COLUMNS`), which the plan reads several
    times; by default they are reduced from the extract.
    """
    if tasks is None:
        tasks = extract.current("tasks_task", TASK_INPUT_COLUMNS)
    positions = extract.current("basedata_position", ["id", "user_id"])
    history = extract.raw("tasks_task_history", ["history_relation_id", "history_date"])
    pop = eligible_population(tasks, horizon_days, keep_label_inputs=True)
    pop = pop.withColumn("calculated_overdue", overdue_label(
        as_of, status="status", end_date="planned_end_date", actual_end_date="actual_end_date",
        updated_date="updated_date")).drop("updated_date")
    pop = with_revision_count(pop, history)
    pop = with_started_late(pop)
    pop = with_employee_workload(pop, tasks, positions, point_in_time_workload)
    return pop.select(*FEATURE_COLUMNS)


def population(extract: Extract, horizon_days: int = 7) -> DataFrame:
    tasks = extract.current("tasks_task", TASK_INPUT_COLUMNS)
    return eligible_population(tasks, horizon_days)
