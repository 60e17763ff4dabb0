"""The task-level analytical dataset and the roll-ups it is built from.

Children are aggregated before they are joined, and every dimension is reduced to one
row per id first, so no join can multiply a task.  The hierarchy (activity, KPI,
milestone, KSI, goal) and the organisation (position, department, holder) are each
resolved once into one row per activity and per position, then attached to tasks with
a single left join each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import is_completed, overdue_label, ratio_half_up
from taskpulse.operators.dedupe import pick_smallest
from taskpulse.sources.extract import Extract

DATASET_COLUMNS = [
    "task_id", "task_name", "major_activity_id", "kpi_id", "milestone_id", "ksi_id", "goal_id",
    "department_id", "department_name", "position_id", "position_name", "employee_id",
    "planned_start_date", "planned_end_date", "actual_start_date", "actual_end_date", "status",
    "stored_overdue", "calculated_overdue", "task_weight", "is_planned", "num_subtasks",
    "num_completed_subtasks", "subtask_completion_pct", "num_revisions", "is_cross_department",
    "created_date", "updated_date",
]


def current_tasks(extract: Extract, columns=None) -> DataFrame:
    """Tasks reduced to their latest version per id."""
    return extract.current("tasks_task", columns)


def subtask_counts(sub_tasks: DataFrame) -> DataFrame:
    """Per parent task id: number of sub-tasks and of completed ones (sub-tasks one per id)."""
    return (sub_tasks.filter(F.col("task_id").isNotNull())
            .groupBy("task_id")
            .agg(F.count(F.lit(1)).alias("num_subtasks"),
                 F.count_if(is_completed("status")).alias("num_completed_subtasks")))


def with_subtask_rollup(tasks: DataFrame, sub_tasks: DataFrame,
                        task_key: str = "task_id") -> DataFrame:
    """Attach `num_subtasks`, `num_completed_subtasks` and `subtask_completion_pct`."""
    counts = subtask_counts(sub_tasks).withColumnRenamed("task_id", "_st_task")
    joined = tasks.join(counts, tasks[task_key] == counts["_st_task"], "left").drop("_st_task")
    n = F.coalesce(F.col("num_subtasks"), F.lit(0)).cast("long")
    done = F.coalesce(F.col("num_completed_subtasks"), F.lit(0)).cast("long")
    return (joined.withColumn("num_subtasks", n)
            .withColumn("num_completed_subtasks", done)
            .withColumn("subtask_completion_pct", ratio_half_up(done, n, places=3, scale=1)))


def subtask_rollup(extract: Extract) -> DataFrame:
    """One row per task: its sub-task count, completed count and completed fraction."""
    tasks = current_tasks(extract, ["id"]).withColumnRenamed("id", "task_id")
    subs = extract.current("tasks_sub_task", ["id", "task_id", "status"])
    return with_subtask_rollup(tasks, subs).select(
        "task_id", "num_subtasks", "num_completed_subtasks", "subtask_completion_pct")


def revision_counts(history: DataFrame) -> DataFrame:
    """Per task id: every raw history row, repeated deliveries and all change types."""
    return (history.groupBy(F.col("history_relation_id").alias("_rev_task"))
            .agg(F.count(F.lit(1)).alias("num_revisions")))


def with_revision_rollup(tasks: DataFrame, history: DataFrame,
                         task_key: str = "task_id") -> DataFrame:
    counts = revision_counts(history)
    return (tasks.join(counts, tasks[task_key] == counts["_rev_task"], "left").drop("_rev_task")
            .withColumn("num_revisions",
                        F.coalesce(F.col("num_revisions"), F.lit(0)).cast("long")))


def revision_rollup(extract: Extract) -> DataFrame:
    """One row per task: the number of raw history rows that point at it."""
    tasks = current_tasks(extract, ["id"]).withColumnRenamed("id", "task_id")
    history = extract.raw("tasks_task_history", ["history_relation_id"])
    return with_revision_rollup(tasks, history).select("task_id", "num_revisions")


def bridge_pick_one(extract: Extract) -> DataFrame:
    """One goal per KSI: the smallest goal id bridged to it, existing or not."""
    return pick_smallest(extract.raw("tasks_ksi_goals", ["ksi_id", "goal_id"]),
                         "ksi_id", "goal_id")


def hierarchy_links(extract: Extract) -> DataFrame:
    """One row per activity id with the ids found along activity -> KPI -> milestone -> KSI
    and the KSI's goal.  A NULL or dangling link gives NULL there and beyond."""
    act = extract.current("tasks_major_activity", ["id", "kpi_id"])
    kpi = extract.current("tasks_kpi", ["id", "milestone_id"])
    mil = extract.current("tasks_milestone", ["id", "ksi_id"])
    ksi = extract.current("tasks_ksi", ["id"])
    goal = extract.current("tasks_goal", ["id"])
    bridge = bridge_pick_one(extract)

    a = act.select(F.col("id").alias("activity_id"), F.col("kpi_id").alias("_kpi_ref"))
    k = kpi.select(F.col("id").alias("kpi_id"), F.col("milestone_id").alias("_mil_ref"))
    m = mil.select(F.col("id").alias("milestone_id"), F.col("ksi_id").alias("_ksi_ref"))
    s = ksi.select(F.col("id").alias("ksi_id"))
    b = bridge.select(F.col("ksi_id").alias("_bridge_ksi"), F.col("goal_id").alias("_goal_ref"))
    g = goal.select(F.col("id").alias("goal_id"))
    return (a.join(k, a["_kpi_ref"] == k["kpi_id"], "left")
            .join(m, F.col("_mil_ref") == m["milestone_id"], "left")
            .join(s, F.col("_ksi_ref") == s["ksi_id"], "left")
            .join(b, F.col("ksi_id") == b["_bridge_ksi"], "left")
            .join(g, F.col("_goal_ref") == g["goal_id"], "left")
            .select("activity_id", "kpi_id", "milestone_id", "ksi_id", "goal_id"))


def organisation_links(extract: Extract) -> DataFrame:
    """One row per position id: its title, its department (id and name, NULL when dangling)
    and its current holder (NULL unless that user exists)."""
    pos = extract.current("basedata_position", ["id", "position_name", "department_id", "user_id"])
    dept = extract.current("basedata_department", ["id", "department_name"])
    user = extract.current("users_user", ["id"])
    p = pos.select(F.col("id").alias("org_position_id"), "position_name",
                   F.col("department_id").alias("_dept_ref"), F.col("user_id").alias("_user_ref"))
    d = dept.select(F.col("id").alias("department_id"), "department_name")
    u = user.select(F.col("id").alias("employee_id"))
    return (p.join(d, p["_dept_ref"] == d["department_id"], "left")
            .join(u, F.col("_user_ref") == u["employee_id"], "left")
            .select("org_position_id", "position_name", "department_id", "department_name",
                    "employee_id"))


def analytical_dataset(extract: Extract, as_of: dt.date) -> DataFrame:
    """One row per task with hierarchy, organisation, roll-ups and the overdue label."""
    tasks = current_tasks(extract, [
        "id", "task_name", "major_activity_id", "position_id", "start_date", "end_date",
        "actual_start_date", "actual_end_date", "status", "is_overdue", "weight", "is_planned",
        "derived_from_cross_department_assignment_id", "created_date", "updated_date"])
    subs = extract.current("tasks_sub_task", ["id", "task_id", "status"])
    history = extract.raw("tasks_task_history", ["history_relation_id"])

    t = tasks.withColumnRenamed("id", "task_id")
    t = with_subtask_rollup(t, subs)
    t = with_revision_rollup(t, history)
    t = t.withColumn("calculated_overdue", overdue_label(as_of))

    hier = hierarchy_links(extract)
    org = organisation_links(extract)
    t = (t.withColumnRenamed("position_id", "_pos_ref")
         .withColumnRenamed("major_activity_id", "_act_ref"))
    # Few tasks lack these keys; AQE splits any skewed partition of these joins.
    t = t.join(hier, t["_act_ref"] == hier["activity_id"], "left")
    t = t.join(org, t["_pos_ref"] == org["org_position_id"], "left")
    return t.select(
        "task_id", "task_name",
        F.col("activity_id").alias("major_activity_id"),
        "kpi_id", "milestone_id", "ksi_id", "goal_id",
        "department_id", "department_name",
        F.col("org_position_id").alias("position_id"), "position_name", "employee_id",
        F.col("start_date").alias("planned_start_date"),
        F.col("end_date").alias("planned_end_date"),
        "actual_start_date", "actual_end_date", "status",
        F.col("is_overdue").alias("stored_overdue"),
        "calculated_overdue",
        F.col("weight").alias("task_weight"),
        "is_planned", "num_subtasks", "num_completed_subtasks", "subtask_completion_pct",
        "num_revisions",
        F.col("derived_from_cross_department_assignment_id").isNotNull()
        .alias("is_cross_department"),
        "created_date", "updated_date")


def overdue_labels(extract: Extract, as_of: dt.date) -> DataFrame:
    """One row per task: task_id and calculated_overdue."""
    tasks = current_tasks(extract, ["id", "status", "end_date", "actual_end_date", "updated_date"])
    return tasks.select(F.col("id").alias("task_id"),
                        overdue_label(as_of).alias("calculated_overdue"))
