"""Data-quality audit of a raw extract.

Each check is built as the frame of offending rows and counted from it: the audit flags
problems and never fixes them.  Inputs are reduced to one row per id
unless a check says it works on raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import COMPLETED, is_active_status, is_completed, overdue_label
from taskpulse.operators.checks import conditional_counts, count_row, dangling, join_fanout
from taskpulse.sources.extract import Extract

TASK_AUDIT_COLUMNS = [
    "id", "major_activity_id", "position_id", "department_id", "start_date", "end_date",
    "actual_start_date", "actual_end_date", "status", "is_overdue", "updated_date",
]


def tasks_without_position(tasks: DataFrame) -> DataFrame:
    return conditional_counts(tasks, {"tasks_without_position": F.col("position_id").isNull()})


def positions_without_users(positions: DataFrame) -> DataFrame:
    return conditional_counts(positions, {"positions_without_users": F.col("user_id").isNull()})


def tasks_inactive_users(tasks: DataFrame, positions: DataFrame, users: DataFrame) -> DataFrame:
    p = positions.select(F.col("id").alias("_pid"), F.col("user_id").alias("_uref"))
    u = users.filter(F.col("is_active") == F.lit(False)).select(F.col("id").alias("_uid"))
    bad = (tasks.select("position_id")
           .join(p, F.col("position_id") == p["_pid"], "inner")
           .join(u, F.col("_uref") == u["_uid"], "inner"))
    return count_row({"tasks_assigned_to_inactive_users": bad})


def users_without_valid_position(users: DataFrame, positions: DataFrame) -> DataFrame:
    bad = dangling(users, "current_position_id", positions, null_is_violation=True)
    return count_row({"users_without_valid_position": bad})


def invalid_dates(tasks: DataFrame) -> DataFrame:
    s = F.col("status")
    return conditional_counts(tasks, {
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "actual_end_before_actual_start": F.col("actual_end_date") < F.col("actual_start_date"),
        "actual_end_before_planned_start": F.col("actual_end_date") < F.col("start_date"),
        "completed_no_end_date": (s == F.lit(COMPLETED)) & F.col("actual_end_date").isNull(),
        "incomplete_with_end_date": is_active_status(s) & F.col("actual_end_date").isNotNull(),
        "actual_start_before_planned": F.col("actual_start_date") < F.col("start_date"),
    })


def overdue_consistency(tasks: DataFrame, as_of: dt.date) -> DataFrame:
    t = tasks.select(F.col("is_overdue").alias("stored"), overdue_label(as_of).alias("calc"))
    stored, calc = F.col("stored"), F.col("calc")
    return t.agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(stored & ~calc).alias("stored_true_calc_false"),
        F.count_if(~stored & calc).alias("stored_false_calc_true"),
        F.count_if(stored == calc).alias("agree"),
        F.count_if(calc).alias("calc_overdue_total"),
        F.count_if(stored).alias("stored_overdue_total"))


def overdue_by_date_source(tasks: DataFrame, as_of: dt.date) -> DataFrame:
    source = (F.when(is_completed() & F.col("actual_end_date").isNull(), F.lit("fallback_used"))
              .otherwise(F.lit("real_date")))
    t = tasks.select(source.alias("date_source"), F.col("is_overdue").alias("stored"),
                     overdue_label(as_of).alias("calc"))
    stored, calc = F.col("stored"), F.col("calc")
    return t.groupBy("date_source").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(calc).alias("calc_overdue"),
        F.count_if(stored & ~calc).alias("mismatch_stored_true"),
        F.count_if(~stored & calc).alias("mismatch_calc_true"))


def department_consistency(tasks: DataFrame, positions: DataFrame) -> DataFrame:
    p = positions.select(F.col("id").alias("_pid"), F.col("department_id").alias("_pdept"))
    t = tasks.select("position_id", "department_id").join(
        p, F.col("position_id") == p["_pid"], "left")
    return t.agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(F.col("department_id") != F.col("_pdept")).alias("conflicting_dept"),
        F.count_if(F.col("department_id").isNull()).alias("task_dept_null"),
        F.count_if(F.col("_pdept").isNull()).alias("position_dept_null"))


def invalid_department_refs(tasks: DataFrame, positions: DataFrame,
                            departments: DataFrame) -> DataFrame:
    return count_row({
        "task_invalid_dept": dangling(tasks.select("department_id"), "department_id", departments),
        "position_invalid_dept": dangling(positions.select("department_id"), "department_id",
                                          departments),
    })


def completed_with_open_subtasks(tasks: DataFrame, sub_tasks: DataFrame) -> DataFrame:
    return count_row({"completed_task_incomplete_subtasks": completed_with_open_rows(tasks, sub_tasks)})


def completed_with_open_rows(tasks: DataFrame, sub_tasks: DataFrame) -> DataFrame:
    """Completed tasks (one row each) having a sub-task whose status is set and not completed."""
    open_subs = (sub_tasks.filter(is_active_status("status"))
                 .select(F.col("task_id").alias("_parent")))
    done = tasks.filter(is_completed("status")).select("id")
    return done.join(open_subs, done["id"] == open_subs["_parent"], "left_semi")


def orphaned_subtasks(sub_tasks: DataFrame, tasks: DataFrame) -> DataFrame:
    return count_row({"orphaned_subtasks": dangling(sub_tasks.select("task_id"), "task_id", tasks)})


def subtasks_outside_parent(sub_tasks: DataFrame, tasks: DataFrame) -> DataFrame:
    s = sub_tasks.select("task_id", F.col("start_date").alias("_s_start"),
                         F.col("end_date").alias("_s_end"))
    t = tasks.select(F.col("id").alias("_tid"), F.col("start_date").alias("_t_start"),
                     F.col("end_date").alias("_t_end"))
    bad = (s.join(t, s["task_id"] == t["_tid"], "inner")
           .filter((F.col("_s_start") < F.col("_t_start")) | (F.col("_s_end") > F.col("_t_end"))))
    return count_row({"subtask_outside_parent_range": bad})


def invalid_major_activity(tasks: DataFrame, activities: DataFrame) -> DataFrame:
    bad = dangling(tasks.select("major_activity_id"), "major_activity_id", activities,
                   null_is_violation=True)
    return count_row({"task_invalid_major_activity": bad})


def hierarchy_row_count(tasks: DataFrame, activities: DataFrame, kpis: DataFrame,
                        milestones: DataFrame, ksis: DataFrame) -> DataFrame:
    a = activities.select(F.col("id").alias("_aid"), F.col("kpi_id").alias("_kref"))
    k = kpis.select(F.col("id").alias("_kid"), F.col("milestone_id").alias("_mref"))
    m = milestones.select(F.col("id").alias("_mid"), F.col("ksi_id").alias("_sref"))
    s = ksis.select(F.col("id").alias("_sid"))
    joined = (tasks.select("major_activity_id")
              .join(a, F.col("major_activity_id") == a["_aid"], "left")
              .join(k, F.col("_kref") == k["_kid"], "left")
              .join(m, F.col("_mref") == m["_mid"], "left")
              .join(s, F.col("_sref") == s["_sid"], "left"))
    counts = count_row({"task_count": tasks.select("id"), "joined_rows": joined})
    return counts.withColumn("matches", F.col("task_count") == F.col("joined_rows"))


def missing_department(dataset: DataFrame) -> DataFrame:
    no_dept = F.col("department_id").isNull()
    return conditional_counts(dataset, {
        "tasks_missing_department": no_dept,
        "of_which_no_position": no_dept & F.col("position_id").isNull(),
    })


def raw_join_fanout(extract: Extract) -> DataFrame:
    return join_fanout(extract.raw("tasks_task", ["position_id"]), "position_id",
                       extract.raw("basedata_position", ["id"]), "id")


class AuditInputs:
    """The current (one row per id) tables the audit reads, built once."""

    def __init__(self, extract: Extract, tasks: DataFrame | None = None):
        self.extract = extract
        self.tasks = tasks if tasks is not None else extract.current("tasks_task",
                                                                     TASK_AUDIT_COLUMNS)
        self.sub_tasks = extract.current("tasks_sub_task", ["id", "task_id", "status",
                                                            "start_date", "end_date"])
        self.positions = extract.current("basedata_position", ["id", "department_id", "user_id"])
        self.users = extract.current("users_user", ["id", "is_active", "current_position_id"])
        self.departments = extract.current("basedata_department", ["id"])
        self.activities = extract.current("tasks_major_activity", ["id"])


def _exists_flag(df: DataFrame, fk: str, parent: DataFrame, flag: str) -> DataFrame:
    """Attach `flag`: whether `fk` matches an id of `parent` (one row per id)."""
    keys = parent.select(F.col("id").alias(f"_{flag}_key"), F.lit(True).alias(flag))
    return (df.join(keys, df[fk] == keys[f"_{flag}_key"], "left").drop(f"_{flag}_key")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def task_checks(inputs: AuditInputs, as_of: dt.date) -> tuple[DataFrame, dict[str, Column]]:
    """The current tasks with what the checks need of linked tables, and each check's condition."""
    p = inputs.positions.select(F.col("id").alias("_pid"), F.col("department_id").alias("_pdept"),
                                F.col("user_id").alias("_puser"))
    u = inputs.users.select(F.col("id").alias("_uid"), F.col("is_active").alias("_active"))
    t = (inputs.tasks.join(p, F.col("position_id") == p["_pid"], "left")
         .join(u, F.col("_puser") == u["_uid"], "left"))
    t = _exists_flag(t, "major_activity_id", inputs.activities, "_act_ok")
    t = _exists_flag(t, "department_id", inputs.departments, "_dept_ok")
    t = t.withColumn("_calc", overdue_label(as_of)).withColumn("_stored", F.col("is_overdue"))
    s, stored, calc = F.col("status"), F.col("_stored"), F.col("_calc")
    return t, {
        "tasks_without_position": F.col("position_id").isNull(),
        "tasks_assigned_to_inactive_users": F.col("_pid").isNotNull()
        & F.col("_uid").isNotNull() & (F.col("_active") == F.lit(False)),
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "actual_end_before_actual_start": F.col("actual_end_date") < F.col("actual_start_date"),
        "actual_end_before_planned_start": F.col("actual_end_date") < F.col("start_date"),
        "completed_no_end_date": (s == F.lit(COMPLETED)) & F.col("actual_end_date").isNull(),
        "incomplete_with_end_date": is_active_status(s) & F.col("actual_end_date").isNotNull(),
        "actual_start_before_planned": F.col("actual_start_date") < F.col("start_date"),
        "total_tasks": F.lit(True),
        "stored_true_calc_false": stored & ~calc,
        "stored_false_calc_true": ~stored & calc,
        "agree": stored == calc,
        "calc_overdue_total": calc,
        "stored_overdue_total": stored,
        "conflicting_dept": F.col("department_id") != F.col("_pdept"),
        "task_dept_null": F.col("department_id").isNull(),
        "position_dept_null": F.col("_pdept").isNull(),
        "task_invalid_dept": F.col("department_id").isNotNull() & ~F.col("_dept_ok"),
        "task_invalid_major_activity": ~F.col("_act_ok"),
    }


def position_checks(inputs: AuditInputs) -> tuple[DataFrame, dict[str, Column]]:
    return _exists_flag(inputs.positions, "department_id", inputs.departments, "_dept_ok"), {
        "positions_without_users": F.col("user_id").isNull(),
        "position_invalid_dept": F.col("department_id").isNotNull() & ~F.col("_dept_ok"),
    }


def user_checks(inputs: AuditInputs) -> tuple[DataFrame, dict[str, Column]]:
    return _exists_flag(inputs.users, "current_position_id", inputs.positions, "_pos_ok"), {
        "users_without_valid_position": ~F.col("_pos_ok")}


def subtask_checks(inputs: AuditInputs) -> tuple[DataFrame, dict[str, Column]]:
    """As `task_checks`, for sub-tasks; `_open_under` is the completed task that an open one is part of."""
    t = inputs.tasks.select(F.col("id").alias("_tid"), F.col("status").alias("_tstatus"),
                            F.col("start_date").alias("_tstart"), F.col("end_date").alias("_tend"))
    s = inputs.sub_tasks.join(t, F.col("task_id") == t["_tid"], "left")
    has_parent = F.col("_tid").isNotNull()
    open_under_done = (F.col("_tstatus") == F.lit(COMPLETED)) & is_active_status("status")
    return s.withColumn("_open_under", F.when(open_under_done, F.col("_tid"))), {
        "orphaned_subtasks": F.col("task_id").isNotNull() & ~has_parent,
        "subtask_outside_parent_range": has_parent & ((F.col("start_date") < F.col("_tstart"))
                                                      | (F.col("end_date") > F.col("_tend"))),
    }


def audit_report(inputs: AuditInputs, as_of: dt.date) -> DataFrame:
    """One row per check: `check` (the count's name) and `observed`.

    The counts come from five passes: tasks with their position, holder, activity and
    department links; positions; users; sub-tasks with their parent; and the raw
    task-to-position fan-out.
    """
    subs, conditions = subtask_checks(inputs)
    sub_counts = subs.agg(
        F.count_distinct("_open_under").alias("completed_task_incomplete_subtasks"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()])
    parts = [conditional_counts(*task_checks(inputs, as_of)), conditional_counts(*position_checks(inputs)),
             conditional_counts(*user_checks(inputs)), sub_counts, raw_join_fanout(inputs.extract)]
    long = None
    for part in parts:
        cols = part.columns
        rows = part.select(*[F.col(c).cast("long") for c in cols]).unpivot(
            [], cols, "check", "observed")
        long = rows if long is None else long.unionByName(rows)
    return long


# Audit counts that describe the tasks instead of finding fault with them.
DESCRIPTIVE_COUNTS = {"total_tasks", "agree", "calc_overdue_total", "stored_overdue_total",
                      "task_dept_null", "position_dept_null"}


def failing_records(inputs: AuditInputs, as_of: dt.date) -> DataFrame:
    """One row per check and record that fails it: check, table_name and record_id.

    The conditions are those that `audit_report` counts.  Each table is read once for all its
    checks, and a record yields a row for each one it fails.
    """
    sub_tasks = subtask_checks(inputs)
    out = sub_tasks[0].filter(F.col("_open_under").isNotNull()).select(
        F.lit("completed_task_incomplete_subtasks").alias("check"),
        F.lit("tasks_task").alias("table_name"), F.col("_open_under").alias("record_id")).distinct()
    for table, (rows, conditions) in {
            "tasks_task": task_checks(inputs, as_of), "tasks_sub_task": sub_tasks,
            "basedata_position": position_checks(inputs), "users_user": user_checks(inputs)}.items():
        failed = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition
                                           in conditions.items() if name not in DESCRIPTIVE_COUNTS]))
        out = out.unionByName(rows.select(F.explode(failed).alias("check"), F.lit(table).alias("table_name"),
                                          F.col("id").alias("record_id")))
    return out
