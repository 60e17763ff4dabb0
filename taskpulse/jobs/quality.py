"""Profiling, data-quality and gate jobs over a raw extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions import is_completed
from taskpulse.plans import dataset as ds
from taskpulse.plans import gates, profile, quality
from taskpulse.session import resolve_as_of
from taskpulse.sources.extract import Extract, as_extract
from taskpulse.sources.tables import write_table


def _tasks(ex: Extract) -> DataFrame:
    return ex.current("tasks_task", quality.TASK_AUDIT_COLUMNS)


def profile_key_counts(spark: SparkSession, source: str) -> DataFrame:
    return profile.key_counts(as_extract(spark, source))


def profile_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    return profile.exact_duplicates(as_extract(spark, source))


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Missing-value profile of the ten main tables, stored as a table."""
    return write_table(profile.columns_profile(as_extract(spark, source)), "column_profile")


def profile_sparse_columns(spark: SparkSession, source: str, pct: float = 80.0) -> DataFrame:
    return profile.sparse_columns(profile.columns_profile(as_extract(spark, source)), pct)


def profile_date_range(spark: SparkSession, source: str) -> DataFrame:
    return profile.date_range(as_extract(spark, source))


def profile_key_counts_approx(spark: SparkSession, source: str) -> DataFrame:
    return profile.approx_key_counts(as_extract(spark, source))


def dq_join_fanout(spark: SparkSession, source: str) -> DataFrame:
    return quality.raw_join_fanout(as_extract(spark, source))


def dq_hierarchy_row_count(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.hierarchy_row_count(
        ex.current("tasks_task", ["id", "major_activity_id"]),
        ex.current("tasks_major_activity", ["id", "kpi_id"]),
        ex.current("tasks_kpi", ["id", "milestone_id"]),
        ex.current("tasks_milestone", ["id", "ksi_id"]),
        ex.current("tasks_ksi", ["id"]))


def dq_tasks_without_position(spark: SparkSession, source: str) -> DataFrame:
    return quality.tasks_without_position(
        as_extract(spark, source).current("tasks_task", ["id", "position_id"]))


def dq_positions_without_users(spark: SparkSession, source: str) -> DataFrame:
    return quality.positions_without_users(
        as_extract(spark, source).current("basedata_position", ["id", "user_id"]))


def dq_tasks_inactive_users(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.tasks_inactive_users(
        ex.current("tasks_task", ["id", "position_id"]),
        ex.current("basedata_position", ["id", "user_id"]),
        ex.current("users_user", ["id", "is_active"]))


def dq_users_without_valid_position(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.users_without_valid_position(
        ex.current("users_user", ["id", "current_position_id"]),
        ex.current("basedata_position", ["id"]))


def dq_invalid_dates(spark: SparkSession, source: str) -> DataFrame:
    return quality.invalid_dates(_tasks(as_extract(spark, source)))


def dq_overdue_consistency(spark: SparkSession, source: str,
                           as_of: dt.date | str | None = None) -> DataFrame:
    return quality.overdue_consistency(_tasks(as_extract(spark, source)), resolve_as_of(as_of))


def dq_overdue_by_date_source(spark: SparkSession, source: str,
                              as_of: dt.date | str | None = None) -> DataFrame:
    return quality.overdue_by_date_source(_tasks(as_extract(spark, source)), resolve_as_of(as_of))


def dq_department_consistency(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.department_consistency(
        ex.current("tasks_task", ["id", "position_id", "department_id"]),
        ex.current("basedata_position", ["id", "department_id"]))


def dq_invalid_department_refs(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.invalid_department_refs(
        ex.current("tasks_task", ["id", "department_id"]),
        ex.current("basedata_position", ["id", "department_id"]),
        ex.current("basedata_department", ["id"]))


def dq_invalid_major_activity(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.invalid_major_activity(ex.current("tasks_task", ["id", "major_activity_id"]),
                                          ex.current("tasks_major_activity", ["id"]))


def dq_completed_with_open_subtasks(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.completed_with_open_subtasks(
        ex.current("tasks_task", ["id", "status"]),
        ex.current("tasks_sub_task", ["id", "task_id", "status"]))


def dq_orphaned_subtasks(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.orphaned_subtasks(ex.current("tasks_sub_task", ["id", "task_id"]),
                                     ex.current("tasks_task", ["id"]))


def dq_subtasks_outside_parent(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return quality.subtasks_outside_parent(
        ex.current("tasks_sub_task", ["id", "task_id", "start_date", "end_date"]),
        ex.current("tasks_task", ["id", "start_date", "end_date"]))


def dq_missing_department(spark: SparkSession, source: str,
                          as_of: dt.date | str | None = None) -> DataFrame:
    dataset = ds.analytical_dataset(as_extract(spark, source), resolve_as_of(as_of))
    return quality.missing_department(dataset)


def quality_audit_report(spark: SparkSession, source: str,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Every audit count as one (check, observed) row, stored as a table, together with the
    stored key-count and column profiles of the raw tables."""
    ex = as_extract(spark, source)
    as_of = resolve_as_of(as_of)
    # The current task table feeds most checks: store it once and read it back.
    tasks = write_table(_tasks(ex), "audit_current_tasks")
    write_table(profile.key_counts(ex), "profile_key_counts")
    write_table(profile.columns_profile(ex), "column_profile")
    report = quality.audit_report(quality.AuditInputs(ex, tasks), as_of)
    return write_table(report, "quality_audit")


def quality_issue_list(spark: SparkSession, source: str,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Every record that fails a check of the audit, stored as a table for data owners to work through."""
    ex = as_extract(spark, source)
    tasks = write_table(_tasks(ex), "audit_current_tasks")
    return write_table(quality.failing_records(quality.AuditInputs(ex, tasks), resolve_as_of(as_of)),
                       "quality_issues")


def drop_impossible_dates(spark: SparkSession, source: str) -> DataFrame:
    tasks = as_extract(spark, source).current("tasks_task")
    bad = ((F.col("end_date") < F.col("start_date"))
           | (F.col("actual_end_date") < F.col("actual_start_date"))
           | (F.col("actual_end_date") < F.col("start_date")))
    return tasks.filter(~F.coalesce(bad, F.lit(False)))


def flag_incomplete_subtasks(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    tasks = ex.current("tasks_task", ["id", "status"])
    flagged = quality.completed_with_open_rows(
        tasks, ex.current("tasks_sub_task", ["id", "task_id", "status"]))
    f = flagged.select(F.col("id").alias("_fid"), F.lit(True).alias("_flag"))
    return (tasks.join(f, tasks["id"] == f["_fid"], "left")
            .select(F.col("id").alias("task_id"),
                    (F.coalesce(F.col("_flag"), F.lit(False)) & is_completed("status"))
                    .alias("has_incomplete_subtasks_at_completion")))


def check_one_row_per_task(spark: SparkSession, source: str,
                           as_of: dt.date | str | None = None) -> DataFrame:
    return gates.one_row_per_task(
        ds.analytical_dataset(as_extract(spark, source), resolve_as_of(as_of)))


def check_label_computable(spark: SparkSession, source: str,
                           as_of: dt.date | str | None = None) -> DataFrame:
    return gates.label_computable(
        ds.analytical_dataset(as_extract(spark, source), resolve_as_of(as_of)))


def check_department_conflicts(spark: SparkSession, source: str, limit: int = 31) -> DataFrame:
    return gates.department_conflicts(dq_department_consistency(spark, source), limit)


def check_no_orphaned_subtasks(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    return gates.no_orphaned_subtasks(ex.current("tasks_sub_task", ["id", "task_id"]),
                                      ex.current("tasks_task", ["id"]))
