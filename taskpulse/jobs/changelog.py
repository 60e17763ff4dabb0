"""Jobs on the change log: each stores what it found as a table and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskpulse.plans import changelog
from taskpulse.session import resolve_as_of
from taskpulse.sources.extract import as_extract
from taskpulse.sources.tables import write_table


def task_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Periods in which each task's status and deadline stayed the same."""
    history = as_extract(spark, source).raw("tasks_task_history", changelog.LOG_COLUMNS)
    return write_table(changelog.task_periods(history), "task_timeline")


def backlog_history(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Open, completed and overdue tasks at the start of each month, as the log shows them."""
    history = as_extract(spark, source).raw("tasks_task_history", changelog.LOG_COLUMNS)
    return changelog.monthly_backlog(history, resolve_as_of(as_of))


def deadline_slippage(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """How far each task's deadline moved; a summary for planned and unplanned tasks is stored as
    `deadline_slippage_summary`."""
    extract = as_extract(spark, source)
    tasks = extract.current("tasks_task", ["id", "is_planned", "end_date", "status",
                                           "actual_end_date", "updated_date"])
    history = extract.raw("tasks_task_history", changelog.LOG_COLUMNS)
    found = write_table(changelog.deadline_slippage(tasks, history, resolve_as_of(as_of)),
                        "deadline_slippage")
    write_table(changelog.slippage_summary(found), "deadline_slippage_summary")
    return found
