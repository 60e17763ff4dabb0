"""KPI and exploratory-table jobs over the analytical dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions import overdue_label, ratio_half_up
from taskpulse.plans import dataset as ds
from taskpulse.plans import explore, hierarchy, kpi, planning
from taskpulse.session import resolve_as_of
from taskpulse.sources.extract import as_extract
from taskpulse.sources.tables import write_table


def _dataset(spark: SparkSession, source: str, as_of) -> DataFrame:
    return ds.analytical_dataset(as_extract(spark, source), resolve_as_of(as_of))


def kpi_organization(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return kpi.organization(_dataset(spark, source, as_of))


def kpi_average_delay(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return kpi.average_delay(_dataset(spark, source, as_of))


def kpi_department(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return kpi.department(_dataset(spark, source, as_of))


def kpi_department_delay(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return kpi.department_delay(_dataset(spark, source, as_of))


def kpi_position(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return kpi.position(_dataset(spark, source, as_of))


def kpi_top_positions(spark: SparkSession, source: str, as_of=None, k: int = 15) -> DataFrame:
    return kpi.top_positions(_dataset(spark, source, as_of), k)


def kpi_employee(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return kpi.employee(_dataset(spark, source, as_of))


def hierarchy_progress(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Completion and overdue work of every goal, KSI, milestone, KPI and major activity."""
    return hierarchy.progress(_dataset(spark, source, as_of), hierarchy.nodes(as_extract(spark, source)))


def fair_position_comparison(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Overdue tasks of each position title against the number expected from its kinds of work."""
    return kpi.position_against_expected(_dataset(spark, source, as_of))


def completion_time_curve(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """How long tasks of each department take from their planned start, unfinished ones counted."""
    as_of = resolve_as_of(as_of)
    return planning.completion_curve(_dataset(spark, source, as_of), as_of)


def peak_workload(spark: SparkSession, source: str) -> DataFrame:
    """When each employee has the most tasks planned at the same time."""
    ex = as_extract(spark, source)
    tasks = ex.current("tasks_task", ["id", "position_id", "start_date", "end_date", "updated_date"])
    return planning.peak_workload(tasks, ex.current("basedata_position", ["id", "user_id"]))


def kpi_report_suite(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Build the dataset once, store it, derive the five KPI reports from the stored copy,
    store each, and return them stacked as (report, group_name, metric, value)."""
    stored = write_table(_dataset(spark, source, as_of), "kpi_dataset")
    reports = {name: write_table(df, name) for name, df in kpi.report_suite(stored).items()}
    return kpi.long_form(reports)


def department_overdue_from_raw(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Departments by overdue rate, straight from the raw task, position and department
    tables: the smallest plan that answers the question."""
    as_of = resolve_as_of(as_of)
    ex = as_extract(spark, source)
    tasks = ex.current("tasks_task", ["id", "position_id", "status", "end_date",
                                      "actual_end_date", "updated_date"])
    pos = ex.current("basedata_position", ["id", "department_id"])
    dept = ex.current("basedata_department", ["id", "department_name"])
    p = pos.select(F.col("id").alias("_pid"), F.col("department_id").alias("_dref"))
    d = dept.select(F.col("id").alias("_did"), "department_name")
    t = (tasks.select("position_id", overdue_label(as_of).alias("calculated_overdue"))
         .join(p, F.col("position_id") == p["_pid"], "inner")
         .join(d, F.col("_dref") == d["_did"], "inner")
         .filter(F.col("department_name").isNotNull()))
    agg = t.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(F.col("calculated_overdue")).alias("overdue_tasks"))
    return (agg.withColumn("overdue_rate",
                           ratio_half_up(F.col("overdue_tasks"), F.col("total_tasks")))
            .orderBy(F.col("overdue_rate").desc(), F.col("department_name")))


def eda_department_overdue(spark: SparkSession, source: str, as_of=None,
                           min_tasks: int = 20) -> DataFrame:
    return explore.department_overdue(_dataset(spark, source, as_of), min_tasks)


def eda_status_distribution(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.status_distribution(_dataset(spark, source, as_of))


def eda_planned_vs_unplanned(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.planned_vs_unplanned(_dataset(spark, source, as_of))


def eda_weight_vs_delay(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.weight_vs_delay(_dataset(spark, source, as_of))


def eda_weight_delay_correlation(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.weight_delay_correlation(
        explore.weight_vs_delay(_dataset(spark, source, as_of)))
