"""Performance indicators over the analytical dataset.

Counts follow SQL NULL logic: a NULL status is neither completed nor active, a NULL
label is neither overdue nor on time.  Percentages are rounded half up to one place
with exact integer arithmetic, NULL when the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions import is_active_status, is_completed, ratio_half_up, signed_ratio_half_up


def _counts() -> dict[str, Column]:
    done = is_completed("status")
    calc = F.col("calculated_overdue")
    return {
        "total": F.count(F.lit(1)),
        "completed": F.count_if(done),
        "active": F.count_if(is_active_status("status")),
        "overdue": F.count_if(calc),
        "on_time_completed": F.count_if(done & ~calc),
        "planned": F.count_if(F.col("is_planned")),
        "unplanned": F.count_if(F.col("is_planned") == F.lit(False)),
    }


def organization(dataset: DataFrame) -> DataFrame:
    c = _counts()
    mismatch = F.count_if(~F.col("stored_overdue").eqNullSafe(F.col("calculated_overdue")))
    agg = dataset.agg(*[v.alias(k) for k, v in c.items()], mismatch.alias("mismatch"))
    return agg.select(
        F.col("total").alias("total_tasks"), F.col("completed").alias("completed_tasks"),
        F.col("active").alias("active_tasks"), F.col("overdue").alias("overdue_tasks"),
        F.col("planned").alias("planned_tasks"), F.col("unplanned").alias("unplanned_tasks"),
        ratio_half_up(F.col("completed"), F.col("total")).alias("completion_rate"),
        ratio_half_up(F.col("on_time_completed"), F.col("completed"))
        .alias("on_time_completion_rate"),
        ratio_half_up(F.col("mismatch"), F.col("total")).alias("pct_incorrect_stored_overdue"))


def late_completions(dataset: DataFrame) -> DataFrame:
    """Completed tasks with a recorded actual end that finished late."""
    return dataset.filter(is_completed("status") & F.col("actual_end_date").isNotNull()
                          & F.col("calculated_overdue"))


def _delay_days() -> Column:
    return F.datediff(F.col("actual_end_date"), F.col("planned_end_date"))


def average_delay(dataset: DataFrame) -> DataFrame:
    late = late_completions(dataset)
    agg = late.agg(F.sum(_delay_days()).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return agg.select(signed_ratio_half_up(F.col("_s"), F.col("_n")).alias("avg_delay_days"))


def department(dataset: DataFrame) -> DataFrame:
    c = _counts()
    grouped = (dataset.filter(F.col("department_name").isNotNull())
               .groupBy("department_name").agg(*[v.alias(k) for k, v in c.items()]))
    return grouped.select(
        "department_name", F.col("total").alias("total_tasks"),
        F.col("completed").alias("completed_tasks"), F.col("active").alias("active_tasks"),
        F.col("overdue").alias("overdue_tasks"), F.col("unplanned").alias("unplanned_tasks"),
        ratio_half_up(F.col("completed"), F.col("total")).alias("completion_rate"),
        ratio_half_up(F.col("overdue"), F.col("total")).alias("overdue_rate"),
        ratio_half_up(F.col("on_time_completed"), F.col("completed"))
        .alias("on_time_completion_rate"),
        ratio_half_up(F.col("unplanned"), F.col("total")).alias("pct_unplanned"),
    ).orderBy(F.col("overdue_rate").desc_nulls_first(), F.col("department_name"))


def department_delay(dataset: DataFrame) -> DataFrame:
    late = late_completions(dataset)
    agg = late.groupBy("department_name").agg(F.sum(_delay_days()).alias("_s"),
                                              F.count(F.lit(1)).alias("_n"))
    return (agg.select("department_name",
                       signed_ratio_half_up(F.col("_s"), F.col("_n")).alias("avg_delay_days"))
            .orderBy(F.col("avg_delay_days").desc_nulls_first(),
                     F.col("department_name").asc_nulls_first()))


def _workload(dataset: DataFrame, key: str) -> DataFrame:
    c = _counts()
    grouped = (dataset.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(*[v.alias(k) for k, v in c.items()],
                    F.sum("task_weight").cast("decimal(20,2)").alias("total_assigned_weight")))
    return grouped.select(
        key, F.col("total").alias("assigned_tasks"), F.col("completed").alias("completed_tasks"),
        F.col("active").alias("active_tasks"), F.col("overdue").alias("overdue_tasks"),
        ratio_half_up(F.col("completed"), F.col("total")).alias("completion_rate"),
        ratio_half_up(F.col("on_time_completed"), F.col("completed"))
        .alias("on_time_completion_rate"),
        "total_assigned_weight",
    ).orderBy(F.col("assigned_tasks").desc(), F.col(key))


def position(dataset: DataFrame) -> DataFrame:
    """Per position title (namesakes merge; NULL titles left out)."""
    return _workload(dataset, "position_name")


def employee(dataset: DataFrame) -> DataFrame:
    """Per current holder id; carries no names."""
    return _workload(dataset, "employee_id")


def top_positions(dataset: DataFrame, k: int = 15) -> DataFrame:
    c = _counts()
    grouped = (dataset.filter(F.col("position_name").isNotNull()).groupBy("position_name")
               .agg(c["total"].alias("assigned_tasks"), c["completed"].alias("completed"),
                    c["overdue"].alias("overdue"),
                    F.sum("task_weight").cast("decimal(20,2)").alias("total_weight")))
    return (grouped.select(
        "position_name", "assigned_tasks", "completed", "overdue", "total_weight",
        ratio_half_up(F.col("completed"), F.col("assigned_tasks")).alias("completion_rate"),
        ratio_half_up(F.col("overdue"), F.col("assigned_tasks")).alias("overdue_rate"))
        .orderBy(F.col("assigned_tasks").desc(), F.col("position_name").asc())
        .limit(int(k)))


def position_against_expected(dataset: DataFrame) -> DataFrame:
    """Per position title: its overdue tasks, and how many one would expect from the overdue rates of
    comparable tasks, those of the same department and kind of work.

    `overdue_ratio` above 1 means more overdue tasks than expected; it is NULL if none are.
    """
    kind = ["department_id", "is_planned", "is_cross_department"]
    counts = (dataset.filter(F.col("position_name").isNotNull()
                             & F.col("calculated_overdue").isNotNull())
              .groupBy("position_name", *kind)
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if("calculated_overdue").alias("_late")))
    # From here on there is one row per title and kind of task.
    alike = Window.partitionBy(*kind)
    rate = F.sum("_late").over(alike) / F.sum("_n").over(alike)
    sums = counts.withColumn("_expected", F.col("_n") * rate).groupBy("position_name").agg(
        F.sum("_n").alias("total_tasks"), F.sum("_late").alias("overdue_tasks"),
        F.sum("_expected").alias("expected_overdue_tasks"))
    expected = F.col("expected_overdue_tasks")
    return sums.withColumn("overdue_ratio", F.when(expected > 0, F.col("overdue_tasks") / expected))


def report_suite(dataset: DataFrame) -> dict[str, DataFrame]:
    """The five standard reports over one dataset."""
    return {
        "kpi_organization": organization(dataset),
        "kpi_average_delay": average_delay(dataset),
        "kpi_department": department(dataset),
        "kpi_department_delay": department_delay(dataset),
        "kpi_position": position(dataset),
    }


def long_form(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack reports as (report, group_name, metric, value) rows for one combined table."""
    out = None
    for name, df in reports.items():
        key = next((c for c in ("department_name", "position_name", "employee_id")
                    if c in df.columns), None)
        metrics = [c for c in df.columns if c != key]
        group = F.col(key).cast("string") if key else F.lit(None).cast("string")
        rows = df.select(
            F.lit(name).alias("report"), group.alias("group_name"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                         F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("_m"))
        rows = rows.select("report", "group_name", "_m.metric", "_m.value")
        out = rows if out is None else out.unionByName(rows)
    return out
