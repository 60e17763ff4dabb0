"""Exploratory tables: the data behind the department, status, planning and delay charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import is_active_status, is_completed, ratio_half_up
from taskpulse.plans import kpi

STATUS_BUCKETS = ["Completed - On Time", "Completed - Late", "Active - On Track",
                  "Active - Overdue"]


def department_overdue(dataset: DataFrame, min_tasks: int = 20) -> DataFrame:
    return (kpi.department(dataset).filter(F.col("total_tasks") >= F.lit(int(min_tasks)))
            .select("department_name", "total_tasks", "overdue_rate")
            .orderBy(F.col("overdue_rate").asc_nulls_first(), F.col("department_name")))


def status_distribution(dataset: DataFrame) -> DataFrame:
    done, active = is_completed("status"), is_active_status("status")
    calc = F.col("calculated_overdue")
    conds = [done & ~calc, done & calc, active & ~calc, active & calc]
    counts = dataset.agg(*[F.count_if(c).alias(f"_b{i}") for i, c in enumerate(conds)])
    total = sum((F.col(f"_b{i}") for i in range(4)), F.lit(0))
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(b).alias("bucket"),
                 F.col(f"_b{i}").cast("long").alias("task_count"),
                 ratio_half_up(F.col(f"_b{i}"), total).alias("share_pct"))
        for i, b in enumerate(STATUS_BUCKETS)]))
    return (counts.select(rows.alias("r")).select("r.*").orderBy("_order")
            .drop("_order"))


def planned_vs_unplanned(dataset: DataFrame) -> DataFrame:
    grouped = (dataset.filter(F.col("is_planned").isNotNull()).groupBy("is_planned")
               .agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("calculated_overdue")).alias("overdue"),
                    F.count_if(is_completed("status")).alias("completed")))
    return grouped.select(
        "is_planned",
        F.when(F.col("is_planned"), F.lit("Planned")).otherwise(F.lit("Unplanned")).alias("label"),
        "total", "overdue", "completed",
        ratio_half_up(F.col("overdue"), F.col("total")).alias("overdue_rate"),
        ratio_half_up(F.col("completed"), F.col("total")).alias("completion_rate"),
    ).orderBy(F.col("is_planned").desc())


def weight_vs_delay(dataset: DataFrame) -> DataFrame:
    return (dataset.filter(is_completed("status") & F.col("actual_end_date").isNotNull())
            .select("task_id", "task_weight",
                    F.datediff(F.col("actual_end_date"), F.col("planned_end_date"))
                    .cast("int").alias("delay_days")))


def weight_delay_correlation(points: DataFrame) -> DataFrame:
    pairs = points.filter(F.col("task_weight").isNotNull() & F.col("delay_days").isNotNull())
    w, d = F.col("task_weight").cast("double"), F.col("delay_days").cast("double")
    agg = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.corr(w, d).alias("_r"),
                    F.var_pop(w).alias("_vw"), F.var_pop(d).alias("_vd"))
    ok = (F.col("n_pairs") >= 2) & (F.col("_vw") > 0) & (F.col("_vd") > 0)
    return agg.select(F.col("n_pairs").cast("long").alias("n_pairs"),
                      F.when(ok, F.round(F.col("_r"), 3)).alias("weight_delay_r"))


def start_status_counts(features: DataFrame, split: DataFrame) -> DataFrame:
    """Start categories among all eligible tasks and among labelled training tasks."""
    everyone = features.select(F.lit("all").alias("population"), "started_late_cat")
    train = (features.filter(F.col("calculated_overdue").isNotNull())
             .join(split.filter(F.col("split") == F.lit("train")).select("task_id"),
                   "task_id", "left_semi")
             .select(F.lit("train").alias("population"), "started_late_cat"))
    return (everyone.unionByName(train).groupBy("population", "started_late_cat")
            .agg(F.count(F.lit(1)).alias("task_count"))
            .orderBy("population", "started_late_cat"))


def label_balance(features: DataFrame) -> DataFrame:
    labelled = features.filter(F.col("calculated_overdue").isNotNull())
    agg = labelled.agg(F.count_if(F.col("calculated_overdue")).alias("_yes"),
                       F.count(F.lit(1)).alias("_total"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(value).alias("calculated_overdue"), n.cast("long").alias("task_count"),
                 (n / F.col("_total")).alias("share"))
        for value, n in ((False, F.col("_total") - F.col("_yes")), (True, F.col("_yes")))]))
    return (agg.select(rows.alias("r")).select("r.*")
            .filter(F.col("task_count") > 0))


def unknown_start_causes(features: DataFrame) -> DataFrame:
    unknown = features.filter(F.col("started_late").isNull())
    return unknown.agg(
        F.count(F.lit(1)).alias("unknown_starts"),
        F.count_if(F.col("actual_start_date").isNull()).alias("missing_actual_start"),
        F.count_if(F.col("actual_start_date") > F.to_date(F.col("prediction_date")))
        .alias("started_after_checkpoint"))


def start_label_crosstab(train: DataFrame) -> DataFrame:
    labelled = train.filter(F.col("calculated_overdue").isNotNull())
    grouped = labelled.groupBy("started_late_cat").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.count_if(F.col("calculated_overdue")).alias("_yes"))
    return grouped.select(
        "started_late_cat", "task_count",
        (F.col("_yes") / F.col("task_count")).alias("share_overdue"),
        ((F.col("task_count") - F.col("_yes")) / F.col("task_count")).alias("share_not_overdue"),
    ).orderBy("started_late_cat")


def unknown_without_position(train: DataFrame) -> DataFrame:
    unknown = train.filter(F.col("calculated_overdue").isNotNull()
                           & (F.col("started_late_cat") == F.lit("unknown")))
    return unknown.agg(F.count(F.lit(1)).alias("unknown_tasks"),
                       F.count_if(F.col("position_id").isNull()).alias("of_which_no_position"))
