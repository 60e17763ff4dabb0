"""Progress of strategic goals down to their activities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import is_completed, ratio_half_up
from taskpulse.sources.extract import Extract

# Level: its table, the column with its name, and the dataset's column with its id.
LEVELS = {
    "goal": ("tasks_goal", "goal_name", "goal_id"),
    "ksi": ("tasks_ksi", "ksi_name", "ksi_id"),
    "milestone": ("tasks_milestone", "milestone_name", "milestone_id"),
    "kpi": ("tasks_kpi", "kpi_name", "kpi_id"),
    "major_activity": ("tasks_major_activity", "activity_name", "major_activity_id"),
}


def nodes(extract: Extract) -> DataFrame:
    """Every node of the hierarchy: level, node_id and node_name, once per id."""
    out = None
    for level, (table, name, _) in LEVELS.items():
        rows = extract.current(table, ["id", name]).select(
            F.lit(level).alias("level"), F.col("id").alias("node_id"), F.col(name).alias("node_name"))
        out = rows if out is None else out.unionByName(rows)
    return out


def progress(dataset: DataFrame, nodes: DataFrame) -> DataFrame:
    """Tasks, completed and overdue ones for each node, those without tasks included.

    One aggregation with a grouping set per level, so the dataset is read once and every
    level is counted partially before its rows are exchanged.
    """
    ids = [F.col(column) for *_, column in LEVELS.values()]
    # A grouping set leaves the ids of the other levels NULL; `grouping` tells which one it is.
    level = F.coalesce(*[F.when(F.grouping(i) == 0, F.lit(name)) for name, i in zip(LEVELS, ids)])
    counts = (dataset.groupingSets([[i] for i in ids], *ids)
              .agg(level.alias("_level"), F.count(F.lit(1)).alias("_total"),
                   F.count_if(is_completed("status")).alias("_done"),
                   F.count_if(F.col("calculated_overdue")).alias("_late"))
              .select("_level", F.coalesce(*ids).alias("_id"), "_total", "_done", "_late")
              .filter(F.col("_id").isNotNull()))
    found = nodes.join(counts, (F.col("level") == F.col("_level"))
                       & (F.col("node_id") == F.col("_id")), "left")
    total, done, late = (F.coalesce(c, F.lit(0)).cast("long") for c in ("_total", "_done", "_late"))
    return found.select(
        "level", "node_id", "node_name", total.alias("total_tasks"), done.alias("completed_tasks"),
        late.alias("overdue_tasks"), ratio_half_up(done, total).alias("completion_rate"),
        ratio_half_up(late, total).alias("overdue_rate"))
