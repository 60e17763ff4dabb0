"""Reference SQL (DuckDB dialect) for the KPI reports and exploratory tables.

`{as_of}` stands for the evaluation date.  Used by the tests to check the Spark plans.
"""

from taskpulse.plans.dataset_sql import (DATASET_CTES_SQL, OVERDUE_LABEL_SQL_EXPR,
                                         mean_half_away_sql, pct_sql)
from taskpulse.sources.extract import CURRENT_TABLES_SQL

_D = "WITH " + DATASET_CTES_SQL

_COUNTS = """count(*) AS total,
  count(*) FILTER (WHERE status = 'completed') AS completed,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'completed') AS active,
  count(*) FILTER (WHERE calculated_overdue) AS overdue,
  count(*) FILTER (WHERE status = 'completed' AND NOT calculated_overdue) AS on_time,
  count(*) FILTER (WHERE is_planned) AS planned,
  count(*) FILTER (WHERE NOT is_planned) AS unplanned"""

KPI_ORGANIZATION_SQL = _D + f""", c AS (SELECT {_COUNTS},
  count(*) FILTER (WHERE stored_overdue IS DISTINCT FROM calculated_overdue) AS mismatch
  FROM dataset)
SELECT total AS total_tasks, completed AS completed_tasks, active AS active_tasks,
  overdue AS overdue_tasks, planned AS planned_tasks, unplanned AS unplanned_tasks,
  {pct_sql('completed', 'total')} AS completion_rate,
  {pct_sql('on_time', 'completed')} AS on_time_completion_rate,
  {pct_sql('mismatch', 'total')} AS pct_incorrect_stored_overdue
FROM c"""

_LATE = """status = 'completed' AND actual_end_date IS NOT NULL AND calculated_overdue"""

KPI_AVERAGE_DELAY_SQL = _D + f""", c AS (
  SELECT sum(date_diff('day', planned_end_date, actual_end_date)) AS s, count(*) AS n
  FROM dataset WHERE {_LATE})
SELECT {mean_half_away_sql('s', 'n')} AS avg_delay_days FROM c"""

KPI_DEPARTMENT_SQL = _D + f""", c AS (
  SELECT department_name, {_COUNTS} FROM dataset WHERE department_name IS NOT NULL
  GROUP BY department_name)
SELECT department_name, total AS total_tasks, completed AS completed_tasks,
  active AS active_tasks, overdue AS overdue_tasks, unplanned AS unplanned_tasks,
  {pct_sql('completed', 'total')} AS completion_rate,
  {pct_sql('overdue', 'total')} AS overdue_rate,
  {pct_sql('on_time', 'completed')} AS on_time_completion_rate,
  {pct_sql('unplanned', 'total')} AS pct_unplanned
FROM c ORDER BY overdue_rate DESC NULLS FIRST, department_name"""

KPI_DEPARTMENT_DELAY_SQL = _D + f""", c AS (
  SELECT department_name, sum(date_diff('day', planned_end_date, actual_end_date)) AS s,
    count(*) AS n FROM dataset WHERE {_LATE} GROUP BY department_name)
SELECT department_name, {mean_half_away_sql('s', 'n')} AS avg_delay_days
FROM c ORDER BY avg_delay_days DESC NULLS FIRST, department_name NULLS FIRST"""


def _workload_sql(key: str) -> str:
    return _D + f""", c AS (
  SELECT {key}, {_COUNTS}, CAST(sum(task_weight) AS DECIMAL(20, 2)) AS w
  FROM dataset WHERE {key} IS NOT NULL GROUP BY {key})
SELECT {key}, total AS assigned_tasks, completed AS completed_tasks, active AS active_tasks,
  overdue AS overdue_tasks, {pct_sql('completed', 'total')} AS completion_rate,
  {pct_sql('on_time', 'completed')} AS on_time_completion_rate, w AS total_assigned_weight
FROM c ORDER BY assigned_tasks DESC, {key}"""


KPI_POSITION_SQL = _workload_sql("position_name")
KPI_EMPLOYEE_SQL = _workload_sql("employee_id")

KPI_TOP_POSITIONS_SQL = _D + f""", c AS (
  SELECT position_name, {_COUNTS}, CAST(sum(task_weight) AS DECIMAL(20, 2)) AS w
  FROM dataset WHERE position_name IS NOT NULL GROUP BY position_name)
SELECT position_name, total AS assigned_tasks, completed, overdue, w AS total_weight,
  {pct_sql('completed', 'total')} AS completion_rate,
  {pct_sql('overdue', 'total')} AS overdue_rate
FROM c ORDER BY assigned_tasks DESC, position_name ASC LIMIT 15"""

DEPARTMENT_OVERDUE_FROM_RAW_SQL = "WITH " + CURRENT_TABLES_SQL + f""", c AS (
  SELECT d.department_name, count(*) AS total_tasks,
    count(*) FILTER (WHERE {OVERDUE_LABEL_SQL_EXPR}) AS overdue_tasks
  FROM cur_task t JOIN cur_position p ON t.position_id = p.id
  JOIN cur_department d ON p.department_id = d.id
  WHERE d.department_name IS NOT NULL GROUP BY d.department_name)
SELECT department_name, total_tasks, overdue_tasks,
  {pct_sql('overdue_tasks', 'total_tasks')} AS overdue_rate
FROM c ORDER BY overdue_rate DESC, department_name"""

EDA_DEPARTMENT_OVERDUE_SQL = _D + f""", c AS (
  SELECT department_name, count(*) AS total,
    count(*) FILTER (WHERE calculated_overdue) AS overdue
  FROM dataset WHERE department_name IS NOT NULL GROUP BY department_name)
SELECT department_name, total AS total_tasks, {pct_sql('overdue', 'total')} AS overdue_rate
FROM c WHERE total >= 20 ORDER BY overdue_rate ASC NULLS FIRST, department_name"""

EDA_STATUS_DISTRIBUTION_SQL = _D + f""", b AS (
  SELECT 0 AS o, 'Completed - On Time' AS bucket, count(*) FILTER (
    WHERE status = 'completed' AND NOT calculated_overdue) AS task_count FROM dataset
  UNION ALL SELECT 1, 'Completed - Late', count(*) FILTER (
    WHERE status = 'completed' AND calculated_overdue) FROM dataset
  UNION ALL SELECT 2, 'Active - On Track', count(*) FILTER (
    WHERE status IS NOT NULL AND status <> 'completed' AND NOT calculated_overdue) FROM dataset
  UNION ALL SELECT 3, 'Active - Overdue', count(*) FILTER (
    WHERE status IS NOT NULL AND status <> 'completed' AND calculated_overdue) FROM dataset),
t AS (SELECT sum(task_count) AS total FROM b)
SELECT bucket, task_count, {pct_sql('task_count', 'total')} AS share_pct
FROM b, t ORDER BY o"""

EDA_PLANNED_VS_UNPLANNED_SQL = _D + f""", c AS (
  SELECT is_planned, count(*) AS total, count(*) FILTER (WHERE calculated_overdue) AS overdue,
    count(*) FILTER (WHERE status = 'completed') AS completed
  FROM dataset WHERE is_planned IS NOT NULL GROUP BY is_planned)
SELECT is_planned, CASE WHEN is_planned THEN 'Planned' ELSE 'Unplanned' END AS label,
  total, overdue, completed, {pct_sql('overdue', 'total')} AS overdue_rate,
  {pct_sql('completed', 'total')} AS completion_rate
FROM c ORDER BY is_planned DESC"""

_POINTS = """SELECT task_id, task_weight,
  CAST(date_diff('day', planned_end_date, actual_end_date) AS INTEGER) AS delay_days
FROM dataset WHERE status = 'completed' AND actual_end_date IS NOT NULL"""

EDA_WEIGHT_VS_DELAY_SQL = _D + _POINTS

EDA_WEIGHT_DELAY_CORRELATION_SQL = _D + f""", p AS ({_POINTS}),
q AS (SELECT CAST(task_weight AS DOUBLE) AS w, CAST(delay_days AS DOUBLE) AS d FROM p
      WHERE task_weight IS NOT NULL AND delay_days IS NOT NULL)
SELECT count(*) AS n_pairs,
  CASE WHEN count(*) >= 2 AND var_pop(w) > 0 AND var_pop(d) > 0 THEN round(corr(w, d), 3) END
    AS weight_delay_r
FROM q"""

_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{level}' AS level, n.id AS node_id, n.{name} AS node_name, d.task_id, d.status, "
    f"d.calculated_overdue FROM {table} n LEFT JOIN dataset d ON d.{column} = n.id"
    for level, table, name, column in [
        ("goal", "cur_goal", "goal_name", "goal_id"), ("ksi", "cur_ksi", "ksi_name", "ksi_id"),
        ("milestone", "cur_milestone", "milestone_name", "milestone_id"),
        ("kpi", "cur_kpi", "kpi_name", "kpi_id"),
        ("major_activity", "cur_activity", "activity_name", "major_activity_id")])

HIERARCHY_PROGRESS_SQL = "WITH " + DATASET_CTES_SQL + ", counted AS (" + f"""
  SELECT level, node_id, node_name, count(task_id) AS total_tasks,
    count(task_id) FILTER (WHERE status = 'completed') AS completed_tasks,
    count(task_id) FILTER (WHERE calculated_overdue) AS overdue_tasks
  FROM ({_LEVELS_SQL}) GROUP BY ALL)
SELECT *, {pct_sql('completed_tasks', 'total_tasks')} AS completion_rate,
  {pct_sql('overdue_tasks', 'total_tasks')} AS overdue_rate FROM counted"""

FAIR_POSITION_COMPARISON_SQL = _D + """,
rows AS (SELECT * FROM dataset WHERE position_name IS NOT NULL AND calculated_overdue IS NOT NULL),
rated AS (SELECT *, avg(CAST(calculated_overdue AS INTEGER)) OVER (
    PARTITION BY department_id, is_planned, is_cross_department) AS rate FROM rows)
SELECT position_name, count(*) AS total_tasks,
  count(*) FILTER (WHERE calculated_overdue) AS overdue_tasks, sum(rate) AS expected_overdue_tasks,
  CASE WHEN sum(rate) > 0 THEN count(*) FILTER (WHERE calculated_overdue) / sum(rate) END
    AS overdue_ratio
FROM rated GROUP BY position_name"""
