"""Reference SQL (DuckDB dialect) for the point-in-time features.

Written the direct way (a correlated count per task for the workload, a join with a
time condition for revisions) so that it checks the Spark plans, which avoid both.
`{as_of}` stands for the evaluation date.
"""

from taskpulse.plans.dataset_sql import OVERDUE_LABEL_SQL_EXPR
from taskpulse.sources.extract import CURRENT_TABLES_SQL

POPULATION_SELECT = """t.id AS task_id, t.start_date AS planned_start_date,
    t.end_date AS planned_end_date, CAST(t.start_date + 7 AS TIMESTAMP) AS prediction_date,
    t.actual_start_date, t.actual_end_date, t.status, t.is_overdue AS stored_overdue,
    t.weight AS task_weight, t.is_planned,
    t.derived_from_cross_department_assignment_id IS NOT NULL AS is_cross_department,
    t.position_id, t.department_id,
    CAST(date_diff('day', t.start_date, t.end_date) AS INTEGER) AS planned_duration_days,
    CAST(date_diff('day', t.start_date, t.end_date) - 7 AS INTEGER) AS days_remaining_at_pred,
    t.created_date"""

POPULATION_FILTER = """t.start_date IS NOT NULL AND t.end_date IS NOT NULL
    AND date_diff('day', t.start_date, t.end_date) > 7"""

# CTEs: elig (population plus label), rev_pred, started, wl and feat (the feature table).
FEATURE_CTES_SQL = CURRENT_TABLES_SQL + f""",
elig AS (SELECT {POPULATION_SELECT}, {OVERDUE_LABEL_SQL_EXPR} AS calculated_overdue
         FROM cur_task t WHERE {POPULATION_FILTER}),
rev_pred AS (
  SELECT e.task_id, count(h.history_relation_id) AS n FROM elig e
  LEFT JOIN tasks_task_history h ON h.history_relation_id = e.task_id
   AND timezone('UTC', h.history_date) <= e.prediction_date
  GROUP BY e.task_id),
started AS (
  SELECT task_id, CASE WHEN actual_start_date IS NULL
      OR actual_start_date > CAST(prediction_date AS DATE) THEN NULL
      ELSE actual_start_date > planned_start_date END AS started_late
  FROM elig),
emp AS (SELECT t.id, p.user_id AS employee, t.status, t.start_date, t.end_date
        FROM cur_task t LEFT JOIN cur_position p ON t.position_id = p.id),
wl AS (
  SELECT e.task_id, CASE WHEN me.employee IS NULL THEN NULL ELSE (
      SELECT count(*) FROM emp o WHERE o.employee = me.employee AND o.id <> e.task_id
        AND o.status IS DISTINCT FROM 'completed'
        AND o.start_date <= CAST(e.prediction_date AS DATE)
        AND o.end_date >= CAST(e.prediction_date AS DATE)) END AS w
  FROM elig e JOIN emp me ON me.id = e.task_id),
feat AS (
  SELECT e.task_id, e.planned_start_date, e.planned_end_date, e.prediction_date,
    e.actual_start_date, e.actual_end_date, e.status, e.stored_overdue, e.task_weight,
    e.is_planned, e.is_cross_department, e.position_id, e.department_id,
    e.planned_duration_days, e.days_remaining_at_pred, e.created_date,
    CAST(r.n AS BIGINT) AS num_revisions_before_pred, s.started_late,
    CASE WHEN s.started_late THEN 'late' WHEN NOT s.started_late THEN 'on_time'
         ELSE 'unknown' END AS started_late_cat,
    CAST(w.w AS BIGINT) AS employee_active_workload, e.calculated_overdue
  FROM elig e JOIN rev_pred r USING (task_id) JOIN started s USING (task_id)
  JOIN wl w USING (task_id))
"""

_F = "WITH " + FEATURE_CTES_SQL

FEAT_ELIGIBLE_POPULATION_SQL = ("WITH " + CURRENT_TABLES_SQL
                                + f"SELECT {POPULATION_SELECT} FROM cur_task t "
                                  f"WHERE {POPULATION_FILTER}")

FEAT_REVISION_COUNT_SQL = _F + """
SELECT task_id, num_revisions_before_pred FROM feat"""

FEAT_STARTED_LATE_SQL = _F + "SELECT task_id, started_late, started_late_cat FROM feat"

FEAT_EMPLOYEE_WORKLOAD_SQL = _F + "SELECT task_id, employee_active_workload FROM feat"

FEAT_TABLE_SQL = _F + "SELECT * FROM feat"

FEAT_START_UNKNOWN_REASON_SQL = _F + """
SELECT task_id, CASE WHEN actual_start_date IS NULL THEN 'not_recorded'
  WHEN actual_start_date > CAST(prediction_date AS DATE) THEN 'after_checkpoint' END
  AS start_unknown_reason FROM feat"""

CHECK_POPULATION_RUNWAY_SQL = _F + """, c AS (
  SELECT count(*) FILTER (WHERE planned_end_date <= CAST(prediction_date AS DATE)) AS n
  FROM feat)
SELECT 'population_runway' AS check, CAST(n AS BIGINT) AS observed,
  CAST(0 AS BIGINT) AS "limit", n <= 0 AS passed FROM c"""

EDA_LABEL_BALANCE_SQL = _F + """, l AS (SELECT * FROM feat WHERE calculated_overdue IS NOT NULL)
SELECT calculated_overdue, count(*) AS task_count,
  count(*) / (SELECT count(*) FROM l) AS share
FROM l GROUP BY calculated_overdue ORDER BY calculated_overdue"""

EDA_UNKNOWN_START_CAUSES_SQL = _F + """
SELECT count(*) AS unknown_starts,
  count(*) FILTER (WHERE actual_start_date IS NULL) AS missing_actual_start,
  count(*) FILTER (WHERE actual_start_date > CAST(prediction_date AS DATE))
    AS started_after_checkpoint
FROM feat WHERE started_late IS NULL"""

RECOVER_UNLOGGED_STARTS_SQL = _F + """
SELECT f.task_id, f.prediction_date, count(h.history_id) > 0 AS work_seen,
  min(h.history_date) AS first_seen_at
FROM feat f LEFT JOIN tasks_task_history h ON h.history_relation_id = f.task_id
  AND h.status IN ('in_progress', 'completed')
  AND timezone('UTC', h.history_date) <= f.prediction_date
WHERE f.started_late_cat = 'unknown' GROUP BY f.task_id, f.prediction_date"""
