"""Reference SQL (DuckDB dialect) for the planning figures.

`{as_of}` stands for the evaluation date as `YYYY-MM-DD`.  Written the direct way, with one row per
task and day, to check plans that avoid this.
"""

from taskpulse.plans.dataset_sql import DATASET_CTES_SQL
from taskpulse.sources.extract import CURRENT_TABLES_SQL

PEAK_WORKLOAD_SQL = "WITH " + CURRENT_TABLES_SQL + """,
running AS (
  SELECT t.id, p.user_id AS employee_id, t.start_date, t.end_date
  FROM cur_task t JOIN cur_position p ON t.position_id = p.id
  WHERE p.user_id IS NOT NULL AND t.start_date <= t.end_date),
days AS (
  SELECT employee_id, day, count(*) AS n FROM (
    SELECT employee_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
    FROM running) GROUP BY ALL),
top AS (SELECT * FROM days QUALIFY n = max(n) OVER (PARTITION BY employee_id)),
stretches AS (
  SELECT employee_id, n, min(day) AS first_day, max(day) AS last_day FROM (
    SELECT *, day - to_days(CAST(row_number() OVER (PARTITION BY employee_id ORDER BY day) AS INTEGER))
      AS stretch FROM top) GROUP BY employee_id, n, stretch
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY first_day) = 1)
SELECT employee_id, (SELECT count(*) FROM running r WHERE r.employee_id = s.employee_id) AS planned_tasks,
  n AS peak_tasks, CAST(first_day AS DATE) AS peak_start, CAST(last_day AS DATE) AS peak_end
FROM stretches s"""

COMPLETION_TIME_CURVE_SQL = "WITH " + DATASET_CTES_SQL + """,
ends AS (
  SELECT department_name, planned_start_date, status = 'completed' AS done, CASE
      WHEN status = 'completed'
        THEN coalesce(actual_end_date, CAST(timezone('UTC', updated_date) AS DATE))
      WHEN planned_start_date <= DATE '{as_of}' THEN DATE '{as_of}' END AS until
  FROM dataset WHERE status IS NOT NULL),
lengths AS (
  SELECT department_name, done, greatest(until - planned_start_date, 0) AS days
  FROM ends WHERE until IS NOT NULL AND planned_start_date IS NOT NULL),
steps AS (
  SELECT department_name, days, count(*) AS completed_tasks, (
      SELECT count(*) FROM lengths o WHERE o.days >= l.days
        AND o.department_name IS NOT DISTINCT FROM l.department_name) AS tasks_observed
  FROM lengths l WHERE done GROUP BY department_name, days)
SELECT department_name, CAST(days AS INTEGER) AS days, tasks_observed, completed_tasks,
  product(1 - completed_tasks / tasks_observed) OVER (PARTITION BY department_name ORDER BY days)
    AS open_share
FROM steps"""
