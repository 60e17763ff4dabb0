"""Reference SQL (DuckDB dialect) for what the change log tells about the past.

`{as_of}` stands for the evaluation date as `YYYY-MM-DD`.
"""

from taskpulse.plans.dataset_sql import OVERDUE_LABEL_SQL_EXPR
from taskpulse.sources.extract import CURRENT_TABLES_SQL

LOG_SQL = """
log AS (SELECT DISTINCT ON (history_id) * FROM tasks_task_history)
"""

TASK_TIMELINE_SQL = "WITH " + LOG_SQL + """,
last AS (SELECT * FROM log QUALIFY row_number() OVER (
  PARTITION BY history_relation_id, history_date ORDER BY history_id DESC) = 1),
states AS (
  SELECT history_relation_id AS task_id, history_date AS since,
    CASE WHEN history_type = '-' THEN NULL ELSE row(status, end_date) END AS state FROM last),
changes AS (
  SELECT * FROM (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS place
    FROM states WINDOW w AS (PARTITION BY task_id ORDER BY since))
  WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT task_id, state[1] AS status, state[2] AS end_date, since AS valid_from, valid_to
FROM (SELECT *, lead(since) OVER (PARTITION BY task_id ORDER BY since) AS valid_to FROM changes)
WHERE state IS NOT NULL"""

BACKLOG_HISTORY_SQL = "WITH " + LOG_SQL + """,
snapshots AS (
  SELECT CAST(m AS DATE) AS snapshot_date FROM (SELECT unnest(generate_series(
    (SELECT date_trunc('month', timezone('UTC', min(history_date))) + INTERVAL 1 MONTH FROM log),
    TIMESTAMP '{as_of}', INTERVAL 1 MONTH)) AS m)),
states AS (
  SELECT s.snapshot_date, log.* FROM snapshots s
  JOIN log ON timezone('UTC', log.history_date) < CAST(s.snapshot_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY s.snapshot_date, history_relation_id
    ORDER BY history_date DESC, history_id DESC) = 1)
SELECT s.snapshot_date, count(h.history_id) AS total_tasks,
  count(h.history_id) FILTER (WHERE h.status = 'completed') AS completed_tasks,
  count(h.history_id) FILTER (WHERE h.status IS DISTINCT FROM 'completed') AS open_tasks,
  count(h.history_id) FILTER (WHERE h.status IS DISTINCT FROM 'completed'
    AND h.end_date < s.snapshot_date) AS overdue_tasks
FROM snapshots s LEFT JOIN states h ON h.snapshot_date = s.snapshot_date AND h.history_type <> '-'
GROUP BY s.snapshot_date"""

DEADLINE_SLIPPAGE_SQL = "WITH " + CURRENT_TABLES_SQL + "," + LOG_SQL + """,
dated AS (
  SELECT *, lag(end_date) OVER w AS before, first_value(end_date) OVER w AS first_end_date
  FROM log WHERE end_date IS NOT NULL
  WINDOW w AS (PARTITION BY history_relation_id ORDER BY history_date, history_id)),
moves AS (
  SELECT history_relation_id AS task_id, any_value(first_end_date) AS first_end_date,
    count(*) FILTER (WHERE end_date <> before) AS num_moves
  FROM dated GROUP BY history_relation_id)
SELECT t.id AS task_id, t.is_planned, m.first_end_date, t.end_date AS planned_end_date, m.num_moves,
  CAST(t.end_date - m.first_end_date AS INTEGER) AS slip_days,
  """ + OVERDUE_LABEL_SQL_EXPR + """ AS calculated_overdue,
  """ + OVERDUE_LABEL_SQL_EXPR.replace("t.end_date", "m.first_end_date") + """ AS overdue_at_first_date
FROM cur_task t JOIN moves m ON m.task_id = t.id"""
