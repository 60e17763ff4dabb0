"""Reference SQL (DuckDB dialect) for the analytical dataset and its parts.

`{as_of}` stands for the evaluation date as `YYYY-MM-DD`.  Each constant is a complete
query over the raw tables registered under their own names.
"""

from taskpulse.sources.extract import CURRENT_TABLES_SQL

# The overdue rule over cur_task aliased as t.
OVERDUE_LABEL_SQL_EXPR = """CASE
    WHEN t.status IS NULL THEN NULL
    WHEN t.status = 'completed' AND t.actual_end_date IS NOT NULL
      THEN t.actual_end_date > t.end_date
    WHEN t.status = 'completed' THEN CAST(timezone('UTC', t.updated_date) AS DATE) > t.end_date
    ELSE t.end_date < DATE '{as_of}' END"""

# CTEs: `dataset` is the one-row-per-task analytical dataset.
DATASET_CTES_SQL = CURRENT_TABLES_SQL + """,
bridge AS (SELECT ksi_id, min(goal_id) AS goal_id FROM tasks_ksi_goals GROUP BY ksi_id),
sub AS (
  SELECT task_id, count(*) AS n, count(*) FILTER (WHERE status = 'completed') AS c
  FROM cur_sub_task WHERE task_id IS NOT NULL GROUP BY task_id),
rev AS (SELECT history_relation_id AS task_id, count(*) AS n
        FROM tasks_task_history GROUP BY history_relation_id),
dataset AS (
  SELECT t.id AS task_id, t.task_name, a.id AS major_activity_id, k.id AS kpi_id,
    m.id AS milestone_id, s.id AS ksi_id, g.id AS goal_id, d.id AS department_id,
    d.department_name, p.id AS position_id, p.position_name, u.id AS employee_id,
    t.start_date AS planned_start_date, t.end_date AS planned_end_date,
    t.actual_start_date, t.actual_end_date, t.status, t.is_overdue AS stored_overdue,
    """ + OVERDUE_LABEL_SQL_EXPR + """ AS calculated_overdue,
    t.weight AS task_weight, t.is_planned,
    CAST(coalesce(sub.n, 0) AS BIGINT) AS num_subtasks,
    CAST(coalesce(sub.c, 0) AS BIGINT) AS num_completed_subtasks,
    CASE WHEN sub.n > 0 THEN CAST((2000 * sub.c + sub.n) // (2 * sub.n) AS DOUBLE) / 1000 END
      AS subtask_completion_pct,
    CAST(coalesce(rev.n, 0) AS BIGINT) AS num_revisions,
    t.derived_from_cross_department_assignment_id IS NOT NULL AS is_cross_department,
    t.created_date, t.updated_date
  FROM cur_task t
  LEFT JOIN cur_activity a ON t.major_activity_id = a.id
  LEFT JOIN cur_kpi k ON a.kpi_id = k.id
  LEFT JOIN cur_milestone m ON k.milestone_id = m.id
  LEFT JOIN cur_ksi s ON m.ksi_id = s.id
  LEFT JOIN bridge b ON s.id = b.ksi_id
  LEFT JOIN cur_goal g ON b.goal_id = g.id
  LEFT JOIN cur_position p ON t.position_id = p.id
  LEFT JOIN cur_department d ON p.department_id = d.id
  LEFT JOIN cur_user u ON p.user_id = u.id
  LEFT JOIN sub ON sub.task_id = t.id
  LEFT JOIN rev ON rev.task_id = t.id)
"""

ANALYTICAL_DATASET_SQL = "WITH " + DATASET_CTES_SQL + "SELECT * FROM dataset"

CURRENT_TASKS_SQL = "WITH " + CURRENT_TABLES_SQL + "SELECT * FROM cur_task"

OVERDUE_LABEL_SQL = ("WITH " + CURRENT_TABLES_SQL + "SELECT t.id AS task_id, "
                     + OVERDUE_LABEL_SQL_EXPR + " AS calculated_overdue FROM cur_task t")

BRIDGE_PICK_ONE_SQL = ("SELECT ksi_id, min(goal_id) AS goal_id FROM tasks_ksi_goals "
                       "GROUP BY ksi_id")

SUBTASK_ROLLUP_SQL = "WITH " + DATASET_CTES_SQL + """
SELECT t.id AS task_id, CAST(coalesce(sub.n, 0) AS BIGINT) AS num_subtasks,
  CAST(coalesce(sub.c, 0) AS BIGINT) AS num_completed_subtasks,
  CASE WHEN sub.n > 0 THEN CAST((2000 * sub.c + sub.n) // (2 * sub.n) AS DOUBLE) / 1000 END
    AS subtask_completion_pct
FROM cur_task t LEFT JOIN sub ON sub.task_id = t.id"""

REVISION_ROLLUP_SQL = "WITH " + DATASET_CTES_SQL + """
SELECT t.id AS task_id, CAST(coalesce(rev.n, 0) AS BIGINT) AS num_revisions
FROM cur_task t LEFT JOIN rev ON rev.task_id = t.id"""


def pct_sql(num: str, den: str, places: int = 1, scale: int = 100) -> str:
    """SQL for `scale * num / den` rounded half up to `places` (whole numbers), NULL if den=0."""
    m = 10 ** places
    return (f"CASE WHEN ({den}) > 0 THEN CAST((2 * {scale * m} * ({num}) + ({den})) "
            f"// (2 * ({den})) AS DOUBLE) / {m} END")


def mean_half_away_sql(total: str, n: str, places: int = 1) -> str:
    """SQL for total / n rounded half away from zero to `places`, NULL if n=0."""
    m = 10 ** places
    return (f"CASE WHEN ({n}) > 0 THEN CAST(sign({total}) * ((2 * {m} * abs({total}) + ({n})) "
            f"// (2 * ({n}))) AS DOUBLE) / {m} END")
