"""Reference SQL (DuckDB dialect) for the audit checks, the gates and the profiles.

`{as_of}` stands for the evaluation date.  Used by the tests to check the Spark plans.
"""

from taskpulse.plans.dataset_sql import DATASET_CTES_SQL, OVERDUE_LABEL_SQL_EXPR, pct_sql
from taskpulse.sources.extract import CURRENT_TABLES_SQL
from taskpulse.sources.schemas import CLONE_CHECK_TABLES, MAIN_TABLES, SCHEMAS

_W = "WITH " + CURRENT_TABLES_SQL

DQ_TASKS_WITHOUT_POSITION_SQL = _W + """
SELECT count(*) FILTER (WHERE position_id IS NULL) AS tasks_without_position FROM cur_task"""

DQ_POSITIONS_WITHOUT_USERS_SQL = _W + """
SELECT count(*) FILTER (WHERE user_id IS NULL) AS positions_without_users FROM cur_position"""

DQ_TASKS_INACTIVE_USERS_SQL = _W + """
SELECT count(*) AS tasks_assigned_to_inactive_users
FROM cur_task t JOIN cur_position p ON t.position_id = p.id JOIN cur_user u ON p.user_id = u.id
WHERE u.is_active = FALSE"""

DQ_USERS_WITHOUT_VALID_POSITION_SQL = _W + """
SELECT count(*) AS users_without_valid_position FROM cur_user u
WHERE u.current_position_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM cur_position p WHERE p.id = u.current_position_id)"""

DQ_INVALID_DATES_SQL = _W + """
SELECT count(*) FILTER (WHERE end_date < start_date) AS end_before_start,
  count(*) FILTER (WHERE actual_end_date < actual_start_date) AS actual_end_before_actual_start,
  count(*) FILTER (WHERE actual_end_date < start_date) AS actual_end_before_planned_start,
  count(*) FILTER (WHERE status = 'completed' AND actual_end_date IS NULL)
    AS completed_no_end_date,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'completed'
                   AND actual_end_date IS NOT NULL) AS incomplete_with_end_date,
  count(*) FILTER (WHERE actual_start_date < start_date) AS actual_start_before_planned
FROM cur_task"""

_LABELLED = _W + """,
labelled AS (SELECT t.*, t.is_overdue AS stored, """ + OVERDUE_LABEL_SQL_EXPR + """ AS calc
             FROM cur_task t)
"""

DQ_OVERDUE_CONSISTENCY_SQL = _LABELLED + """
SELECT count(*) AS total_tasks,
  count(*) FILTER (WHERE stored AND NOT calc) AS stored_true_calc_false,
  count(*) FILTER (WHERE NOT stored AND calc) AS stored_false_calc_true,
  count(*) FILTER (WHERE stored = calc) AS agree,
  count(*) FILTER (WHERE calc) AS calc_overdue_total,
  count(*) FILTER (WHERE stored) AS stored_overdue_total
FROM labelled"""

DQ_OVERDUE_BY_DATE_SOURCE_SQL = _LABELLED + """
SELECT CASE WHEN status = 'completed' AND actual_end_date IS NULL THEN 'fallback_used'
            ELSE 'real_date' END AS date_source,
  count(*) AS total, count(*) FILTER (WHERE calc) AS calc_overdue,
  count(*) FILTER (WHERE stored AND NOT calc) AS mismatch_stored_true,
  count(*) FILTER (WHERE NOT stored AND calc) AS mismatch_calc_true
FROM labelled GROUP BY 1"""

DQ_DEPARTMENT_CONSISTENCY_SQL = _W + """
SELECT count(*) AS total_tasks,
  count(*) FILTER (WHERE t.department_id <> p.department_id) AS conflicting_dept,
  count(*) FILTER (WHERE t.department_id IS NULL) AS task_dept_null,
  count(*) FILTER (WHERE p.department_id IS NULL) AS position_dept_null
FROM cur_task t LEFT JOIN cur_position p ON t.position_id = p.id"""

DQ_INVALID_DEPARTMENT_REFS_SQL = _W + """
SELECT
  (SELECT count(*) FROM cur_task t WHERE t.department_id IS NOT NULL AND NOT EXISTS
     (SELECT 1 FROM cur_department d WHERE d.id = t.department_id)) AS task_invalid_dept,
  (SELECT count(*) FROM cur_position p WHERE p.department_id IS NOT NULL AND NOT EXISTS
     (SELECT 1 FROM cur_department d WHERE d.id = p.department_id)) AS position_invalid_dept"""

DQ_INVALID_MAJOR_ACTIVITY_SQL = _W + """
SELECT count(*) AS task_invalid_major_activity FROM cur_task t
WHERE t.major_activity_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM cur_activity a WHERE a.id = t.major_activity_id)"""

_COMPLETED_OPEN = """
SELECT DISTINCT t.id FROM cur_task t JOIN cur_sub_task s ON s.task_id = t.id
WHERE t.status = 'completed' AND s.status IS NOT NULL AND s.status <> 'completed'"""

DQ_COMPLETED_WITH_OPEN_SUBTASKS_SQL = _W + f"""
SELECT count(*) AS completed_task_incomplete_subtasks FROM ({_COMPLETED_OPEN})"""

DQ_ORPHANED_SUBTASKS_SQL = _W + """
SELECT count(*) AS orphaned_subtasks FROM cur_sub_task s
WHERE s.task_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_task t WHERE t.id = s.task_id)"""

DQ_SUBTASKS_OUTSIDE_PARENT_SQL = _W + """
SELECT count(*) AS subtask_outside_parent_range
FROM cur_sub_task s JOIN cur_task t ON s.task_id = t.id
WHERE s.start_date < t.start_date OR s.end_date > t.end_date"""

DQ_JOIN_FANOUT_SQL = """
SELECT count(*) AS row_count_no_dedup
FROM tasks_task t LEFT JOIN basedata_position p ON t.position_id = p.id"""

DQ_HIERARCHY_ROW_COUNT_SQL = _W + """,
j AS (SELECT count(*) AS n FROM cur_task t
      LEFT JOIN cur_activity a ON t.major_activity_id = a.id
      LEFT JOIN cur_kpi k ON a.kpi_id = k.id
      LEFT JOIN cur_milestone m ON k.milestone_id = m.id
      LEFT JOIN cur_ksi s ON m.ksi_id = s.id)
SELECT (SELECT count(*) FROM cur_task) AS task_count, j.n AS joined_rows,
       (SELECT count(*) FROM cur_task) = j.n AS matches FROM j"""

DQ_MISSING_DEPARTMENT_SQL = "WITH " + DATASET_CTES_SQL + """
SELECT count(*) FILTER (WHERE department_id IS NULL) AS tasks_missing_department,
  count(*) FILTER (WHERE department_id IS NULL AND position_id IS NULL) AS of_which_no_position
FROM dataset"""

DROP_IMPOSSIBLE_DATES_SQL = _W + """
SELECT * FROM cur_task
WHERE NOT coalesce(end_date < start_date OR actual_end_date < actual_start_date
                   OR actual_end_date < start_date, FALSE)"""

FLAG_INCOMPLETE_SUBTASKS_SQL = _W + f""",
flagged AS ({_COMPLETED_OPEN})
SELECT t.id AS task_id, (f.id IS NOT NULL) AS has_incomplete_subtasks_at_completion
FROM cur_task t LEFT JOIN flagged f ON f.id = t.id"""


def _gate(name: str, observed: str, limit: int) -> str:
    return (f"SELECT '{name}' AS check, CAST({observed} AS BIGINT) AS observed, "
            f"CAST({limit} AS BIGINT) AS \"limit\", CAST({observed} AS BIGINT) <= {limit} AS passed")


CHECK_ONE_ROW_PER_TASK_SQL = "WITH " + DATASET_CTES_SQL + ", rep AS (" \
    "SELECT count(*) AS n FROM (SELECT task_id FROM dataset GROUP BY task_id " \
    "HAVING count(*) > 1)) " + _gate("one_row_per_task", "rep.n", 0) + " FROM rep"

CHECK_LABEL_COMPUTABLE_SQL = "WITH " + DATASET_CTES_SQL + """, bad AS (
  SELECT count(*) AS n FROM dataset
  WHERE (status IS NULL OR status <> 'completed' OR actual_end_date IS NOT NULL
         OR updated_date IS NOT NULL) AND calculated_overdue IS NULL)
""" + _gate("label_computable", "bad.n", 0) + " FROM bad"

CHECK_DEPARTMENT_CONFLICTS_SQL = _W + """, c AS (
  SELECT count(*) FILTER (WHERE t.department_id <> p.department_id) AS n
  FROM cur_task t LEFT JOIN cur_position p ON t.position_id = p.id)
""" + _gate("department_conflicts", "c.n", 31) + " FROM c"

CHECK_NO_ORPHANED_SUBTASKS_SQL = _W + """, o AS (
  SELECT count(*) AS n FROM cur_sub_task s
  WHERE s.task_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_task t WHERE t.id = s.task_id))
""" + _gate("no_orphaned_subtasks", "o.n", 0) + " FROM o"

PROFILE_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS raw_rows, count(DISTINCT id) AS distinct_ids "
    f"FROM {t}" for t in MAIN_TABLES)

PROFILE_EXACT_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS raw_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in CLONE_CHECK_TABLES)

_CURRENT_NAME = {
    "tasks_task": "cur_task", "tasks_sub_task": "cur_sub_task", "tasks_goal": "cur_goal",
    "tasks_ksi": "cur_ksi", "tasks_milestone": "cur_milestone", "tasks_kpi": "cur_kpi",
    "tasks_major_activity": "cur_activity", "basedata_department": "cur_department",
    "basedata_position": "cur_position", "users_user": "cur_user",
}

_PROFILE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS ordinal, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count FROM {_CURRENT_NAME[t]}"
    for t in MAIN_TABLES for i, f in enumerate(SCHEMAS[t].fields))

PROFILE_COLUMNS_SQL = _W + f""", prof AS ({_PROFILE_ROWS})
SELECT table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, total_rows,
  null_count, coalesce({pct_sql('null_count', 'total_rows')}, 0.0) AS pct_missing
FROM prof"""

PROFILE_SPARSE_COLUMNS_SQL = _W + f""", prof AS ({_PROFILE_ROWS}),
pct AS (SELECT *, coalesce({pct_sql('null_count', 'total_rows')}, 0.0) AS pct_missing FROM prof)
SELECT table_name, column_name, null_count, total_rows, pct_missing FROM pct
WHERE pct_missing >= 80"""

PROFILE_DATE_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, min(created_date) AS min_created, "
    f"max(created_date) AS max_created FROM {t}"
    for t in MAIN_TABLES if "created_date" in SCHEMAS[t].fieldNames())

QUALITY_AUDIT_REPORT_SQL = _LABELLED + f""",
pos_c AS (SELECT t.department_id AS td, p.department_id AS pd
          FROM cur_task t LEFT JOIN cur_position p ON t.position_id = p.id)
SELECT * FROM (VALUES
  ('tasks_without_position', (SELECT count(*) FROM cur_task WHERE position_id IS NULL)),
  ('positions_without_users', (SELECT count(*) FROM cur_position WHERE user_id IS NULL)),
  ('tasks_assigned_to_inactive_users', (SELECT count(*) FROM cur_task t
      JOIN cur_position p ON t.position_id = p.id JOIN cur_user u ON p.user_id = u.id
      WHERE u.is_active = FALSE)),
  ('users_without_valid_position', (SELECT count(*) FROM cur_user u
      WHERE u.current_position_id IS NULL OR NOT EXISTS
      (SELECT 1 FROM cur_position p WHERE p.id = u.current_position_id))),
  ('end_before_start', (SELECT count(*) FROM cur_task WHERE end_date < start_date)),
  ('actual_end_before_actual_start', (SELECT count(*) FROM cur_task
      WHERE actual_end_date < actual_start_date)),
  ('actual_end_before_planned_start', (SELECT count(*) FROM cur_task
      WHERE actual_end_date < start_date)),
  ('completed_no_end_date', (SELECT count(*) FROM cur_task
      WHERE status = 'completed' AND actual_end_date IS NULL)),
  ('incomplete_with_end_date', (SELECT count(*) FROM cur_task
      WHERE status IS NOT NULL AND status <> 'completed' AND actual_end_date IS NOT NULL)),
  ('actual_start_before_planned', (SELECT count(*) FROM cur_task
      WHERE actual_start_date < start_date)),
  ('total_tasks', (SELECT count(*) FROM labelled)),
  ('stored_true_calc_false', (SELECT count(*) FROM labelled WHERE stored AND NOT calc)),
  ('stored_false_calc_true', (SELECT count(*) FROM labelled WHERE NOT stored AND calc)),
  ('agree', (SELECT count(*) FROM labelled WHERE stored = calc)),
  ('calc_overdue_total', (SELECT count(*) FROM labelled WHERE calc)),
  ('stored_overdue_total', (SELECT count(*) FROM labelled WHERE stored)),
  ('conflicting_dept', (SELECT count(*) FROM pos_c WHERE td <> pd)),
  ('task_dept_null', (SELECT count(*) FROM pos_c WHERE td IS NULL)),
  ('position_dept_null', (SELECT count(*) FROM pos_c WHERE pd IS NULL)),
  ('task_invalid_dept', (SELECT count(*) FROM cur_task t WHERE t.department_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cur_department d WHERE d.id = t.department_id))),
  ('position_invalid_dept', (SELECT count(*) FROM cur_position p
      WHERE p.department_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cur_department d WHERE d.id = p.department_id))),
  ('completed_task_incomplete_subtasks', (SELECT count(*) FROM ({_COMPLETED_OPEN}))),
  ('orphaned_subtasks', (SELECT count(*) FROM cur_sub_task s WHERE s.task_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cur_task t WHERE t.id = s.task_id))),
  ('subtask_outside_parent_range', (SELECT count(*) FROM cur_sub_task s
      JOIN cur_task t ON s.task_id = t.id
      WHERE s.start_date < t.start_date OR s.end_date > t.end_date)),
  ('task_invalid_major_activity', (SELECT count(*) FROM cur_task t
      WHERE t.major_activity_id IS NULL
      OR NOT EXISTS (SELECT 1 FROM cur_activity a WHERE a.id = t.major_activity_id))),
  ('row_count_no_dedup', (SELECT count(*) FROM tasks_task t
      LEFT JOIN basedata_position p ON t.position_id = p.id))
) AS v("check", observed)"""

INGEST_RAW_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    f"count(DISTINCT \"{SCHEMAS[t].fieldNames()[0]}\") AS distinct_ids, 'loaded' AS status "
    f"FROM {t}" for t in SCHEMAS)

_ISSUES = [
    ("tasks_without_position", "tasks_task", "labelled r", "position_id IS NULL"),
    ("positions_without_users", "basedata_position", "cur_position r", "user_id IS NULL"),
    ("tasks_assigned_to_inactive_users", "tasks_task",
     "cur_task r JOIN cur_position p ON r.position_id = p.id JOIN cur_user u ON p.user_id = u.id",
     "u.is_active = FALSE"),
    ("users_without_valid_position", "users_user",
     "cur_user r LEFT JOIN cur_position p ON p.id = r.current_position_id", "p.id IS NULL"),
    ("end_before_start", "tasks_task", "cur_task r", "end_date < start_date"),
    ("actual_end_before_actual_start", "tasks_task", "cur_task r", "actual_end_date < actual_start_date"),
    ("actual_end_before_planned_start", "tasks_task", "cur_task r", "actual_end_date < start_date"),
    ("completed_no_end_date", "tasks_task", "cur_task r", "status = 'completed' AND actual_end_date IS NULL"),
    ("incomplete_with_end_date", "tasks_task", "cur_task r",
     "status <> 'completed' AND actual_end_date IS NOT NULL"),
    ("actual_start_before_planned", "tasks_task", "cur_task r", "actual_start_date < start_date"),
    ("stored_true_calc_false", "tasks_task", "labelled r", "stored AND NOT calc"),
    ("stored_false_calc_true", "tasks_task", "labelled r", "NOT stored AND calc"),
    ("conflicting_dept", "tasks_task", "cur_task r JOIN cur_position p ON r.position_id = p.id",
     "r.department_id <> p.department_id"),
    ("task_invalid_dept", "tasks_task", "cur_task r LEFT JOIN cur_department d ON d.id = r.department_id",
     "r.department_id IS NOT NULL AND d.id IS NULL"),
    ("position_invalid_dept", "basedata_position",
     "cur_position r LEFT JOIN cur_department d ON d.id = r.department_id",
     "r.department_id IS NOT NULL AND d.id IS NULL"),
    ("completed_task_incomplete_subtasks", "tasks_task", f"({_COMPLETED_OPEN}) r", "TRUE"),
    ("orphaned_subtasks", "tasks_sub_task", "cur_sub_task r LEFT JOIN cur_task t ON t.id = r.task_id",
     "r.task_id IS NOT NULL AND t.id IS NULL"),
    ("subtask_outside_parent_range", "tasks_sub_task", "cur_sub_task r JOIN cur_task t ON t.id = r.task_id",
     "r.start_date < t.start_date OR r.end_date > t.end_date"),
    ("task_invalid_major_activity", "tasks_task",
     "cur_task r LEFT JOIN cur_activity a ON a.id = r.major_activity_id", "a.id IS NULL"),
]

QUALITY_ISSUE_LIST_SQL = _LABELLED + "\nUNION ALL\n".join(
    f"SELECT '{check}' AS \"check\", '{table}' AS table_name, r.id AS record_id FROM {rows} WHERE {failed}"
    for check, table, rows, failed in _ISSUES)
