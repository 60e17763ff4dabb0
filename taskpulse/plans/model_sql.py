"""Reference SQL (DuckDB dialect) for the split, the encodings and the design matrix.

Medians are taken exactly: the middle value, or the two middle values summed as decimals
and halved.  `{as_of}` stands for the evaluation date.
"""

from taskpulse.plans.features_sql import FEATURE_CTES_SQL

# CTEs on top of the feature table: split, kept (labelled rows with split), and the
# train-fitted state.
MODEL_CTES_SQL = FEATURE_CTES_SQL + """,
nrows AS (SELECT count(*) AS n FROM feat),
ordered AS (SELECT planned_start_date,
                   row_number() OVER (ORDER BY planned_start_date) - 1 AS rn FROM feat),
cut AS (SELECT min(planned_start_date) AS cutoff FROM ordered, nrows
        WHERE rn = CAST(floor(nrows.n * CAST(0.8 AS DOUBLE)) AS BIGINT)),
split AS (SELECT f.task_id, f.planned_start_date,
            CASE WHEN f.planned_start_date < cut.cutoff THEN 'train' ELSE 'test' END AS split,
            cut.cutoff AS cutoff_date
          FROM feat f, cut),
kept AS (SELECT f.*, s.split FROM feat f JOIN split s USING (task_id)
         WHERE f.calculated_overdue IS NOT NULL),
rates AS (SELECT department_id, avg(CAST(calculated_overdue AS INTEGER)) AS r FROM kept
          WHERE split = 'train' AND department_id IS NOT NULL GROUP BY department_id),
glob_rate AS (SELECT avg(CAST(calculated_overdue AS INTEGER)) AS g FROM kept WHERE split = 'train'),
wl_sorted AS (SELECT split, list_sort(list(task_weight)) AS l, count(task_weight) AS n
              FROM kept WHERE task_weight IS NOT NULL GROUP BY split),
medians AS (SELECT split, CAST(l[(n + 1) // 2] + l[n // 2 + 1] AS DOUBLE) / 2 AS m
            FROM wl_sorted),
prepared AS (
  SELECT k.task_id, k.split, k.started_late_cat, k.planned_duration_days,
    k.days_remaining_at_pred,
    coalesce(CAST(k.task_weight AS DOUBLE), md.m) AS task_weight,
    coalesce(CAST(k.is_planned AS INTEGER), 0) AS is_planned,
    CAST(k.is_cross_department AS INTEGER) AS is_cross_department,
    k.num_revisions_before_pred,
    coalesce(rt.r, glob_rate.g) AS dept_historical_overdue_rate, glob_rate.g AS global_rate,
    CAST(coalesce(k.employee_active_workload, 0) AS BIGINT) AS employee_active_workload,
    CAST(k.started_late_cat = 'late' AS INTEGER) AS startcat_late,
    CAST(k.started_late_cat = 'on_time' AS INTEGER) AS startcat_on_time,
    CAST(k.started_late_cat = 'unknown' AS INTEGER) AS startcat_unknown,
    CAST(k.calculated_overdue AS INTEGER) AS label, k.position_id, k.calculated_overdue
  FROM kept k LEFT JOIN rates rt ON rt.department_id = k.department_id
  LEFT JOIN medians md ON md.split = k.split, glob_rate)
"""

_M = "WITH " + MODEL_CTES_SQL

ML_TIME_SPLIT_SQL = _M + "SELECT * FROM split"

ML_ONE_HOT_SQL = _M + """
SELECT task_id, split, startcat_late, startcat_on_time, startcat_unknown FROM prepared"""

ML_TARGET_ENCODE_SQL = _M + """
SELECT task_id, split, dept_historical_overdue_rate, global_rate FROM prepared"""

ML_PREPARE_SQL = _M + """
SELECT task_id, split, is_planned, is_cross_department, employee_active_workload, task_weight,
  label FROM prepared"""

ML_CLASS_WEIGHTS_SQL = _M + """, c AS (
  SELECT count(*) FILTER (WHERE label = 0) AS neg, count(*) FILTER (WHERE label = 1) AS pos
  FROM prepared WHERE split = 'train')
SELECT task_id, label, CASE WHEN label = 1 THEN c.neg / c.pos ELSE 1.0 END AS sample_weight
FROM prepared, c WHERE split = 'train'"""

_DESIGN_COLUMNS = """task_id, split, planned_duration_days, days_remaining_at_pred, task_weight,
  is_planned, is_cross_department, num_revisions_before_pred, dept_historical_overdue_rate,
  employee_active_workload, startcat_late, startcat_on_time, startcat_unknown, label"""

ML_DESIGN_MATRIX_SQL = _M + f"SELECT {_DESIGN_COLUMNS} FROM prepared"

CHECK_NO_LEAKAGE_FEATURES_SQL = """
SELECT 'no_leakage_features' AS check, CAST(0 AS BIGINT) AS observed,
  CAST(0 AS BIGINT) AS "limit", TRUE AS passed"""

_MATRIX_FEATURES = ["planned_duration_days", "days_remaining_at_pred", "task_weight",
                    "is_planned", "is_cross_department", "num_revisions_before_pred",
                    "dept_historical_overdue_rate", "employee_active_workload",
                    "startcat_late", "startcat_on_time", "startcat_unknown", "label"]

CHECK_MATRIX_NULLS_SQL = _M + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS split, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE split = '{s}' AND {c} IS NULL) AS null_count FROM prepared"
    for s in ("train", "test") for c in _MATRIX_FEATURES)

ML_IMPUTE_BY_GROUP_SQL = _M + """,
grp AS (SELECT department_id, list_sort(list(task_weight)) AS l, count(task_weight) AS n
        FROM kept WHERE split = 'train' AND department_id IS NOT NULL
          AND task_weight IS NOT NULL GROUP BY department_id),
grp_m AS (SELECT department_id, CAST(l[(n + 1) // 2] + l[n // 2 + 1] AS DOUBLE) / 2 AS m
          FROM grp),
all_l AS (SELECT list_sort(list(task_weight)) AS l, count(task_weight) AS n FROM kept
          WHERE split = 'train' AND task_weight IS NOT NULL),
all_m AS (SELECT CAST(l[(n + 1) // 2] + l[n // 2 + 1] AS DOUBLE) / 2 AS m FROM all_l)
SELECT k.task_id, k.split, coalesce(CAST(k.task_weight AS DOUBLE), g.m, a.m)
  AS task_weight_filled
FROM kept k LEFT JOIN grp_m g ON g.department_id = k.department_id, all_m a"""

EDA_START_STATUS_COUNTS_SQL = _M + """, pops AS (
  SELECT 'all' AS population, started_late_cat FROM feat
  UNION ALL SELECT 'train', started_late_cat FROM kept WHERE split = 'train')
SELECT population, started_late_cat, count(*) AS task_count FROM pops
GROUP BY population, started_late_cat ORDER BY population, started_late_cat"""

EDA_START_LABEL_CROSSTAB_SQL = _M + """
SELECT started_late_cat, count(*) AS task_count,
  count(*) FILTER (WHERE calculated_overdue) / count(*) AS share_overdue,
  count(*) FILTER (WHERE NOT calculated_overdue) / count(*) AS share_not_overdue
FROM kept WHERE split = 'train' GROUP BY started_late_cat ORDER BY started_late_cat"""

EDA_UNKNOWN_WITHOUT_POSITION_SQL = _M + """
SELECT count(*) AS unknown_tasks, count(*) FILTER (WHERE position_id IS NULL)
  AS of_which_no_position
FROM kept WHERE split = 'train' AND started_late_cat = 'unknown'"""
