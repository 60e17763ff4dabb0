"""Each report equals its reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import pytest

from taskpulse.jobs import changelog, dataset, io, kpi, model, quality
from taskpulse.plans import changelog_sql as csq
from taskpulse.plans import dataset_sql as dsq
from taskpulse.plans import features_sql as fsq
from taskpulse.plans import kpi_sql as ksq
from taskpulse.plans import model_sql as msq
from taskpulse.plans import planning_sql as psq
from taskpulse.plans import quality_sql as qsq
from tests.oracle import assert_same, duck

AS_OF = dt.date(2027, 1, 8)

CASES = [
    (dataset.analytical_dataset, dsq.ANALYTICAL_DATASET_SQL, True),
    (dataset.dedupe_by_key, dsq.CURRENT_TASKS_SQL, False),
    (dataset.overdue_label, dsq.OVERDUE_LABEL_SQL, True),
    (dataset.bridge_pick_one, dsq.BRIDGE_PICK_ONE_SQL, False),
    (dataset.subtask_rollup, dsq.SUBTASK_ROLLUP_SQL, False),
    (dataset.revision_rollup, dsq.REVISION_ROLLUP_SQL, False),
    (changelog.task_timeline, csq.TASK_TIMELINE_SQL, False),
    (changelog.backlog_history, csq.BACKLOG_HISTORY_SQL, True),
    (changelog.deadline_slippage, csq.DEADLINE_SLIPPAGE_SQL, True),
    (io.ingest_raw_extract, qsq.INGEST_RAW_EXTRACT_SQL, False),
    (io.dataset_csv_round_trip, dsq.ANALYTICAL_DATASET_SQL, True),
    (quality.quality_audit_report, qsq.QUALITY_AUDIT_REPORT_SQL, True),
    (quality.quality_issue_list, qsq.QUALITY_ISSUE_LIST_SQL, True),
    (quality.profile_key_counts, qsq.PROFILE_KEY_COUNTS_SQL, False),
    (quality.profile_exact_duplicates, qsq.PROFILE_EXACT_DUPLICATES_SQL, False),
    (quality.profile_columns, qsq.PROFILE_COLUMNS_SQL, False),
    (quality.profile_sparse_columns, qsq.PROFILE_SPARSE_COLUMNS_SQL, False),
    (quality.profile_date_range, qsq.PROFILE_DATE_RANGE_SQL, False),
    (quality.dq_join_fanout, qsq.DQ_JOIN_FANOUT_SQL, False),
    (quality.dq_hierarchy_row_count, qsq.DQ_HIERARCHY_ROW_COUNT_SQL, False),
    (quality.dq_tasks_without_position, qsq.DQ_TASKS_WITHOUT_POSITION_SQL, False),
    (quality.dq_positions_without_users, qsq.DQ_POSITIONS_WITHOUT_USERS_SQL, False),
    (quality.dq_tasks_inactive_users, qsq.DQ_TASKS_INACTIVE_USERS_SQL, False),
    (quality.dq_users_without_valid_position, qsq.DQ_USERS_WITHOUT_VALID_POSITION_SQL, False),
    (quality.dq_invalid_dates, qsq.DQ_INVALID_DATES_SQL, False),
    (quality.dq_overdue_consistency, qsq.DQ_OVERDUE_CONSISTENCY_SQL, True),
    (quality.dq_overdue_by_date_source, qsq.DQ_OVERDUE_BY_DATE_SOURCE_SQL, True),
    (quality.dq_department_consistency, qsq.DQ_DEPARTMENT_CONSISTENCY_SQL, False),
    (quality.dq_invalid_department_refs, qsq.DQ_INVALID_DEPARTMENT_REFS_SQL, False),
    (quality.dq_invalid_major_activity, qsq.DQ_INVALID_MAJOR_ACTIVITY_SQL, False),
    (quality.dq_completed_with_open_subtasks, qsq.DQ_COMPLETED_WITH_OPEN_SUBTASKS_SQL, False),
    (quality.dq_orphaned_subtasks, qsq.DQ_ORPHANED_SUBTASKS_SQL, False),
    (quality.dq_subtasks_outside_parent, qsq.DQ_SUBTASKS_OUTSIDE_PARENT_SQL, False),
    (quality.dq_missing_department, qsq.DQ_MISSING_DEPARTMENT_SQL, True),
    (quality.drop_impossible_dates, qsq.DROP_IMPOSSIBLE_DATES_SQL, False),
    (quality.flag_incomplete_subtasks, qsq.FLAG_INCOMPLETE_SUBTASKS_SQL, False),
    (quality.check_one_row_per_task, qsq.CHECK_ONE_ROW_PER_TASK_SQL, True),
    (quality.check_label_computable, qsq.CHECK_LABEL_COMPUTABLE_SQL, True),
    (quality.check_department_conflicts, qsq.CHECK_DEPARTMENT_CONFLICTS_SQL, False),
    (quality.check_no_orphaned_subtasks, qsq.CHECK_NO_ORPHANED_SUBTASKS_SQL, False),
    (kpi.department_overdue_from_raw, ksq.DEPARTMENT_OVERDUE_FROM_RAW_SQL, True),
    (kpi.hierarchy_progress, ksq.HIERARCHY_PROGRESS_SQL, True),
    (kpi.fair_position_comparison, ksq.FAIR_POSITION_COMPARISON_SQL, True),
    (kpi.completion_time_curve, psq.COMPLETION_TIME_CURVE_SQL, True),
    (kpi.peak_workload, psq.PEAK_WORKLOAD_SQL, False),
    (kpi.kpi_organization, ksq.KPI_ORGANIZATION_SQL, True),
    (kpi.kpi_average_delay, ksq.KPI_AVERAGE_DELAY_SQL, True),
    (kpi.kpi_department, ksq.KPI_DEPARTMENT_SQL, True),
    (kpi.kpi_department_delay, ksq.KPI_DEPARTMENT_DELAY_SQL, True),
    (kpi.kpi_position, ksq.KPI_POSITION_SQL, True),
    (kpi.kpi_top_positions, ksq.KPI_TOP_POSITIONS_SQL, True),
    (kpi.kpi_employee, ksq.KPI_EMPLOYEE_SQL, True),
    (kpi.eda_department_overdue, ksq.EDA_DEPARTMENT_OVERDUE_SQL, True),
    (kpi.eda_status_distribution, ksq.EDA_STATUS_DISTRIBUTION_SQL, True),
    (kpi.eda_planned_vs_unplanned, ksq.EDA_PLANNED_VS_UNPLANNED_SQL, True),
    (kpi.eda_weight_vs_delay, ksq.EDA_WEIGHT_VS_DELAY_SQL, True),
    (kpi.eda_weight_delay_correlation, ksq.EDA_WEIGHT_DELAY_CORRELATION_SQL, True),
    (model.feat_eligible_population, fsq.FEAT_ELIGIBLE_POPULATION_SQL, False),
    (model.feat_revision_count, fsq.FEAT_REVISION_COUNT_SQL, False),
    (model.feat_started_late, fsq.FEAT_STARTED_LATE_SQL, False),
    (model.feat_employee_workload, fsq.FEAT_EMPLOYEE_WORKLOAD_SQL, False),
    (model.feat_start_unknown_reason, fsq.FEAT_START_UNKNOWN_REASON_SQL, False),
    (model.recover_unlogged_starts, fsq.RECOVER_UNLOGGED_STARTS_SQL, False),
    (model.check_population_runway, fsq.CHECK_POPULATION_RUNWAY_SQL, False),
    (model.feat_table, fsq.FEAT_TABLE_SQL, True),
    (model.eda_label_balance, fsq.EDA_LABEL_BALANCE_SQL, True),
    (model.eda_unknown_start_causes, fsq.EDA_UNKNOWN_START_CAUSES_SQL, True),
    (model.ml_time_split, msq.ML_TIME_SPLIT_SQL, True),
    (model.ml_one_hot, msq.ML_ONE_HOT_SQL, True),
    (model.ml_target_encode, msq.ML_TARGET_ENCODE_SQL, True),
    (model.ml_prepare, msq.ML_PREPARE_SQL, True),
    (model.ml_class_weights, msq.ML_CLASS_WEIGHTS_SQL, True),
    (model.ml_impute_by_group, msq.ML_IMPUTE_BY_GROUP_SQL, True),
    (model.ml_design_matrix, msq.ML_DESIGN_MATRIX_SQL, True),
    (model.check_no_leakage_features, msq.CHECK_NO_LEAKAGE_FEATURES_SQL, True),
    (model.check_matrix_nulls, msq.CHECK_MATRIX_NULLS_SQL, True),
    (model.eda_start_status_counts, msq.EDA_START_STATUS_COUNTS_SQL, True),
    (model.eda_start_label_crosstab, msq.EDA_START_LABEL_CROSSTAB_SQL, True),
    (model.eda_unknown_without_position, msq.EDA_UNKNOWN_WITHOUT_POSITION_SQL, True),
]


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def con(source):
    return duck(source)


@pytest.mark.parametrize("job,sql,dated", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, source, con, job, sql, dated):
    df = job(spark, source, as_of=AS_OF) if dated else job(spark, source)
    assert_same(df, con, sql.replace("{as_of}", AS_OF.isoformat()))
