"""Physical plans: no Python UDFs, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from taskpulse.jobs import dataset, kpi, model, quality
from taskpulse.plans import profile
from taskpulse.sources.extract import Extract

AS_OF = dt.date(2027, 1, 8)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [
    dataset.analytical_dataset, kpi.kpi_department, kpi.kpi_position, kpi.kpi_organization,
    quality.dq_department_consistency, quality.dq_invalid_major_activity,
    model.feat_employee_workload, model.feat_revision_count,
])
def test_plans_stay_in_the_jvm(spark, source, job):
    try:
        df = job(spark, source, as_of=AS_OF)
    except TypeError:
        df = job(spark, source)
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, op


def test_task_scan_reads_only_needed_columns(spark, source):
    text = plan_text(kpi.kpi_department(spark, source, as_of=AS_OF))
    task_scans = [line for line in text.splitlines()
                  if "ReadSchema" in line and "task_name" in line]
    assert task_scans and all("description" not in line for line in task_scans)


def test_filters_and_projections_reach_the_scan(spark, source):
    text = plan_text(quality.dq_tasks_inactive_users(spark, source))
    assert "PushedFilters: [IsNotNull(id)]" in text
    assert "ReadSchema: struct<id:bigint,user_id:bigint>" in text
    assert "ReadSchema: struct<id:bigint,position_id:bigint,updated_date:timestamp>" in text


def test_results_do_not_depend_on_join_strategy(spark, source):
    """With broadcasts off (the plan used when dimensions are large) and tiny partitions
    (so AQE splits skewed ones), results stay the same."""
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    jobs = [lambda: dataset.analytical_dataset(spark, source, as_of=AS_OF),
            lambda: model.feat_employee_workload(spark, source),
            lambda: quality.dq_department_consistency(spark, source)]
    before = [rows(j()) for j in jobs]
    keys = ["spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        assert "SortMergeJoin" in plan_text(jobs[0]())
        after = [rows(j()) for j in jobs]
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert before == after


def test_column_profile_exchanges_no_text(spark, source):
    blocks = plan_text(profile.columns_profile(Extract(spark, source))).split("\n\n")
    exchanged = [b for b in blocks if ") Exchange" in b.splitlines()[0]]
    assert exchanged and not any(c in b for b in exchanged for c in ("_name#", "description#"))
