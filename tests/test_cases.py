"""Worked examples with known answers for the dataset, audit and KPI building blocks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse.functions import overdue_label, ratio_half_up
from taskpulse.jobs import dataset, kpi, quality
from taskpulse.operators.dedupe import latest_by_key, merge_latest
from taskpulse.plans import kpi as kpi_plan
from taskpulse.sources.extract import Extract
from taskpulse.sources.schemas import SCHEMAS
from tests.builders import D, department, position, sub_task, task, ts, user
from tests.conftest import write_extract

AS_OF = dt.date(2026, 7, 1)


def test_overdue_label_cases(spark):
    rows = [
        # status, end, actual end, updated, expected
        ("completed", D(2026, 6, 10), D(2026, 6, 11), ts(2026, 6, 1), True),
        ("completed", D(2026, 6, 10), D(2026, 6, 10), ts(2026, 6, 20), False),
        ("completed", D(2026, 6, 10), None, ts(2026, 6, 10, 23, 59), False),
        ("completed", D(2026, 6, 10), None, ts(2026, 6, 11), True),
        ("completed", D(2026, 6, 10), None, None, None),
        ("in_progress", D(2026, 6, 30), D(2026, 6, 1), ts(2026, 6, 1), True),
        ("in_progress", D(2026, 7, 1), None, ts(2026, 6, 1), False),
        ("in_progress", None, None, ts(2026, 6, 1), None),
        (None, D(2026, 6, 10), None, ts(2026, 6, 1), None),
        # Status compares exactly: these are open tasks, judged against as_of.
        ("Completed", D(2026, 6, 10), None, ts(2026, 6, 20), True),
        (" completed", D(2026, 7, 5), None, ts(2026, 6, 20), False),
    ]
    df = spark.createDataFrame(
        [r[:4] for r in rows],
        "status string, end_date date, actual_end_date date, updated_date timestamp")
    got = [r[0] for r in df.select(overdue_label(AS_OF)).collect()]
    assert got == [r[4] for r in rows]


def test_overdue_label_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("completed", D(2026, 6, 10), None, ts(2026, 6, 10, 23, 30))],
                               "status string, end_date date, actual_end_date date, "
                               "updated_date timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(overdue_label(AS_OF)).first()[0] is False
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_latest_version_wins_and_null_is_oldest(spark):
    rows = [(1, "old", ts(2026, 1, 1)), (1, "new", ts(2026, 2, 1)), (1, "none", None),
            (2, "only", None), (3, "a", ts(2026, 1, 1)), (3, "a", ts(2026, 1, 1))]
    df = spark.createDataFrame(rows, "id long, v string, updated_date timestamp")
    got = {r["id"]: r["v"] for r in latest_by_key(df, "id", "updated_date").collect()}
    assert got == {1: "new", 2: "only", 3: "a"}
    shuffled = latest_by_key(df.repartition(5).union(df), "id", "updated_date")
    assert {r["id"]: r["v"] for r in shuffled.collect()} == got


def test_merge_is_idempotent_and_order_free(spark):
    schema = "id long, v string, updated_date timestamp"
    target = spark.createDataFrame([(1, "a", ts(2026, 1, 1)), (2, "b", None)], schema)
    b1 = spark.createDataFrame([(1, "a2", ts(2026, 3, 1)), (3, "c", ts(2026, 1, 1))], schema)
    b2 = spark.createDataFrame([(1, "a1", ts(2026, 2, 1)), (2, "b1", ts(2026, 1, 1))], schema)

    def as_set(df):
        return set(tuple(r) for r in df.collect())

    once = merge_latest(merge_latest(target, b1, "id", "updated_date"), b2, "id", "updated_date")
    other = merge_latest(merge_latest(target, b2, "id", "updated_date"), b1, "id", "updated_date")
    again = merge_latest(once, b2, "id", "updated_date")
    assert as_set(once) == as_set(other) == as_set(again)
    assert {r[0]: r[1] for r in once.collect()} == {1: "a2", 2: "b1", 3: "c"}


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 16), (2, 3), (0, 0), (1, 8), (2001, 4000)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("a"), F.col("b"))).collect()]
    assert got == [6.3, 66.7, None, 12.5, 50.0]
    third = [r[0] for r in df.select(ratio_half_up(F.col("a"), F.col("b"), 3, 1)).collect()]
    assert third == [0.063, 0.667, None, 0.125, 0.5]


@pytest.fixture()
def small_extract(spark, scratch):
    rows = {
        "tasks_task": [
            task(1, D(2026, 6, 1), D(2026, 6, 30), status="completed", position_id=10,
                 actual_end=D(2026, 7, 3), updated=ts(2026, 7, 3), weight=2.5),
            task(1, D(2026, 6, 1), D(2026, 6, 30), status="in_progress", position_id=10,
                 updated=ts(2026, 6, 2), weight=2.5),
            task(2, D(2026, 6, 1), D(2026, 6, 20), status="in_progress", position_id=11),
            task(3, D(2026, 6, 1), D(2026, 6, 20), status=None, position_id=None),
            task(4, D(2026, 6, 1), D(2026, 6, 20), status="completed", position_id=99,
                 actual_end=D(2026, 6, 10), department_id=5),
        ],
        "tasks_sub_task": [sub_task(100, 1), sub_task(100, 1), sub_task(101, 1, "in_progress"),
                           sub_task(101, 1, "in_progress"), sub_task(102, 1),
                           sub_task(102, 1), sub_task(103, 77), sub_task(104, None)],
        "basedata_position": [position(10, 1, 5, "Analyst"), position(10, 1, 5, "Analyst"),
                              position(11, 2, 6, "Analyst "), position(11, 2, 6, "Analyst ")],
        "users_user": [user(1), user(2, is_active=False)],
        "basedata_department": [department(5, "Ops"), department(5, "Ops"),
                                department(6, "Ops")],
    }
    return write_extract(spark, scratch, rows)


def test_subtask_rollup_counts_distinct_subtasks(spark, small_extract):
    got = {r["task_id"]: tuple(r)[1:] for r in dataset.subtask_rollup(spark, small_extract)
           .collect()}
    assert got[1] == (3, 2, 0.667)
    assert got[2] == (0, 0, None)


def test_dataset_one_row_per_task_and_links(spark, small_extract):
    ds = dataset.analytical_dataset(spark, small_extract, as_of=AS_OF)
    rows = {r["task_id"]: r for r in ds.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["status"] == "completed" and rows[1]["calculated_overdue"] is True
    assert rows[1]["department_name"] == "Ops" and rows[1]["employee_id"] == 1
    assert rows[4]["position_id"] is None and rows[4]["department_id"] is None
    assert rows[3]["calculated_overdue"] is None


def test_audit_counts_on_small_extract(spark, small_extract):
    report = {r["check"]: r["observed"]
              for r in quality.quality_audit_report(spark, small_extract, AS_OF).collect()}
    assert report["tasks_without_position"] == 1
    assert report["tasks_assigned_to_inactive_users"] == 1
    assert report["orphaned_subtasks"] == 1
    assert report["completed_task_incomplete_subtasks"] == 1
    assert report["row_count_no_dedup"] == 2 + 2 + 2 + 1 + 1
    assert report["total_tasks"] == 4
    assert len(report) == 26


def test_join_fanout_counts_without_joining(spark, scratch):
    rows = {"tasks_task": [task(1, position_id=10), task(2, position_id=10), task(3)],
            "basedata_position": [position(10), position(10)]}
    src = write_extract(spark, scratch, rows)
    assert quality.dq_join_fanout(spark, src).first()[0] == 5


def test_exact_duplicates_count_rows_with_nulls(spark, scratch):
    rows = {"tasks_goal": [(1, None, 2026), (1, None, 2026), (2, "a", 2026)]}
    src = write_extract(spark, scratch, rows)
    got = {r["table_name"]: (r["raw_rows"], r["distinct_rows"])
           for r in quality.profile_exact_duplicates(spark, src).collect()}
    assert got["tasks_goal"] == (3, 2)


def test_department_kpi_rates(spark):
    rows = [("Ops", "in_progress", i == 0, False, True, None) for i in range(16)]
    df = spark.createDataFrame(rows, "department_name string, status string, "
                                     "calculated_overdue boolean, stored_overdue boolean, "
                                     "is_planned boolean, task_weight decimal(10,2)")
    r = kpi_plan.department(df).first()
    assert r["overdue_rate"] == 6.3 and r["on_time_completion_rate"] is None
    assert r["completion_rate"] == 0.0


def test_duplicating_dimensions_changes_no_kpi(spark, small_extract, scratch):
    ex = Extract(spark, small_extract)
    doubled = {t: [tuple(r) for r in ex.raw(t).collect()] * 2 for t in SCHEMAS
               if t not in ("tasks_task", "tasks_task_history")}
    doubled["tasks_task"] = [tuple(r) for r in ex.raw("tasks_task").collect()]
    other = write_extract(spark, scratch + "/doubled", doubled)
    for job in (kpi.kpi_department, kpi.kpi_position, kpi.kpi_organization):
        a = [tuple(r) for r in job(spark, small_extract, AS_OF).collect()]
        b = [tuple(r) for r in job(spark, other, AS_OF).collect()]
        assert a == b


def test_department_overdue_from_raw_merges_namesakes(spark, small_extract):
    rows = {r["department_name"]: tuple(r)[1:]
            for r in kpi.department_overdue_from_raw(spark, small_extract, AS_OF).collect()}
    assert rows == {"Ops": (2, 2, 100.0)}


def test_approx_key_counts_within_bounds(spark, data_root):
    src = f"{data_root}/sf0.01"
    approx = {r["table_name"]: r for r in quality.profile_key_counts_approx(spark, src).collect()}
    ex = Extract(spark, src)
    for table, row in approx.items():
        key = SCHEMAS[table].fieldNames()[0]
        exact = ex.raw(table, [key]).agg(F.count_distinct(key), F.count("*")).first()
        assert row["raw_rows"] == exact[1]
        if exact[0] < 100:
            assert row["approx_distinct_ids"] == exact[0]
        else:
            assert abs(row["approx_distinct_ids"] - exact[0]) <= 0.05 * exact[0]


def test_left_join_nonnull_equals_left_join(spark):
    from taskpulse.operators.joins import left_join_nonnull
    left = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, None), (5, 99)],
                                 "id long, k long")
    right = spark.createDataFrame([(10, "a"), (30, "c")], "rk long, v string")
    got = sorted(map(tuple, left_join_nonnull(left, right, "k", "rk").collect()),
                 key=lambda r: r[0])
    want = sorted(map(tuple, left.join(right, left["k"] == right["rk"], "left").collect()),
                  key=lambda r: r[0])
    assert got == want
