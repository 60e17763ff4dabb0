"""Worked examples of workload, completion times, fair comparison, unlogged starts and listed issues,
on small extracts made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taskpulse.jobs import kpi, model, quality
from taskpulse.operators import metrics
from taskpulse.operators.timeline import busiest_stretch
from tests.builders import D, department, history, position, sub_task, task, ts, user
from tests.conftest import write_extract

AS_OF = D(2026, 7, 1)


def june(d):
    return D(2026, 6, d)


def test_busiest_stretch_of_worked_examples(spark):
    rows = [(1, june(1), june(5)), (1, june(4), june(10)), (1, june(8), june(9)),
            (2, june(1), june(5)), (2, june(6), june(10)), (2, None, june(6)), (2, june(6), june(5)),
            (None, june(1), june(2)), (3, june(9), june(8))]
    found = busiest_stretch(spark.createDataFrame(rows, "who int, start date, end date"), "who", "start", "end")
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2, june(4), june(5)), (2, 2, 1, june(1), june(10))]


def test_busiest_stretch_equals_counting_every_day(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        start = june(1) + dt.timedelta(rng.randint(0, 40))
        rows.append((rng.choice([0, 0, rng.randint(1, 30)]), start, start + dt.timedelta(rng.randint(0, 9))))
    found = busiest_stretch(spark.createDataFrame(rows, "who int, start date, end date").repartition(5),
                            "who", "start", "end")
    expected = []
    for who in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == who]
        load = Counter(a + dt.timedelta(i) for _, a, b in own for i in range((b - a).days + 1))
        most = max(load.values())
        last = first = min(day for day, n in load.items() if n == most)
        while load[last + dt.timedelta(1)] == most:
            last += dt.timedelta(1)
        expected.append((who, len(own), most, first, last))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_peak_workload_follows_the_holder_of_the_position(spark, scratch):
    tasks = [task(1, june(1), june(5), position_id=1), task(2, june(5), june(9), "completed", position_id=2),
             task(3, june(1), june(30), position_id=3), task(4, june(1), june(30))]
    source = write_extract(spark, scratch, {
        "tasks_task": tasks * 2, "basedata_position": [position(1, 7), position(2, 7), position(3)] * 2})
    assert [tuple(r) for r in kpi.peak_workload(spark, source).collect()] == [(7, 2, 2, june(5), june(5))]


def test_completion_curve_counts_unfinished_tasks(spark, scratch):
    tasks = [task(1, june(1), june(9), "completed", actual_end=june(3), position_id=1),
             task(2, june(1), june(9), "completed", updated=ts(2026, 6, 6, 23), position_id=1),
             task(3, june(28), june(30), position_id=1),
             # Left out: no end, planned for later, no status, no planned start.
             task(4, june(1), june(9), "completed", position_id=1), task(5, D(2026, 8, 1), None, position_id=1),
             task(6, june(1), june(9), None, position_id=1), task(7, None, june(9), position_id=1),
             # No department; finished before the planned start.
             task(8, june(9), june(10), "completed", actual_end=june(1))]
    source = write_extract(spark, scratch, {"tasks_task": tasks, "basedata_position": [position(1, department_id=1)],
                                            "basedata_department": [department(1, "A")]})
    found = {tuple(r)[:4]: r["open_share"] for r in kpi.completion_time_curve(spark, source, AS_OF).collect()}
    assert found == {("A", 2, 3, 1): pytest.approx(2 / 3), ("A", 5, 1, 1): 0.0, (None, 0, 1, 1): 0.0}


def test_titles_are_compared_with_like_tasks(spark, scratch):
    late, fine = june(2), D(2026, 12, 1)
    tasks = [task(1, june(1), late, position_id=1), task(2, june(1), late, position_id=2),
             task(3, june(1), fine, position_id=2), task(4, june(1), fine, position_id=3),
             task(5, june(1), fine, position_id=3, is_planned=False), task(6, june(1), late),
             task(7, june(1), late, None, position_id=1)]
    source = write_extract(spark, scratch, {
        "tasks_task": tasks, "basedata_position": [position(1, name="A"), position(2, name="B"), position(3, name="B")]})
    found = {r[0]: tuple(r)[1:] for r in kpi.fair_position_comparison(spark, source, AS_OF).collect()}
    assert found == {"A": (1, 1, 0.5, 2.0), "B": (4, 1, 1.5, pytest.approx(2 / 3))}


def test_work_seen_by_the_checkpoint(spark, scratch):
    tasks = [task(i, june(1), june(30)) for i in range(1, 6)] + [task(6, june(1), june(30), actual_start=june(2))]
    log = [history(1, 1, ts(2026, 6, 1), status="not_started"), history(2, 1, ts(2026, 6, 8)),
           history(3, 2, ts(2026, 6, 8, 0, 1)), history(4, 3, ts(2026, 6, 5), status="completed"),
           history(5, 3, ts(2026, 6, 4), "-"), history(6, 4, ts(2026, 6, 2), status="Completed"),
           history(7, 6, ts(2026, 6, 2))]
    source = write_extract(spark, scratch, {"tasks_task": tasks, "tasks_task_history": log[::-1] + log})
    found = model.recover_unlogged_starts(spark, source)
    seen = {r["task_id"]: (r["work_seen"], r["first_seen_at"] and r["first_seen_at"].astimezone(dt.timezone.utc))
            for r in found.collect()}
    assert seen == {1: (True, ts(2026, 6, 8)), 2: (False, None), 3: (True, ts(2026, 6, 4)),
                    4: (False, None), 5: (False, None)}
    assert found.count() == 5


def test_listed_issues_number_the_audit_counts(spark, scratch):
    rows = {
        "tasks_task": [
            task(1, june(5), june(1)), task(2, june(1), june(5), "completed", position_id=1, department_id=2),
            task(3, june(1), june(5), position_id=2, department_id=9, actual_end=D(2026, 5, 1),
                 actual_start=D(2026, 5, 2), major_activity_id=1), task(4, june(1), june(5), None, is_overdue=True)],
        "tasks_sub_task": [sub_task(1, 2, "open", D(2026, 5, 1)), sub_task(2, 2, "open"), sub_task(3, 99), sub_task(4, None)],
        "basedata_position": [position(1, 5, 1), position(2, None, 8)],
        "basedata_department": [department(1, "A"), department(2, "B")],
        "users_user": [user(5, False, 1), user(6, True, 77), user(7)],
        "tasks_major_activity": [(1, None, None, "A")]}
    source = write_extract(spark, scratch, {table: own * 2 for table, own in rows.items()})
    issues = quality.quality_issue_list(spark, source, AS_OF).collect()
    assert len(set(issues)) == len(issues) and len(issues) > 20
    audit = {r["check"]: r["observed"] for r in quality.quality_audit_report(spark, source, AS_OF).collect()}
    counted = Counter(r["check"] for r in issues)
    assert all(audit[check] == n for check, n in counted.items())
    assert {check for check, n in audit.items() if n and check not in counted} == {
        "total_tasks", "agree", "calc_overdue_total", "stored_overdue_total", "task_dept_null", "position_dept_null",
        "row_count_no_dedup"} - {check for check, n in audit.items() if not n}
    assert {("tasks_without_position", "tasks_task", 1), ("end_before_start", "tasks_task", 1),
            ("completed_task_incomplete_subtasks", "tasks_task", 2), ("orphaned_subtasks", "tasks_sub_task", 3),
            ("users_without_valid_position", "users_user", 6)} <= {tuple(r) for r in issues}


def test_rules_are_compared_on_the_same_rows(spark):
    rows = spark.createDataFrame([(1, 0.9, "late"), (1, 0.1, "unknown"), (0, 0.9, "unknown"), (0, 0.1, "late")],
                                 "label int, score double, start string")
    rules = {"model": F.col("score") >= 0.4, "start": F.col("start") == "unknown", "none": F.lit(False), "all": F.lit(True)}
    found = {r["rule"]: tuple(r)[1:] for r in metrics.compare_flags(rows, rules).collect()}
    assert found == {"model": (4, 2, 2, 1, 0.5, 0.5, 0.5), "start": (4, 2, 2, 1, 0.5, 0.5, 0.5),
                     "none": (4, 2, 0, 0, 0.0, 0.0, 0.5), "all": (4, 2, 4, 2, 0.5, 1.0, 0.5)}
    assert {tuple(r)[1:] for r in metrics.compare_flags(rows.limit(0), rules).collect()} == {(0, 0, 0, 0, 0.0, 0.0, 0.0)}
