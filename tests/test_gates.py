"""Every gate fails on a bad case, and CSV keeps odd texts."""

from __future__ import annotations

import pytest

from taskpulse.plans import gates
from taskpulse.sources.csv_io import read_csv, write_csv
from tests.builders import D, ts


def outcome(df):
    row = df.first()
    return row["observed"], row["passed"]


def test_repeated_task_fails(spark):
    assert outcome(gates.one_row_per_task(spark.createDataFrame([(1,), (2,), (2,)], "task_id long"))) == (1, False)


def test_missing_label_fails_where_it_could_be_computed(spark):
    rows = [("in_progress", None, None, None), ("completed", D(2026, 1, 1), None, None),
            ("completed", None, None, None), ("completed", None, ts(2026, 1, 1), True)]
    df = spark.createDataFrame(rows, "status string, actual_end_date date, updated_date timestamp, "
                                     "calculated_overdue boolean")
    assert outcome(gates.label_computable(df)) == (2, False)


@pytest.mark.parametrize("n, passed", [(31, True), (32, False)])
def test_more_department_conflicts_than_known_fail(spark, n, passed):
    df = spark.createDataFrame([(n,)], "conflicting_dept long")
    assert outcome(gates.department_conflicts(df)) == (n, passed)


def test_orphaned_subtask_fails(spark):
    subs = spark.createDataFrame([(1,), (9,), (9,), (None,)], "task_id long")
    assert outcome(gates.no_orphaned_subtasks(subs, spark.createDataFrame([(1,)], "id long"))) == (2, False)


def test_task_without_time_left_fails(spark):
    rows = [(D(2026, 1, 8), ts(2026, 1, 8)), (D(2026, 1, 9), ts(2026, 1, 8))]
    df = spark.createDataFrame(rows, "planned_end_date date, prediction_date timestamp")
    assert outcome(gates.population_runway(df)) == (1, False)


def test_csv_keeps_empty_null_and_nul_texts(spark, scratch):
    rows = [(i, x) for i, x in enumerate(["", None, "\0", "\0\0", "a\0", '"', "x\ny", " z "])]
    df = spark.createDataFrame(rows, "i int, text string")
    write_csv(df, f"{scratch}/odd")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/odd", df.schema).collect())) == rows
