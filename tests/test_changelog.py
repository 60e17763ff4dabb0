"""Past states, backlog and moved deadlines on worked examples and on random logs made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taskpulse.operators import ordered
from taskpulse.operators.ordered import with_neighbour
from taskpulse.plans import changelog
from taskpulse.sources.schemas import SCHEMAS
from tests.builders import D, task, ts

SCHEMA = SCHEMAS["tasks_task_history"]


def change(history_id, task_id, when, status="in_progress", end=None, kind="~"):
    return (history_id, when, kind, task_id, None, None, status, end)


@pytest.fixture(scope="module")
def log():
    """Changes of 40 tasks, one of them with a third of all rows; ties in time, deletions, copies."""
    rng, rows = random.Random(7), []
    for i in range(3000):
        when = ts(2025, rng.randint(1, 12), rng.choice([1, 1, 15, 28]), rng.choice([0, 0, 7]))
        rows.append(change(i, rng.choice([0, rng.randint(1, 40), rng.randint(1, 40)]), when,
                           rng.choice(["completed", "in_progress", "Completed"]),
                           rng.choice([None, D(2025, rng.randint(1, 12), rng.choice([1, 2, 28]))]),
                           rng.choice("+~~~~~~-")))
    rows += rng.sample(rows, 300)
    rng.shuffle(rows)
    return rows


def states(rows, before):
    """Each task's last saved row before a moment."""
    last = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        if r[1] < before:
            last[r[3]] = r
    return [r for r in last.values() if r[2] != "-"]


def test_neighbours_cross_partitions(spark):
    rows = [("a", i) for i in range(500)] + [("b", 1), (None, 2), (None, 3)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(7)
    before = {(r["g"], r["i"]): r["near_i"] for r in with_neighbour(df, "g", ["i"], ["i"]).collect()}
    after = {(r["g"], r["i"]): r["near_i"]
             for r in with_neighbour(df, "g", ["i"], ["i"], following=True).collect()}
    assert before == {(g, i): i - 1 if (g, i - 1) in rows else None for g, i in rows}
    assert after == {(g, i): i + 1 if (g, i + 1) in rows else None for g, i in rows}


def test_neighbours_of_many_rows_take_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ORDERED_ROWS", 50)
    df = spark.range(2000).select(F.lit("a").alias("g"), F.col("id").alias("i"))
    found = with_neighbour(df, "g", ["i"], ["i"]).withColumn("part", F.spark_partition_id()).collect()
    assert all(r["near_i"] == (r["i"] - 1 if r["i"] else None) for r in found) and len(found) == 2000
    assert max(Counter(r["part"] for r in found).values()) < 500


def test_backlog_of_worked_example(spark):
    rows = [change(1, 1, ts(2026, 1, 10), end=D(2026, 1, 31), kind="+"),
            change(2, 1, ts(2026, 2, 1), "completed", D(2026, 1, 31))]
    got = changelog.monthly_backlog(spark.createDataFrame(rows, SCHEMA), D(2026, 4, 1)).collect()
    assert sorted(map(tuple, got)) == [(D(2026, 2, 1), 1, 0, 1, 1), (D(2026, 3, 1), 1, 1, 0, 0),
                                       (D(2026, 4, 1), 1, 1, 0, 0)]


def test_backlog_equals_state_of_every_task(spark, log):
    got = changelog.monthly_backlog(spark.createDataFrame(log, SCHEMA), D(2026, 2, 15)).collect()
    assert len(got) == 13
    for row in got:
        day = row["snapshot_date"]
        held = states(log, ts(day.year, day.month, 1))
        done = [r for r in held if r[6] == "completed"]
        late = [r for r in held if r[6] != "completed" and r[7] and r[7] < day]
        assert tuple(row)[1:] == (len(held), len(done), len(held) - len(done), len(late))


def test_later_changes_alter_no_earlier_month(spark, log):
    early = [r for r in log if r[1] < ts(2025, 7, 1)]
    whole, part = (sorted(map(tuple, changelog.monthly_backlog(
        spark.createDataFrame(rows, SCHEMA), D(2025, 7, 1)).collect())) for rows in (log, early))
    assert whole == part and len(whole) == 6


def test_periods_of_worked_example(spark):
    day = lambda d: ts(2026, 6, d)
    rows = [change(1, 1, day(1), "not_started"), change(2, 1, day(3)), change(3, 1, day(5)),
            change(4, 1, day(9), kind="-"), change(5, 1, day(11)), change(5, 1, day(11))]
    got = changelog.task_periods(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted((r["status"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got)
    assert sorted(found, key=lambda r: r[1]) == [("not_started", 1, 3), ("in_progress", 3, 9),
                                                 ("in_progress", 11, None)]


def test_periods_tell_the_state_at_any_time(spark, log):
    got = changelog.task_periods(spark.createDataFrame(log, SCHEMA)).collect()
    as_utc = lambda t: t and t.astimezone(dt.timezone.utc)
    periods = [(r["task_id"], r["status"], r["end_date"], as_utc(r["valid_from"]), as_utc(r["valid_to"]))
               for r in got]
    for moment in (ts(2025, 2, 1), ts(2025, 6, 15, 5), ts(2026, 1, 1)):
        held = {(r[3], r[6], r[7]) for r in states(log, moment)}
        assert held == {p[:3] for p in periods if p[3] < moment and (p[4] is None or p[4] >= moment)}
    ordered = sorted(periods, key=lambda p: (p[0], p[3]))
    for a, b in zip(ordered, ordered[1:]):
        assert a[0] != b[0] or (a[4] <= b[3] and (a[4] < b[3] or a[1:3] != b[1:3]))


def test_deadline_moves_of_worked_example(spark):
    june = lambda d: D(2026, 6, d)
    rows = [change(i, 1, ts(2026, 5, i), end=june(d)) for i, d in enumerate([10, 10, 20, 10], 1)]
    rows += [rows[2], change(9, 1, ts(2026, 5, 9)), change(10, 2, ts(2026, 5, 1))]
    tasks = spark.createDataFrame([task(1, june(1), june(15)), task(2, june(1), june(15))],
                                  SCHEMAS["tasks_task"])
    found = changelog.deadline_slippage(tasks, spark.createDataFrame(rows, SCHEMA).repartition(3), june(12))
    assert [tuple(r) for r in found.collect()] == [(1, True, june(10), june(15), 2, 5, False, True)]
    summary = changelog.slippage_summary(found).collect()
    assert [tuple(r) for r in summary] == [(True, 1, 5.0, 0.0, 1.0)]


def test_empty_log_has_no_past(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert changelog.monthly_backlog(empty, D(2026, 1, 1)).isEmpty()
    assert changelog.task_periods(empty).isEmpty() and changelog.deadline_moves(empty).isEmpty()
