"""CSV round trip, ingest validation, snapshot upserts and streams that restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from taskpulse.jobs import snapshot
from taskpulse.sources import csv_io
from taskpulse.sources.ingest import ingest
from taskpulse.sources.schemas import SCHEMAS
from taskpulse.streaming import history, task_state
from tests.builders import D, history as history_row, task, ts
from tests.conftest import write_extract

AS_OF = dt.date(2026, 7, 1)


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up text for the test: quotes, separators, line breaks, blanks and accents.
    texts = ['plain', 'say "hi"', 'a,b', 'two\nlines', '  padded  ', 'Ünïcödé ñ', '', None,
             '""', '\\N', 'x\r\ny']
    rows = [(i, t, Decimal("1.50") if i % 2 else None, D(2026, 1, i + 1),
             ts(2026, 3, 1, i, 30) if i % 3 else None) for i, t in enumerate(texts)]
    schema = "id long, name string, weight decimal(10,2), d date, t timestamp"
    df = spark.createDataFrame(rows, schema)
    csv_io.write_csv(df, f"{scratch}/csv")
    back = csv_io.read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    header = spark.read.text(f"{scratch}/csv").first()[0]
    assert header == "id,name,weight,d,t"


def test_ingest_rejects_retyped_tables_and_drops_extra_columns(spark, scratch):
    src = write_extract(spark, f"{scratch}/src", {"tasks_task": [task(1), task(1)]})
    bad = spark.createDataFrame([("x", 1)], "id string, kpi_id long")
    bad.write.mode("overwrite").parquet(f"{src}/tasks_major_activity.parquet")
    extra = spark.createDataFrame([(1, "g", 2026, "more")],
                                  "id long, goal_name string, fiscal_year long, note string")
    extra.write.mode("overwrite").parquet(f"{src}/tasks_goal.parquet")
    result = {r["table_name"]: r for r in ingest(spark, src, f"{scratch}/out").collect()}
    assert result["tasks_major_activity"]["status"] == "rejected"
    assert result["tasks_task"]["rows_read"] == 2 and result["tasks_task"]["distinct_ids"] == 1
    assert result["tasks_goal"]["status"] == "loaded"
    assert spark.read.parquet(f"{scratch}/out/tasks_goal").columns == \
        SCHEMAS["tasks_goal"].fieldNames()


def test_snapshot_upsert_is_idempotent(spark, scratch):
    old = [task(1, status="in_progress", updated=ts(2026, 1, 1)), task(2, updated=None)]
    new = [task(1, status="completed", updated=ts(2026, 2, 1)),
           task(1, status="on_hold", updated=ts(2025, 12, 1)), task(3, updated=ts(2026, 1, 5))]
    schema = SCHEMAS["tasks_task"]
    target, batch = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    root = f"{scratch}/snap"
    first = snapshot.refresh_task_snapshot(spark, target, batch, root)
    again = snapshot.refresh_task_snapshot(spark, target, batch, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert {r["id"]: r["status"] for r in first.collect()} == \
        {1: "completed", 2: "in_progress", 3: "in_progress"}


def test_history_stream_restarts_without_loss_or_double_counting(spark, scratch):
    schema = SCHEMAS["tasks_task_history"]
    batches = [
        [history_row(1, 1, ts(2026, 1, 1)), history_row(2, 2, ts(2026, 1, 2))],
        [history_row(3, 1, ts(2026, 1, 3)), history_row(3, 1, ts(2026, 1, 3))],
        # A late row, older than rows already counted.
        [history_row(4, 2, ts(2025, 12, 1)), history_row(5, 3, ts(2026, 1, 4))],
    ]
    # One stream over a folder that grows between runs, restarted from its checkpoint
    # after each arrival; a restart with nothing new must change nothing.
    landing = f"{scratch}/landing"
    for i, rows in enumerate(batches + [[]]):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        history.run(spark, landing, f"{scratch}/c", f"{scratch}/t",
                    max_files_per_trigger=1).awaitTermination()
        if i == 1:
            # Compacting between runs changes no count.
            history.compact(spark, f"{scratch}/t")
    got = {r[0]: (r[1], r[2]) for r in history.read_counts(spark, f"{scratch}/t").collect()}
    everything = [r for rows in batches for r in rows]
    want = {}
    for r in everything:
        n, last = want.get(r[3], (0, None))
        want[r[3]] = (n + 1, max(last, r[1]) if last else r[1])
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert got[1][1] == dt.datetime(2026, 1, 3)


def test_task_state_stream_keeps_latest_version(spark, scratch):
    schema = SCHEMAS["tasks_task"]
    src = f"{scratch}/tasks"
    versions = [
        [task(1, end=D(2026, 6, 10), status="in_progress", updated=ts(2026, 5, 1))],
        [task(1, end=D(2026, 6, 10), status="completed", actual_end=D(2026, 6, 12),
              updated=ts(2026, 6, 12)), task(2, end=D(2026, 8, 1), updated=None)],
        # Arrives last but is older: must not replace the completed version.
        [task(1, end=D(2026, 6, 10), status="on_hold", updated=ts(2026, 5, 20))],
    ]
    for i, rows in enumerate(versions):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        task_state.run(spark, src, f"{scratch}/ckpt", f"{scratch}/state",
                       max_files_per_trigger=1).awaitTermination()
        if i == 1:
            task_state.compact(spark, f"{scratch}/state")
    state = {r["id"]: r for r in task_state.read_state(spark, f"{scratch}/state", AS_OF)
             .collect()}
    assert state[1]["status"] == "completed" and state[1]["calculated_overdue"] is True
    assert state[2]["calculated_overdue"] is False
    assert len(state) == 2
