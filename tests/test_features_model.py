"""Point-in-time features, split, encodings and metrics on worked examples and laws."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskpulse.operators import metrics
from taskpulse.operators.ordered import exact_quantiles, running_totals
from taskpulse.operators.timeline import intervals_covering
from taskpulse.plans import features, model
from taskpulse.sources.extract import Extract
from tests.builders import D, history, position, task, ts
from tests.conftest import write_extract

AS_OF = dt.date(2026, 7, 1)


def _features(spark, folder, rows):
    return {r["task_id"]: r for r in
            features.feature_table(Extract(spark, write_extract(spark, folder, rows)), AS_OF)
            .collect()}


def test_eligibility_and_checkpoint(spark, scratch):
    rows = {"tasks_task": [task(1, D(2026, 6, 1), D(2026, 6, 8)),
                           task(2, D(2026, 6, 1), D(2026, 6, 9)),
                           task(3, None, D(2026, 6, 30)), task(4, D(2026, 6, 1), None)]}
    got = _features(spark, scratch, rows)
    assert sorted(got) == [2]
    assert got[2]["prediction_date"] == dt.datetime(2026, 6, 8)
    assert got[2]["days_remaining_at_pred"] == 1 and got[2]["planned_duration_days"] == 8


def test_revisions_count_up_to_checkpoint_midnight(spark, scratch):
    rows = {"tasks_task": [task(1, D(2026, 6, 1), D(2026, 6, 30))],
            "tasks_task_history": [history(1, 1, ts(2026, 6, 7, 12)),
                                   history(2, 1, ts(2026, 6, 8)),
                                   history(2, 1, ts(2026, 6, 8)),
                                   history(3, 1, ts(2026, 6, 8, 0, 1)),
                                   history(4, 1, ts(2026, 9, 1))]}
    assert _features(spark, scratch, rows)[1]["num_revisions_before_pred"] == 3


def test_started_late_categories(spark, scratch):
    starts = [None, D(2026, 5, 31), D(2026, 6, 1), D(2026, 6, 8), D(2026, 6, 9)]
    rows = {"tasks_task": [task(i, D(2026, 6, 1), D(2026, 6, 30), actual_start=s)
                           for i, s in enumerate(starts)]}
    got = _features(spark, scratch, rows)
    assert [got[i]["started_late_cat"] for i in range(5)] == \
        ["unknown", "on_time", "on_time", "late", "unknown"]


def test_workload_example(spark, scratch):
    rows = {
        "tasks_task": [
            task(1, D(2026, 6, 1), D(2026, 6, 30), position_id=10),
            task(2, D(2026, 6, 1), D(2026, 6, 8), position_id=10),
            task(3, D(2026, 6, 8), D(2026, 6, 20), position_id=11, status=None),
            task(4, D(2026, 6, 9), D(2026, 6, 20), position_id=10),
            task(5, D(2026, 6, 10), D(2026, 6, 5), position_id=10),
            task(6, D(2026, 6, 1), D(2026, 6, 20), position_id=10, status="completed"),
            task(7, D(2026, 6, 1), D(2026, 6, 30), position_id=12),
        ],
        "basedata_position": [position(10, user_id=1), position(11, user_id=1),
                              position(12, user_id=None)],
    }
    got = _features(spark, scratch, rows)
    assert got[1]["employee_active_workload"] == 2
    assert got[7]["employee_active_workload"] is None


def test_workload_equals_naive_range_join(spark):
    rng = random.Random(7)
    base = dt.date(2026, 1, 1)
    tasks = []
    for i in range(300):
        s = base + dt.timedelta(days=rng.randint(0, 60))
        e = s + dt.timedelta(days=rng.randint(-3, 30))
        tasks.append((i, rng.choice([1, 1, 1, 2, 3, None]), s, e))
    points = [(i, rng.choice([1, 2, 3, None]), base + dt.timedelta(days=rng.randint(0, 90)))
              for i in range(200)]
    iv = spark.createDataFrame(tasks, "id long, g long, s date, e date")
    pt = spark.createDataFrame(points, "pid long, pg long, d date")
    got = {r["pid"]: r["n"] for r in
           intervals_covering(pt, "pg", "d", iv, "g", "s", "e", "n").collect()}
    for pid, g, d in points:
        want = None if g is None else sum(1 for _, tg, s, e in tasks
                                          if tg == g and s <= d <= e)
        assert got[pid] == want


def test_time_split_cutoff_ties_go_to_test(spark):
    days = [1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    df = spark.createDataFrame([(i, D(2026, 1, d)) for i, d in enumerate(days)],
                               "task_id long, planned_start_date date")
    split = model.time_split(df, 0.8).collect()
    assert {r["cutoff_date"] for r in split} == {D(2026, 1, 8)}
    assert sum(r["split"] == "train" for r in split) == 7
    with pytest.raises(ValueError):
        model.time_split(df, 1.0)


def _kept(spark, rows):
    rows = [r[:5] + (Decimal(r[5]) if r[5] is not None else None,) for r in rows]
    return spark.createDataFrame(rows, "task_id long, split string, started_late_cat string, "
                                       "department_id long, calculated_overdue boolean, "
                                       "task_weight decimal(10,2)")


def test_one_hot_uses_train_categories(spark):
    kept = _kept(spark, [(1, "train", "late", None, True, None),
                         (2, "train", "unknown", None, False, None),
                         (3, "test", "on_time", None, True, None)])
    cats = model.train_categories(kept)
    assert cats == ["late", "unknown"]
    test_row = model.one_hot(kept, cats).filter("task_id = 3").first()
    assert (test_row["startcat_late"], test_row["startcat_unknown"]) == (0, 0)


def test_target_encoding_learns_from_train_only(spark):
    kept = _kept(spark, [(1, "train", "x", 1, True, None), (2, "train", "x", 1, False, None),
                         (3, "train", "x", 2, True, None), (4, "train", "x", None, True, None),
                         (5, "test", "x", 1, False, None), (6, "test", "x", 3, True, None),
                         (7, "test", "x", None, False, None)])
    g = model.global_rate(kept)
    enc = model.target_encode(kept, model.department_rates(kept), g)
    got = {r["task_id"]: r["dept_historical_overdue_rate"] for r in enc.collect()}
    assert (got[5], got[6], got[7]) == (0.5, 0.75, 0.75)
    flipped = kept.withColumn("calculated_overdue", F.when(F.col("split") == "test",
                                                           ~F.col("calculated_overdue"))
                              .otherwise(F.col("calculated_overdue")))
    enc2 = model.target_encode(flipped, model.department_rates(flipped),
                               model.global_rate(flipped))
    assert {r["task_id"]: r["dept_historical_overdue_rate"] for r in enc2.collect()} == got


def test_weight_median_per_split(spark):
    kept = _kept(spark, [(1, "train", "x", None, True, 1), (2, "train", "x", None, True, 3),
                         (3, "train", "x", None, True, None), (4, "test", "x", None, True, 10),
                         (5, "test", "x", None, True, None)])
    kept = kept.withColumn("is_planned", F.lit(None).cast("boolean")) \
        .withColumn("is_cross_department", F.lit(False)) \
        .withColumn("employee_active_workload", F.lit(None).cast("long"))
    prepared = model.prepare(kept, medians=model.split_medians(kept))
    got = {r["task_id"]: r for r in prepared.collect()}
    assert got[3]["task_weight"] == 2.0 and got[5]["task_weight"] == 10.0
    assert got[3]["is_planned"] == 0 and got[3]["employee_active_workload"] == 0


def test_class_weights(spark):
    df = spark.createDataFrame([(i, "train", lab) for i, lab in enumerate([1, 1, 1, 0])],
                               "task_id long, split string, label int")
    neg, pos = model.class_counts(df)
    got = {r["label"]: r["sample_weight"]
           for r in model.with_class_weights(df, neg, pos).collect()}
    assert got == {1: pytest.approx(1 / 3), 0: 1.0}
    with pytest.raises(ValueError):
        model.with_class_weights(df, 0, 4)


SCORED = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1)]


def test_confusion_and_auc_example(spark):
    df = spark.createDataFrame(SCORED, "label int, score double")
    r = metrics.at_thresholds(df, [0.4]).first()
    assert (r["true_positives"], r["false_positives"], r["false_negatives"],
            r["true_negatives"]) == (2, 1, 0, 1)
    assert r["precision"] == pytest.approx(2 / 3) and r["recall"] == 1.0
    assert r["f1"] == pytest.approx(0.8)
    assert metrics.roc_auc(df).first()["roc_auc"] == 0.875


def _random_scores(spark, n=2000, seed=3):
    rng = random.Random(seed)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "label int, score double").repartition(7)


def test_auc_and_average_precision_equal_brute_force(spark):
    rows, df = _random_scores(spark)
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    ap, prev_recall = 0.0, 0.0
    for s in sorted({x for _, x in rows}, reverse=True):
        tp = sum(1 for lab, x in rows if x >= s and lab == 1)
        fp = sum(1 for lab, x in rows if x >= s and lab == 0)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    got = metrics.average_precision(df).first()
    assert got["average_precision"] == pytest.approx(ap) and got["n_positive"] == len(pos)


def test_empty_class_gives_null_auc(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "label int, score double")
    r = metrics.roc_auc(df).first()
    assert r["roc_auc"] is None and r["n_negative"] == 0
    assert metrics.average_precision(df.filter("label = 0")).first()["average_precision"] is None


def test_running_totals_match_cumsum(spark):
    rng = random.Random(11)
    vals = rng.sample(range(100000), 3000)
    df = spark.createDataFrame([(v, v % 7) for v in vals], "k long, x long")
    got = {r["k"]: r["cum_x"] for r in running_totals(df, "k", ["x"], partitions=9).collect()}
    total = 0
    for v in sorted(vals):
        total += v % 7
        assert got[v] == total


def test_exact_quantiles_match_numpy(spark):
    rows, df = _random_scores(spark, n=999, seed=5)
    scores = np.array([s for _, s in rows])
    q = exact_quantiles(df, "score", [0.25, 0.5, 0.75]).first()
    for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
        assert q[name] == pytest.approx(np.percentile(scores, p))
    summary = metrics.score_summary(df).first()
    assert summary["std"] == pytest.approx(np.std(scores, ddof=1))
    approx = metrics.score_quartiles_approx(df).first()
    ranks = np.sort(scores)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        lo = np.searchsorted(ranks, approx[name], "left")
        hi = np.searchsorted(ranks, approx[name], "right")
        assert lo - 0.01 * len(ranks) <= p * len(ranks) <= hi + 0.01 * len(ranks)


def test_threshold_report_rounds(spark):
    df = spark.createDataFrame(SCORED, "label int, score double")
    r = metrics.threshold_report(df, [0.4]).first()
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.667, 1.0, 0.8, 0.75)
    assert r["review_workload"] == 3


def test_grouped_running_totals_and_medians(spark):
    rng = random.Random(13)
    rows = [(rng.choice(["a", "b", "b", "b", None]), v) for v in rng.sample(range(50000), 2000)]
    df = spark.createDataFrame(rows, "g string, k long").withColumn("x", F.col("k") % 5)
    got = {(r["g"], r["k"]): r["cum_x"]
           for r in running_totals(df, "k", ["x"], group="g", partitions=6).collect()}
    for g in ("a", "b", None):
        total = 0
        for k in sorted(k for gg, k in rows if gg == g):
            total += k % 5
            assert got[(g, k)] == total
    med = {r["g"]: r["m"] for r in
           exact_quantiles(df, "k", [0.5], group="g", names=["m"]).collect()}
    for g in ("a", "b"):
        assert med[g] == pytest.approx(float(np.median([k for gg, k in rows if gg == g])))


def test_point_in_time_workload_counts_tasks_finished_later(spark, scratch):
    rows = {
        "tasks_task": [
            task(1, D(2026, 6, 1), D(2026, 6, 30), position_id=10),
            # Completed after the checkpoint (06-08): open then, closed now.
            task(2, D(2026, 6, 1), D(2026, 6, 20), position_id=10, status="completed",
                 actual_end=D(2026, 6, 15)),
            # Completed on the checkpoint day: no longer open at that midnight's date.
            task(3, D(2026, 6, 1), D(2026, 6, 20), position_id=10, status="completed",
                 actual_end=D(2026, 6, 8)),
            task(4, D(2026, 6, 1), D(2026, 6, 20), position_id=10, status="completed"),
        ],
        "basedata_position": [position(10, user_id=1)],
    }
    ex = Extract(spark, write_extract(spark, scratch, rows))
    current = {r["task_id"]: r["employee_active_workload"]
               for r in features.feature_table(ex, AS_OF).collect()}
    pit = {r["task_id"]: r["employee_active_workload"]
           for r in features.feature_table(ex, AS_OF, point_in_time_workload=True).collect()}
    assert current[1] == 0
    assert pit[1] == 1
    assert pit[2] == 1
