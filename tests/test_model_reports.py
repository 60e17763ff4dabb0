"""Reports on the trained model, history features, refits over time and the stored feature table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse.jobs import model as jobs
from taskpulse.operators import metrics
from taskpulse.plans import model
from taskpulse.sources.schemas import SCHEMAS
from tests.builders import D, position, task
from tests.conftest import write_extract

AS_OF = dt.date(2027, 1, 8)


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def trained(spark, source):
    return jobs.train_overdue_model(spark, source, AS_OF)


def test_threshold_report_and_error_rows_agree(spark, source, trained):
    report = {r["threshold"]: r for r in jobs.eval_model_threshold_report(
        spark, source, AS_OF, (0.4, 0.0, 0.9, 0.4), trained.path).collect()}
    scored = trained.scored.select("task_id", "label", "predicted_proba").collect()
    overdue = sum(r["label"] for r in scored)
    assert sorted(report) == [0.0, 0.4, 0.9] and report[0.0]["review_workload"] == len(scored)
    assert all(r["correctly_flagged_overdue"] + r["missed_overdue"] == overdue for r in report.values())
    errors = jobs.eval_model_error_rows(spark, source, AS_OF, 0.4, trained.path).collect()
    wrong = {r["task_id"]: ("false_positive", "false_negative")[r["label"]] for r in scored
             if (r["predicted_proba"] >= 0.4) != bool(r["label"])}
    assert {r["task_id"]: r["error_kind"] for r in errors} == wrong
    counts = spark.table("model_error_counts").first()
    assert counts["false_positives"] == report[0.4]["on_time_flagged_incorrectly"]
    assert counts["false_negatives"] == report[0.4]["missed_overdue"]
    rules = {r["rule"]: r for r in jobs.compare_simple_rules(spark, source, AS_OF, 0.4, trained.path).collect()}
    assert rules["model"]["caught_overdue"] == report[0.4]["correctly_flagged_overdue"]
    assert rules["model"]["flagged_tasks"] == report[0.4]["review_workload"]
    assert rules["all"]["precision"] == rules["all"]["accuracy"] == overdue / len(scored)


def test_last_refit_and_base_features_agree_with_the_trained_model(spark, source, trained):
    auc = metrics.roc_auc(trained.scored, score="predicted_proba").first()
    last = jobs.backtest_overdue_model(spark, source, AS_OF, (0.7, 0.8)).collect()[-1]
    assert last["test_tasks"] == auc["n_positive"] + auc["n_negative"]
    assert last["roc_auc"] == pytest.approx(auc["roc_auc"], abs=1e-3)
    path = f"{trained.path}-history"
    rows = {r["feature_set"]: r for r in jobs.compare_history_features(spark, source, AS_OF, path).collect()}
    assert rows["base"]["roc_auc"] == pytest.approx(auc["roc_auc"], abs=1e-3)
    assert rows["base"]["test_tasks"] == rows["history"]["test_tasks"] == last["test_tasks"]
    # The saved model scores with what it has learned of departments and activities.
    scored = jobs.test_scores(spark, source, AS_OF, path)
    assert metrics.roc_auc(scored, score="predicted_proba").first()["roc_auc"] == \
        pytest.approx(rows["history"]["roc_auc"], abs=1e-9)
    drift = jobs.score_open_tasks_drift(spark, source, AS_OF, path, threshold=0.0)
    total = drift.agg(F.sum("open_tasks"), F.min("flagged_share"), F.max(F.dayofweek("week_start"))).first()
    assert tuple(total) == (jobs.score_open_tasks(spark, source, AS_OF, path).count(), 1.0, 2)


def test_refits_ignore_later_labels_and_missing_classes(spark, scratch):
    tasks = [task(i, D(2025, 1, 1) + dt.timedelta(i), D(2025, 6, 1) + dt.timedelta(i), "completed",
                  actual_end=D(2025, 5, 1)) for i in range(40)]
    rows = jobs.backtest_overdue_model(spark, write_extract(spark, scratch, {"tasks_task": tasks}), AS_OF).collect()
    assert [tuple(r) for r in rows] == [
        (f, D(2025, 1, 1) + dt.timedelta(n), n, 4 if f < 0.8 else 8, 0, None, None, None)
        for f, n in ((0.5, 20), (0.6, 24), (0.7, 28), (0.8, 32))]


def test_history_features_come_from_train_rows_and_have_no_gaps(spark):
    columns = ("task_id long, split string, position_id long, actual_start_date date, planned_start_date date, "
               "actual_end_date date, calculated_overdue boolean")
    day = lambda d: D(2026, 1, d)
    rows = [(i, "train", 1, day(1), None, day(1 + i), i % 2 == 0) for i in range(1, 7)]
    rows += [(7, "test", 1, None, day(1), day(30), True), (8, "test", None, None, day(1), None, False),
             (9, "train", 2, None, day(1), None, True)]
    tasks = spark.createDataFrame([task(i, major_activity_id=5 if i != 8 else None) for i in range(1, 10)],
                                  SCHEMAS["tasks_task"])
    positions = spark.createDataFrame([position(1, department_id=3), position(2, department_id=4)],
                                      SCHEMAS["basedata_position"])
    keyed = model.with_group_keys(spark.createDataFrame(rows, columns), tasks, positions)
    found = {r["task_id"]: r for r in model.GroupHistory.learn(keyed).attach(keyed).collect()}
    assert all(r["dept_completion_days_var"] == 3.5 for r in found.values())
    rate = 4 / 7
    assert found[8]["activity_overdue_rate"] == pytest.approx(rate)
    assert found[7]["activity_overdue_rate"] == pytest.approx((4 + 10 * rate) / 17)
    fold = {r["task_id"]: r["f"] for r in keyed.select("task_id", model.rate_fold().alias("f")).collect()}
    others = [r for r in rows if r[1] == "train" and fold[r[0]] != fold[1]]
    assert found[1]["activity_overdue_rate"] == pytest.approx(
        (sum(r[6] for r in others) + 10 * rate) / (len(others) + 10))


def test_stored_feature_table_is_found_until_a_source_changes(spark, scratch):
    source = write_extract(spark, scratch, {"tasks_task": [task(1, D(2026, 1, 1), D(2026, 3, 1))]})
    first, again = (jobs.feat_table(spark, source, AS_OF) for _ in range(2))
    assert first.inputFiles() == again.inputFiles()
    assert jobs.feat_table(spark, source, D(2026, 1, 1)).inputFiles() != first.inputFiles()
    more = spark.createDataFrame([task(2, D(2026, 1, 1), D(2026, 3, 1))], SCHEMAS["tasks_task"])
    more.write.mode("append").parquet(f"{source}/tasks_task.parquet")
    assert {r["task_id"] for r in jobs.feat_table(spark, source, AS_OF).collect()} == {1, 2}
