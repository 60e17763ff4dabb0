"""Training and scoring the overdue-risk model end to end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse.jobs import model as jobs
from taskpulse.operators import metrics
from taskpulse.plans import model

AS_OF = dt.date(2027, 1, 8)


@pytest.fixture(scope="module")
def trained(spark, data_root):
    return jobs.train_overdue_model(spark, f"{data_root}/sf0.01", AS_OF)


def test_scores_cover_exactly_the_labelled_test_tasks(trained):
    m = trained.run.design.matrix
    test_ids = {r[0] for r in m.filter(F.col("split") == "test").select("task_id").collect()}
    scores = trained.scored.select("task_id", "predicted_proba", "label").collect()
    assert {r[0] for r in scores} == test_ids
    assert all(0.0 <= r[1] <= 1.0 for r in scores)


def test_model_ranks_overdue_tasks_above_on_time_ones(trained):
    scored = trained.scored.select(F.col("label"), F.col("predicted_proba").alias("score"))
    auc = metrics.roc_auc(scored).first()["roc_auc"]
    assert auc > 0.6


def test_importances_name_every_feature_and_sum_to_one(trained):
    rows = model.importances(trained.model, trained.state).collect()
    assert [r["feature"] for r in sorted(rows, key=lambda r: r["feature"])] == \
        sorted(trained.state.feature_columns)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(rows[i]["importance"] >= rows[i + 1]["importance"] for i in range(len(rows) - 1))


def test_test_labels_do_not_change_scores(spark, trained):
    m = trained.run.design.matrix
    test = m.filter(F.col("split") == "test")
    flipped = test.withColumn("label", 1 - F.col("label"))
    a = {r[0]: r[1] for r in model.score(trained.model, test, trained.state)
         .select("task_id", "predicted_proba").collect()}
    b = {r[0]: r[1] for r in model.score(trained.model, flipped, trained.state)
         .select("task_id", "predicted_proba").collect()}
    assert a == b


def test_saved_model_scores_open_tasks_reproducibly(spark, data_root, trained):
    src = f"{data_root}/sf0.01"
    first = jobs.score_open_tasks(spark, src, AS_OF, model_path=trained.path)
    second = jobs.score_open_tasks(spark, src, AS_OF, model_path=trained.path)
    a = {r["task_id"]: (r["risk_score"], r["flagged"]) for r in first.collect()}
    b = {r["task_id"]: (r["risk_score"], r["flagged"]) for r in second.collect()}
    assert a == b and a
    assert all((s >= 0.4) == f and 0.0 <= s <= 1.0 for s, f in a.values())
    feats = trained.run.features
    want = {r[0] for r in feats.filter(
        F.col("status").isNotNull() & (F.col("status") != "completed")
        & (F.to_date("prediction_date") <= F.lit(AS_OF))).select("task_id").collect()}
    assert set(a) == want


def test_many_rows_are_fitted_by_group_with_the_same_scores(spark, monkeypatch):
    columns = ["a", "b", "c"]
    key = lambda i, n: F.pmod(F.xxhash64("task_id", F.lit(i)), F.lit(n))
    rows = spark.range(3000).withColumnRenamed("id", "task_id").withColumns({
        "a": key(1, 5) * 1.5 - 3, "b": key(2, 4), "c": key(3, 2).cast("int")})
    rows = rows.withColumn("label", (key(4, 100) < 20 + F.col("a") * 5 + F.col("b") * 12 + F.col("c") * 9).cast("int"))
    positives = rows.filter("label = 1").count()
    train = model.with_class_weights(rows, 3000 - positives, positives).localCheckpoint()
    fitted_rows, fit = [], model.GBTClassifier.fit
    monkeypatch.setattr(model.GBTClassifier, "fit", lambda self, data: fitted_rows.append(data.count()) or fit(self, data))
    found = []
    for most in (3000, 2999):
        monkeypatch.setattr(model, "UNGROUPED_ROWS", most)
        state = model.FittedState(feature_columns=columns, negatives=3000 - positives, positives=positives)
        fitted = model.fit(train, state)
        state = model.FittedState.from_json(state.to_json())
        found.append([r[0] for r in model.score(fitted, rows, state).orderBy("task_id")
                     .select("predicted_proba").collect()])
    assert fitted_rows == [3000, rows.select(*columns, "label").distinct().count()] and fitted_rows[1] <= 80
    assert found[1] == pytest.approx(found[0], abs=1e-6)


def test_bins_hold_equal_shares_of_many_values_and_each_of_few(spark):
    rows = spark.range(3200).select(
        F.col("id").alias("many"), (F.col("id") % 3).alias("few"), F.lit(None).cast("double").alias("none"))
    assert model.bin_starts(rows, ["many", "few", "none"]) == {
        "many": [100.0 * i for i in range(32)], "few": [0.0, 1.0, 2.0], "none": []}
    state = model.FittedState(feature_columns=["many", "none"], bin_starts={"many": [0.0, 5.0], "none": []})
    seen = spark.createDataFrame([(-1.0, None), (4.9, None), (5.0, None), (None, None)], "many double, none double")
    found = [r[0].toArray().tolist()[0] for r in model.with_features(seen, state, "v").select("v").collect()]
    assert found[:3] == [0, 1, 2] and not found[3] <= 2
