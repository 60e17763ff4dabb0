"""Feature, training, scoring and evaluation jobs for the overdue-risk model."""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions import COMPLETED
from taskpulse.operators import metrics
from taskpulse.plans import explore, features, gates, model
from taskpulse.plans.dataset import organisation_links
from taskpulse.session import output_path, resolve_as_of
from taskpulse.sources.extract import as_extract
from taskpulse.sources.tables import reused_table, write_table

log = logging.getLogger(__name__)


class Training:
    """Feature table (stored once), chronological split and design matrix of one run."""

    def __init__(self, spark: SparkSession, source: str, as_of=None, train_frac: float = 0.8):
        self.spark = spark
        self.extract = as_extract(spark, source)
        self.as_of = resolve_as_of(as_of)
        self.train_frac = train_frac

    def _build_features(self) -> DataFrame:
        # The current tasks feed the population, the workload intervals and the
        # employee lookup: reduce them once and store them.
        tasks = write_table(self.extract.current("tasks_task", features.TASK_INPUT_COLUMNS),
                            "feature_current_tasks")
        return features.feature_table(self.extract, self.as_of, tasks=tasks)

    @functools.cached_property
    def features(self) -> DataFrame:
        """The feature table; one stored before for the same files and date is used again."""
        version = self.extract.version(features.SOURCE_TABLES)
        if version is None:
            return write_table(self._build_features(), "feature_table")
        return reused_table(self.spark, "feature_table", [version, self.as_of, features.FEATURE_COLUMNS],
                            self._build_features)

    @functools.cached_property
    def cutoff(self) -> dt.date | None:
        return model.time_split_cutoff(self.features, train_frac=self.train_frac)

    @functools.cached_property
    def design(self) -> model.Design:
        d = model.design(self.kept(), self.cutoff)
        # Stored once: class counts, fitting, scoring and reports all read it.
        d.matrix = write_table(d.matrix, "design_matrix")
        return d

    def kept(self) -> DataFrame:
        return model.kept_rows(self.features, self.cutoff)

    def train_rows(self) -> DataFrame:
        return self.features.filter(F.col("planned_start_date") < F.lit(self.cutoff))


def feat_eligible_population(spark: SparkSession, source: str) -> DataFrame:
    return features.population(as_extract(spark, source))


def feat_revision_count(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    pop = features.population(ex).select("task_id", "prediction_date")
    history = ex.raw("tasks_task_history", ["history_relation_id", "history_date"])
    return features.with_revision_count(pop, history).select("task_id",
                                                             "num_revisions_before_pred")


def feat_started_late(spark: SparkSession, source: str) -> DataFrame:
    pop = features.population(as_extract(spark, source))
    return features.with_started_late(pop).select("task_id", "started_late", "started_late_cat")


def feat_start_unknown_reason(spark: SparkSession, source: str) -> DataFrame:
    return features.start_unknown_reason(features.population(as_extract(spark, source)))


def recover_unlogged_starts(spark: SparkSession, source: str) -> DataFrame:
    """Which tasks without a known start had really not begun by their checkpoint, and which had."""
    ex = as_extract(spark, source)
    history = ex.raw("tasks_task_history", ["history_relation_id", "history_date", "status"])
    return features.unlogged_starts(features.population(ex), history)


def feat_employee_workload(spark: SparkSession, source: str) -> DataFrame:
    ex = as_extract(spark, source)
    tasks = ex.current("tasks_task", ["id", "position_id", "status", "start_date", "end_date",
                                      "derived_from_cross_department_assignment_id",
                                      "actual_start_date", "actual_end_date", "is_overdue",
                                      "weight", "is_planned", "department_id", "created_date"])
    pop = features.eligible_population(tasks)
    positions = ex.current("basedata_position", ["id", "user_id"])
    return features.with_employee_workload(pop, tasks, positions).select(
        "task_id", "employee_active_workload")


def feat_table(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The full point-in-time feature table, stored once for training and scoring."""
    return Training(spark, source, as_of).features


def check_population_runway(spark: SparkSession, source: str) -> DataFrame:
    return gates.population_runway(features.population(as_extract(spark, source)))


def ml_time_split(spark: SparkSession, source: str, as_of=None,
                  train_frac: float = 0.8) -> DataFrame:
    return model.time_split(Training(spark, source, as_of).features, train_frac)


def ml_one_hot(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    run = Training(spark, source, as_of)
    cats = run.design.state.categories
    return run.design.matrix.select("task_id", "split", *[f"startcat_{c}" for c in cats])


def ml_target_encode(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    run = Training(spark, source, as_of)
    g = run.design.state.global_rate
    return run.design.matrix.select("task_id", "split", "dept_historical_overdue_rate",
                                    F.lit(g).cast("double").alias("global_rate"))


def ml_prepare(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return Training(spark, source, as_of).design.matrix.select(
        "task_id", "split", "is_planned", "is_cross_department", "employee_active_workload",
        "task_weight", "label")


def ml_class_weights(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    run = Training(spark, source, as_of)
    m = run.design.matrix
    neg, pos = model.class_counts(m)
    train = m.filter(F.col("split") == F.lit("train"))
    return model.with_class_weights(train, neg, pos).select("task_id", "label", "sample_weight")


def ml_impute_by_group(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return model.impute_by_group(Training(spark, source, as_of).kept())


def ml_design_matrix(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return model.typed_matrix(Training(spark, source, as_of).design)


def check_no_leakage_features(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return gates.no_leakage_features(ml_design_matrix(spark, source, as_of))


def check_matrix_nulls(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    run = Training(spark, source, as_of)
    matrix = model.typed_matrix(run.design)
    return gates.matrix_nulls(matrix, run.design.state.feature_columns + ["label"])


def _with_group_keys(run: Training, rows: DataFrame) -> DataFrame:
    return model.with_group_keys(rows, run.extract.current("tasks_task", ["id", "major_activity_id"]),
                                 run.extract.current("basedata_position", ["id", "department_id"]))


def feat_group_history(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """How completion times varied in each task's department, and how often tasks of its activity
    were overdue, both learned from the train split."""
    run = Training(spark, source, as_of)
    keyed = write_table(_with_group_keys(run, run.kept()), "features_with_group_keys")
    return model.GroupHistory.learn(keyed).attach(keyed).select(
        "task_id", "split", *model.HISTORY_FEATURES)


def eda_start_status_counts(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    run = Training(spark, source, as_of)
    return explore.start_status_counts(run.features, model.time_split(run.features))


def eda_label_balance(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.label_balance(Training(spark, source, as_of).features)


def eda_unknown_start_causes(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.unknown_start_causes(Training(spark, source, as_of).features)


def eda_start_label_crosstab(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.start_label_crosstab(Training(spark, source, as_of).train_rows())


def eda_unknown_without_position(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return explore.unknown_without_position(Training(spark, source, as_of).train_rows())


class TrainedRun:
    """A fitted model with its design, test scores and where it was saved."""

    def __init__(self, run: Training, fitted, state: model.FittedState, scored: DataFrame,
                 path: str):
        self.run, self.model, self.state, self.scored, self.path = run, fitted, state, scored, path


def fit_design(d: model.Design):
    """Fit the model on the train rows of a design and score its test rows."""
    weighted = model.with_class_weights(d.matrix.filter(F.col("split") == F.lit("train")),
                                        d.state.negatives, d.state.positives)
    fitted = model.fit(weighted, d.state)
    return fitted, model.score(fitted, d.matrix.filter(F.col("split") == F.lit("test")), d.state)


def train_overdue_model(spark: SparkSession, source: str, as_of=None,
                        model_path: str | None = None) -> TrainedRun:
    run = Training(spark, source, as_of)
    d = run.design
    fitted, scored = fit_design(d)
    path = model_path or output_path(spark, "overdue_risk_model")
    model.save(fitted, d.rates, d.state, path)
    return TrainedRun(run, fitted, d.state, scored, path)


def test_scores(spark: SparkSession, source: str, as_of=None,
                model_path: str | None = None) -> DataFrame:
    """The labelled test tasks with their features as in the design matrix, `label` and the saved
    model's `predicted_proba`; without `model_path` a model is trained first."""
    if model_path is None:
        return train_overdue_model(spark, source, as_of).scored
    saved, run = model.load(spark, model_path), Training(spark, source, as_of)
    kept = run.kept()
    rows = kept.filter(F.col("split") == F.lit("test"))
    if saved.history:
        rows = saved.history.attach(_with_group_keys(run, rows))
    prepared = model.apply_saved(rows, saved, medians=model.split_medians(kept))
    return model.score(saved.model, prepared, saved.state)


def eval_model_threshold_report(spark: SparkSession, source: str, as_of=None,
                                thresholds: Sequence[float] = (0.1, 0.4, 0.6, 0.9),
                                model_path: str | None = None) -> DataFrame:
    """How flags of the trained model do on the test tasks, and how much review they make."""
    return metrics.threshold_report(test_scores(spark, source, as_of, model_path),
                                    sorted(set(thresholds)), score="predicted_proba")


def eval_model_error_rows(spark: SparkSession, source: str, as_of=None, threshold: float = 0.4,
                          model_path: str | None = None) -> DataFrame:
    """Every test task that the trained model gets wrong, with the features behind it.  The number
    of errors of each kind is stored as `model_error_counts`."""
    errors = write_table(error_rows(test_scores(spark, source, as_of, model_path), threshold),
                         "model_error_rows")
    write_table(errors.agg(*[F.count_if(F.col("error_kind") == F.lit(kind)).alias(f"{kind}s")
                             for kind in ("false_positive", "false_negative")]), "model_error_counts")
    return errors


def compare_simple_rules(spark: SparkSession, source: str, as_of=None, threshold: float = 0.4,
                         model_path: str | None = None) -> DataFrame:
    """Whether the trained model beats two rules that need no model: flag tasks without a known
    start a week after the planned one, and flag every task."""
    return metrics.compare_flags(test_scores(spark, source, as_of, model_path), {
        "model": F.col("predicted_proba") >= F.lit(float(threshold)),
        "not_started": F.col("started_late_cat") == F.lit("unknown"),
        "all": F.lit(True)})


def side_by_side(work: Callable, items: Sequence) -> list:
    """Results of `work` for each item, all at once: a fit waits for the driver most of the time."""
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(work, items))


def backtest_overdue_model(spark: SparkSession, source: str, as_of=None,
                           fractions: Sequence[float] = (0.5, 0.6, 0.7, 0.8),
                           threshold: float = 0.4) -> DataFrame:
    """Refit the model at successive cutoffs, each on all earlier tasks, and test it on those
    planned to start before the next cutoff."""
    feats = Training(spark, source, as_of).features
    cutoffs = [model.time_split_cutoff(feats, train_frac=f) for f in fractions]

    def fold(i: int) -> tuple:
        cutoff, until = cutoffs[i], [*cutoffs[1:], None][i]
        kept = model.kept_rows(feats, cutoff, until)
        d = model.design(kept, cutoff)
        d.matrix = write_table(d.matrix.select(*model.matrix_columns(d.state)), f"backtest_matrix_{i}")
        tests = d.matrix.filter(F.col("split") == F.lit("test")).agg(
            F.count(F.lit(1)), F.count_if(F.col("label") == F.lit(1))).first()
        row = (float(fractions[i]), cutoff, d.state.negatives + d.state.positives, *tests)
        if not d.state.negatives or not d.state.positives:
            return *row, None, None, None
        scored = write_table(fit_design(d)[1].select("task_id", "label", "predicted_proba"),
                             f"backtest_scores_{i}")
        auc = metrics.roc_auc(scored, score="predicted_proba").first()["roc_auc"]
        flags = metrics.at_thresholds(scored, [threshold], score="predicted_proba").first()
        return *row, auc, flags["precision"], flags["recall"]

    return spark.createDataFrame(
        side_by_side(fold, range(len(fractions))),
        "train_frac double, cutoff_date date, train_tasks long, test_tasks long, overdue_tasks long, "
        "roc_auc double, precision double, recall double")


def compare_history_features(spark: SparkSession, source: str, as_of=None,
                             model_path: str | None = None, threshold: float = 0.4) -> DataFrame:
    """Whether what is known of a task's department and activity improves the model.

    Fits it without and with `HISTORY_FEATURES` on the same train tasks.  The second model is saved
    with the values learned for them, ready for `score_open_tasks`.
    """
    run = Training(spark, source, as_of)
    keyed = write_table(_with_group_keys(run, run.kept()), "features_with_group_keys")
    history = model.GroupHistory.learn(keyed)
    extended = model.design(write_table(history.attach(keyed), "features_with_group_history"),
                            run.cutoff, model.HISTORY_FEATURES)
    extended.matrix = write_table(extended.matrix, "design_matrix_with_group_history")
    (_, base), (fitted, with_history) = side_by_side(fit_design, [run.design, extended])
    model.save(fitted, extended.rates, extended.state,
               model_path or output_path(spark, "overdue_risk_history_model"), history)
    out = None
    for name, scored in (("base", base), ("history", with_history)):
        scored = write_table(scored.select("task_id", "label", "predicted_proba"), f"test_scores_{name}")
        flags = metrics.confusion(scored, [threshold], score="predicted_proba")
        row = metrics.roc_auc(scored, score="predicted_proba").crossJoin(flags).select(
            F.lit(name).alias("feature_set"), (F.col("n_positive") + F.col("n_negative")).alias("test_tasks"),
            F.col("n_positive").alias("overdue_tasks"), "roc_auc", "false_positives", "false_negatives")
        out = row if out is None else out.unionByName(row)
    return write_table(out, "history_feature_comparison")


def overdue_risk_training(spark: SparkSession, source: str, as_of=None,
                          model_path: str | None = None,
                          thresholds: Sequence[float] = (0.1, 0.4, 0.6, 0.9)) -> DataFrame:
    """Train on the earlier 80% of eligible tasks and score the later ones.

    Saves the model with its fitted state and stores the test scores, the threshold report, the
    exact ROC-AUC and the feature importances as tables.
    """
    trained = train_overdue_model(spark, source, as_of, model_path)
    out = trained.scored.select(
        "task_id", F.col("label").cast("int").alias("actual_overdue"),
        F.col("predicted_proba").cast("double").alias("predicted_proba"),
        (F.col("predicted_proba") >= F.lit(0.5)).cast("int").alias("predicted_overdue"))
    stored = write_table(out, "overdue_risk_test_scores")
    scored = stored.select(F.col("actual_overdue").alias("label"),
                           F.col("predicted_proba").alias("score"))
    write_table(metrics.threshold_report(scored, thresholds), "overdue_risk_threshold_report")
    write_table(model.importances(trained.model, trained.state),
                "overdue_risk_feature_importances")
    auc = write_table(metrics.roc_auc(scored), "overdue_risk_roc_auc").first()
    log.info("test ROC-AUC %s over %s positives and %s negatives (model saved at %s)",
             auc["roc_auc"], auc["n_positive"], auc["n_negative"], trained.path)
    return stored


def ml_train_overdue_model(spark: SparkSession, source: str, as_of=None,
                           model_path: str | None = None) -> DataFrame:
    """Fit and save the model; returns a summary of the fit."""
    trained = train_overdue_model(spark, source, as_of, model_path)
    m = trained.run.design.matrix
    summary = m.agg(
        F.count_if(F.col("split") == F.lit("train")).alias("train_rows"),
        F.count_if(F.col("split") == F.lit("test")).alias("test_rows"))
    return summary.select(
        "train_rows", "test_rows",
        F.lit(trained.model.getNumTrees).alias("num_trees"),
        F.lit(trained.state.negatives / max(trained.state.positives, 1))
        .alias("positive_weight"),
        F.lit(trained.path).alias("model_path"))


def ml_feature_importances(spark: SparkSession, source: str, as_of=None,
                           model_path: str | None = None) -> DataFrame:
    if model_path:
        saved = model.load(spark, model_path)
        return model.importances(saved.model, saved.state)
    trained = train_overdue_model(spark, source, as_of)
    return model.importances(trained.model, trained.state)


def score_open_tasks(spark: SparkSession, source: str, as_of=None,
                     model_path: str | None = None, threshold: float = 0.4) -> DataFrame:
    """Score open tasks whose checkpoint has passed with a saved model (trained first when
    no `model_path` is given) and store the flagged list as a table."""
    as_of = resolve_as_of(as_of)
    if model_path is None:
        trained = train_overdue_model(spark, source, as_of)
        model_path, feats = trained.path, trained.run.features
    else:
        feats = Training(spark, source, as_of).features
    saved = model.load(spark, model_path)
    open_rows = feats.filter(F.col("status").isNotNull()
                             & (F.col("status") != F.lit(COMPLETED))
                             & (F.to_date(F.col("prediction_date")) <= F.lit(as_of)))
    if saved.history:
        open_rows = saved.history.attach(_with_group_keys(Training(spark, source, as_of), open_rows))
    prepared = model.apply_saved(open_rows, saved)
    scored = model.score(saved.model, prepared, saved.state, out_col="risk_score")
    out = scored.select("task_id", "prediction_date",
                        F.col("risk_score").cast("double").alias("risk_score"),
                        (F.col("risk_score") >= F.lit(float(threshold))).alias("flagged"))
    return write_table(out, "open_task_risk_scores")


def score_open_tasks_drift(spark: SparkSession, source: str, as_of=None,
                           model_path: str | None = None, threshold: float = 0.4) -> DataFrame:
    """Share of open tasks flagged as likely late, by department and week of their checkpoint."""
    scores = score_open_tasks(spark, source, as_of, model_path, threshold)
    extract = as_extract(spark, source)
    t = extract.current("tasks_task", ["id", "position_id"])
    org = organisation_links(extract).select("org_position_id", "department_name")
    named = (scores.join(t, scores["task_id"] == t["id"], "left")
             .join(org, F.col("position_id") == F.col("org_position_id"), "left"))
    week = F.date_trunc("week", "prediction_date").cast("date")
    counts = named.groupBy(week.alias("week_start"), "department_name").agg(
        F.count(F.lit(1)).alias("open_tasks"), F.count_if("flagged").alias("flagged_tasks"))
    return counts.withColumn("flagged_share", F.col("flagged_tasks") / F.col("open_tasks"))


def error_rows(scored: DataFrame, threshold: float = 0.4, score: str = "predicted_proba",
               label: str = "label") -> DataFrame:
    """Every false positive and false negative at `threshold` with its diagnostics."""
    flag = F.col(score) >= F.lit(float(threshold))
    kind = (F.when(flag & (F.col(label) == F.lit(0)), F.lit("false_positive"))
            .when(~flag & (F.col(label) == F.lit(1)), F.lit("false_negative")))
    return (scored.withColumn("error_kind", kind).filter(F.col("error_kind").isNotNull())
            .select("task_id", "error_kind", "started_late_cat",
                    F.col("planned_duration_days").cast("int"),
                    F.col("days_remaining_at_pred").cast("int"),
                    F.col("task_weight").cast("double"),
                    F.col("dept_historical_overdue_rate").cast("double"),
                    F.col("employee_active_workload").cast("long"),
                    F.col(score).cast("double").alias("predicted_proba")))


def error_samples(errors: DataFrame, n: int = 3) -> DataFrame:
    """The `n` rows with the smallest task_id of each error kind (distributed top-k)."""
    parts = [errors.filter(F.col("error_kind") == F.lit(k)).orderBy("task_id").limit(int(n))
             for k in ("false_positive", "false_negative")]
    return parts[0].unionByName(parts[1])

