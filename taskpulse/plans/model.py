"""Overdue-risk model: chronological split, train-only encodings, weighted boosted trees.

Only small fitted state reaches the driver: the split cutoff, the start categories seen
in training, the global overdue rate, the weight median and the two class counts.  The
per-department rates stay a DataFrame.  All of it is saved with the model so new open
tasks are scored with exactly the state the model was trained with.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.operators.joins import left_join_nonnull
from taskpulse.operators.ordered import exact_quantiles, running_totals
from taskpulse.plans.gates import LEAKAGE_COLUMNS

BASE_FEATURES = [
    "planned_duration_days", "days_remaining_at_pred", "task_weight", "is_planned",
    "is_cross_department", "num_revisions_before_pred", "dept_historical_overdue_rate",
    "employee_active_workload",
]

# Model hyperparameters: 100 trees of depth 3, learning rate 0.1, seed 42.
GBT_PARAMS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "seed": 42}

# Trees tell a feature's values apart by at most this many bins.  Of more train rows than
# `UNGROUPED_ROWS`, those alike in all bins and the label are fitted as one row with their weight.
BINS = 32
UNGROUPED_ROWS = 200_000


def time_split_cutoff(features: DataFrame, date_col: str = "planned_start_date",
                      train_frac: float = 0.8) -> dt.date | None:
    """The `date_col` value at zero-based sorted position floor(n * train_frac).

    Counted per distinct date, then accumulated over that small table (bounded by the
    calendar), so no task-level sort is needed.
    """
    if not 0.0 < train_frac < 1.0:
        raise ValueError("train_frac must lie strictly between 0 and 1")
    per_day = features.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    cum = per_day.withColumn("_cum", F.sum("_n").over(
        Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    total = features.count()
    index = int(total * train_frac)
    row = cum.filter(F.col("_cum") > F.lit(index)).agg(F.min(date_col).alias("c")).first()
    return row["c"] if row else None


def time_split(features: DataFrame, train_frac: float = 0.8,
               date_col: str = "planned_start_date") -> DataFrame:
    """task_id, planned_start_date, split ('train' before the cutoff, else 'test'), cutoff."""
    cutoff = time_split_cutoff(features, date_col, train_frac)
    is_train = F.col(date_col) < F.lit(cutoff) if cutoff is not None else F.lit(False)
    return features.select(
        "task_id", date_col,
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.lit(cutoff).cast("date").alias("cutoff_date"))


def kept_rows(features: DataFrame, cutoff: dt.date | None, until: dt.date | None = None) -> DataFrame:
    """Labelled tasks with their split: 'train' if planned to start before `cutoff`, else 'test'.
    Tasks planned to start at `until` or later are left out."""
    start = F.col("planned_start_date")
    rows = features.filter(F.col("calculated_overdue").isNotNull())
    if until is not None:
        rows = rows.filter(start < F.lit(until))
    is_train = start < F.lit(cutoff) if cutoff is not None else F.lit(False)
    return rows.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


@dataclass
class FittedState:
    """What training learned from the train split and scoring reuses."""

    categories: list[str] = field(default_factory=list)
    global_rate: float | None = None
    weight_median: float | None = None
    negatives: int = 0
    positives: int = 0
    feature_columns: list[str] = field(default_factory=list)
    cutoff_date: str | None = None
    history_fallbacks: list[float] = field(default_factory=list)
    bin_starts: dict[str, list[float]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FittedState:
        return cls(**json.loads(text))


HISTORY_FEATURES = ["dept_completion_days_var", "activity_overdue_rate"]
# Parts of the train rows that an activity's rate is learned from apart, and how many tasks of the
# average rate are added to each activity.
RATE_FOLDS, RATE_PRIOR = 5, 10


@dataclass
class GroupHistory:
    """How much completion times varied in each department, and how often tasks of each activity
    were overdue, with the values for groups that training has not seen."""

    departments: DataFrame
    activities: DataFrame
    variance: float
    rate: float

    @classmethod
    def learn(cls, keyed: DataFrame) -> GroupHistory:
        """Learn from the train rows of `with_group_keys`.

        A task takes the days from its start (the planned one, if none was recorded) to its recorded
        end.  The fallbacks are the same figures over all train rows, 0 where there are none.
        """
        train = keyed.filter(F.col("split") == F.lit("train"))
        days = F.datediff("actual_end_date", F.coalesce("actual_start_date", "planned_start_date"))
        late = F.col("calculated_overdue")
        spread = F.var_samp(days)
        known = train.agg(F.coalesce(spread, F.lit(0.0)),
                          F.coalesce(F.avg(late.cast("int")), F.lit(0.0))).first()
        fold = [rate_fold() == F.lit(i) for i in range(RATE_FOLDS)]
        return cls(train.filter("_department is not null").groupBy(F.col("_department").alias("_dk"))
                   .agg(spread.alias("_spread")),
                   train.filter("_activity is not null").groupBy(F.col("_activity").alias("_ak"))
                   .agg(F.array(*[F.count_if(f) for f in fold]).alias("_tasks"),
                        F.array(*[F.count_if(f & late) for f in fold]).alias("_late")), *known)

    def attach(self, keyed: DataFrame) -> DataFrame:
        """Add `HISTORY_FEATURES` to the rows of `with_group_keys`; every row gets both.

        A train row's rate leaves out its own fold.  Otherwise the feature would hold the row's own label,
        and the model would trust it far more than it can on new tasks.
        """
        rows = left_join_nonnull(keyed, self.departments, "_department", "_dk")
        rows = left_join_nonnull(rows, self.activities, "_activity", "_ak")

        def known(counts: str) -> Column:
            total = F.aggregate(counts, F.lit(0).cast("long"), lambda x, y: x + y)
            if "split" in keyed.columns:
                total = total - F.when(F.col("split") == F.lit("train"), F.get(counts, rate_fold())) \
                    .otherwise(F.lit(0))
            return F.coalesce(total, F.lit(0))

        rate = (known("_late") + F.lit(RATE_PRIOR * self.rate)) / (known("_tasks") + F.lit(RATE_PRIOR))
        return rows.withColumns({
            HISTORY_FEATURES[0]: F.coalesce("_spread", F.lit(self.variance)), HISTORY_FEATURES[1]: rate}) \
            .drop("_dk", "_spread", "_ak", "_late", "_tasks", "_department", "_activity")


def rate_fold() -> Column:
    return F.pmod(F.xxhash64("task_id"), F.lit(RATE_FOLDS)).cast("int")


def with_group_keys(rows: DataFrame, tasks: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each task's activity and the department of its position: `_activity`, `_department`."""
    p = positions.select(F.col("id").alias("_pid"), F.col("department_id").alias("_department"))
    t = tasks.select(F.col("id").alias("_tid"), F.col("major_activity_id").alias("_activity"))
    rows = left_join_nonnull(rows, p, "position_id", "_pid")
    return rows.join(t, rows["task_id"] == t["_tid"], "left").drop("_pid", "_tid")


def train_categories(kept: DataFrame, col: str = "started_late_cat") -> list[str]:
    rows = kept.filter(F.col("split") == F.lit("train")).select(col).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def one_hot(kept: DataFrame, categories: list[str], col: str = "started_late_cat",
            prefix: str = "startcat_") -> DataFrame:
    """One 0/1 column per category seen in training, alphabetical, none dropped."""
    return kept.select("*", *[(F.col(col) == F.lit(c)).cast("int").alias(f"{prefix}{c}")
                              for c in categories])


def department_rates(kept: DataFrame, key: str = "department_id") -> DataFrame:
    """Unsmoothed mean label per non-NULL key over the train split."""
    train = kept.filter(F.col("split") == F.lit("train"))
    return (train.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.avg(F.col("calculated_overdue").cast("int")).alias("_rate"))
            .withColumnRenamed(key, "_rate_key"))


def global_rate(kept: DataFrame) -> float | None:
    row = (kept.filter(F.col("split") == F.lit("train"))
           .agg(F.avg(F.col("calculated_overdue").cast("int")).alias("r")).first())
    return row["r"] if row else None


def target_encode(kept: DataFrame, rates: DataFrame, fallback: float | None,
                  key: str = "department_id",
                  out_col: str = "dept_historical_overdue_rate") -> DataFrame:
    """Attach each row's key rate, or the fallback when the key is NULL or unseen."""
    joined = left_join_nonnull(kept, rates, key, "_rate_key")
    return joined.withColumn(out_col, F.coalesce(F.col("_rate"),
                                                 F.lit(fallback).cast("double"))) \
        .drop("_rate_key", "_rate")


def split_medians(kept: DataFrame, value: str = "task_weight") -> DataFrame:
    """Exact median of non-NULL `value` per split."""
    return exact_quantiles(kept, value, [0.5], group="split", names=["_median"])


def prepare(kept: DataFrame, medians: DataFrame | None = None,
            weight_median: float | None = None) -> DataFrame:
    """Flags to integers, missing workload to 0, missing weight to a median.

    With `medians` (one row per split) each split is filled with its own median; with
    `weight_median` every row uses that one value (the saved training median).
    """
    out = kept
    if medians is not None:
        m = medians.withColumnRenamed("split", "_msplit")
        out = out.join(F.broadcast(m), out["split"] == m["_msplit"], "left").drop("_msplit")
        fill = F.col("_median")
    else:
        fill = F.lit(weight_median).cast("double")
    out = out.withColumns({
        "is_planned": F.coalesce(F.col("is_planned").cast("int"), F.lit(0)),
        "is_cross_department": F.col("is_cross_department").cast("int"),
        "employee_active_workload": F.coalesce(F.col("employee_active_workload"),
                                               F.lit(0)).cast("long"),
        "task_weight": F.coalesce(F.col("task_weight").cast("double"), fill),
    })
    if "calculated_overdue" in out.columns:
        out = out.withColumn("label", F.col("calculated_overdue").cast("int"))
    return out.drop("_median") if medians is not None else out


def class_counts(prepared: DataFrame) -> tuple[int, int]:
    row = (prepared.filter(F.col("split") == F.lit("train"))
           .agg(F.count_if(F.col("label") == F.lit(0)).alias("neg"),
                F.count_if(F.col("label") == F.lit(1)).alias("pos")).first())
    return int(row["neg"]), int(row["pos"])


def with_class_weights(prepared: DataFrame, negatives: int, positives: int) -> DataFrame:
    """sample_weight: negatives / positives for label 1, 1.0 for label 0."""
    if negatives == 0 or positives == 0:
        raise ValueError(
            f"training split needs both labels (negatives={negatives}, positives={positives})")
    return prepared.withColumn(
        "sample_weight", F.when(F.col("label") == F.lit(1),
                                F.lit(negatives / positives)).otherwise(F.lit(1.0)))


def feature_columns(categories: list[str], extra: Sequence[str] = (),
                    prefix: str = "startcat_") -> list[str]:
    cols = BASE_FEATURES + [f"{prefix}{c}" for c in categories] + list(extra)
    leaked = [c for c in cols if c in LEAKAGE_COLUMNS]
    if leaked:
        raise ValueError(f"leakage columns among model features: {leaked}")
    return cols


@dataclass
class Design:
    """The prepared design matrix with the state fitted on its train split."""

    matrix: DataFrame
    rates: DataFrame
    state: FittedState


def design(kept: DataFrame, cutoff: dt.date | None, extra: Sequence[str] = ()) -> Design:
    """The rows of `kept_rows` with every encoding fitted on train only.  `extra` names further
    columns of `kept` to use as features."""
    # One pass for the scalars fitted on train: start categories (a handful of values),
    # the global overdue rate and the class counts.
    train = F.col("split") == F.lit("train")
    label = F.col("calculated_overdue")
    summary = kept.agg(
        F.collect_set(F.when(train, F.col("started_late_cat"))).alias("cats"),
        F.avg(F.when(train, label.cast("int"))).alias("g"),
        F.count_if(train & ~label).alias("neg"), F.count_if(train & label).alias("pos")).first()
    cats = sorted(summary["cats"])
    g = summary["g"]
    rates = department_rates(kept)
    # One row a split, computed once for the matrix and the state.
    medians = split_medians(kept)
    medians = kept.sparkSession.createDataFrame(medians.collect(), medians.schema)
    enc = one_hot(kept, cats)
    enc = target_encode(enc, rates, g)
    prepared = prepare(enc, medians=medians)
    train_median = medians.filter(F.col("split") == F.lit("train")).agg(F.max("_median")).first()[0]
    state = FittedState(categories=cats, global_rate=g, weight_median=train_median,
                        negatives=int(summary["neg"]), positives=int(summary["pos"]),
                        feature_columns=feature_columns(cats, extra),
                        cutoff_date=str(cutoff) if cutoff else None)
    return Design(prepared, rates, state)


def matrix_columns(state: FittedState) -> list[str]:
    return ["task_id", "split"] + state.feature_columns + ["label"]


def typed_matrix(d: Design) -> DataFrame:
    """task_id, split, the features in model order and the label."""
    m = d.matrix
    typed = {
        "planned_duration_days": "int", "days_remaining_at_pred": "int", "task_weight": "double",
        "is_planned": "int", "is_cross_department": "int", "num_revisions_before_pred": "long",
        "dept_historical_overdue_rate": "double", "employee_active_workload": "long",
    }
    cols = [F.col(c).cast(typed[c]).alias(c) if c in typed else F.col(c)
            for c in matrix_columns(d.state)]
    return m.select(*cols)


def bin_starts(train: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """The smallest value of each bin of each column: a bin for every value where there are at most
    `BINS`, otherwise bins of about equally many rows."""
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value"))
                                for i, c in enumerate(columns)]))
    per = (train.select(value.alias("v")).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("value").isNotNull() & ~F.isnan("value")))
    below = running_totals(per, "value", ["n"], group="column").join(
        per.groupBy("column").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values")), "column")
    number = F.when(F.col("values") > BINS, F.floor((F.col("cum_n") - F.col("n")) * BINS / F.col("rows"))) \
        .otherwise(F.col("value"))
    found: dict[str, list[float]] = {c: [] for c in columns}
    for row in below.groupBy("column", number).agg(F.min("value").alias("start")).collect():
        found[columns[row["column"]]].append(row["start"])
    return {c: sorted(starts) for c, starts in found.items()}


def with_features(rows: DataFrame, state: FittedState, out_col: str) -> DataFrame:
    """Add the vector that the trees read: the features, or their bins if the model was fitted on bins."""
    columns = state.feature_columns
    if state.bin_starts:
        columns = [f"_bin_{c}" for c in state.feature_columns]
        rows = Bucketizer(
            inputCols=state.feature_columns, outputCols=columns, handleInvalid="keep",
            splitsArray=[[-math.inf, *(state.bin_starts[c] or [0.0]), math.inf] for c in state.feature_columns],
        ).transform(rows)
        # A cast drops the mark as categories: bins have an order.
        rows = rows.withColumns({c: F.col(c).cast("int") for c in columns})
    out = VectorAssembler(inputCols=columns, outputCol=out_col, handleInvalid="keep").transform(rows)
    return out.drop(*columns) if state.bin_starts else out


def fit(train: DataFrame, state: FittedState) -> GBTClassificationModel:
    """Weighted gradient-boosted trees on the train rows.

    Every level of every tree is a pass over the rows.  Trees can't tell rows apart that are alike in
    all bins, so many rows are grouped by these first; there are far fewer groups, and their number
    hardly grows with the rows.  The bins are kept in `state`, for scoring.

    Split candidates come from a sample that depends on where rows lie, so they are dealt out by
    task or group first: the same rows always give the same model.
    """
    parts = train.sparkSession.sparkContext.defaultParallelism
    if state.negatives + state.positives > UNGROUPED_ROWS:
        state.bin_starts = bin_starts(train, state.feature_columns)
        keys = ["features", "label"]
        data = (with_features(train, state, "features").groupBy(*keys, "sample_weight").count()
                .withColumn("sample_weight", F.col("sample_weight") * F.col("count"))
                .repartition(parts, *keys).sortWithinPartitions(*keys))
    else:
        state.bin_starts = {}
        train = train.repartition(parts, "task_id").sortWithinPartitions("task_id")
        data = with_features(train, state, "features")
    data = data.select("features", "label", "sample_weight")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The boosting state is checkpointed every 20 rounds, so a lost executor never
        # replays more than 20 rounds of lineage.  (Caching node ids does not pay off for
        # trees of depth 3.)
        gbt = GBTClassifier(featuresCol="features", labelCol="label",
                            weightCol="sample_weight", checkpointInterval=20, **GBT_PARAMS)
        return gbt.fit(data)
    finally:
        data.unpersist()


def score(model: GBTClassificationModel, rows: DataFrame, state: FittedState,
          out_col: str = "predicted_proba") -> DataFrame:
    """Probability of overdue for each row."""
    scored = model.setFeaturesCol("_features").transform(with_features(rows, state, "_features"))
    return (scored.withColumn(out_col, vector_to_array("probability")[1])
            .drop("_features", "rawPrediction", "probability", "prediction"))


def importances(model: GBTClassificationModel, state: FittedState) -> DataFrame:
    """Named impurity importances (shares of the total), ranked; ties by name."""
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray().tolist()
    total = sum(values)
    shares = [v / total if total > 0 else 0.0 for v in values]
    ranked = sorted(zip(state.feature_columns, shares), key=lambda x: (-x[1], x[0]))
    rows = [(name, float(share), i + 1) for i, (name, share) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def save(model: GBTClassificationModel, rates: DataFrame, state: FittedState, path: str,
         history: GroupHistory | None = None) -> None:
    """Save the model with its fitted encodings, rates and medians under `path`."""
    spark = rates.sparkSession
    model.write().overwrite().save(f"{path}/model")
    rates.write.mode("overwrite").parquet(f"{path}/department_rates")
    if history:
        state = replace(state, history_fallbacks=[history.variance, history.rate])
        history.departments.write.mode("overwrite").parquet(f"{path}/department_variances")
        history.activities.write.mode("overwrite").parquet(f"{path}/activity_rates")
    spark.createDataFrame([(state.to_json(),)], "state string").coalesce(1) \
        .write.mode("overwrite").json(f"{path}/state")


@dataclass
class SavedModel:
    model: GBTClassificationModel
    rates: DataFrame
    state: FittedState
    history: GroupHistory | None = None


def load(spark: SparkSession, path: str) -> SavedModel:
    model = GBTClassificationModel.load(f"{path}/model")
    rates = spark.read.parquet(f"{path}/department_rates")
    state = FittedState.from_json(spark.read.json(f"{path}/state").first()["state"])
    history = GroupHistory(
        spark.read.parquet(f"{path}/department_variances"), spark.read.parquet(f"{path}/activity_rates"),
        *state.history_fallbacks) if state.history_fallbacks else None
    return SavedModel(model, rates, state, history)


def apply_saved(rows: DataFrame, saved: SavedModel, medians: DataFrame | None = None) -> DataFrame:
    """Encode new rows with the saved state (never refitted).  Missing weights get the saved training
    median, or that of their split if `medians` has one for each."""
    enc = one_hot(rows, saved.state.categories)
    enc = target_encode(enc, saved.rates, saved.state.global_rate)
    return prepare(enc, medians=medians, weight_median=saved.state.weight_median)


def impute_by_group(kept: DataFrame, key: str = "department_id",
                    value: str = "task_weight") -> DataFrame:
    """Fill missing weights with the train median of the row's department, else the
    median over all train rows."""
    train = kept.filter(F.col("split") == F.lit("train"))
    per_group = (exact_quantiles(train.filter(F.col(key).isNotNull()), value, [0.5],
                                 group=key, names=["_gmed"])
                 .withColumnRenamed(key, "_gkey"))
    overall = exact_quantiles(train, value, [0.5], names=["_all"]).first()["_all"]
    joined = left_join_nonnull(kept, per_group, key, "_gkey")
    filled = F.coalesce(F.col(value).cast("double"), F.col("_gmed"),
                        F.lit(overall).cast("double"))
    return joined.select("task_id", "split", filled.alias("task_weight_filled"))
