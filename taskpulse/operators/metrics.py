"""Binary classification metrics over a frame of labels (0/1) and scores.

Everything is computed with aggregates: confusion matrices for several thresholds in a
single pass, and exact ROC-AUC and average precision from per-score counts with
distributed running totals (no binning, ties handled exactly).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import ratio_half_up
from taskpulse.operators.ordered import exact_quantiles, running_totals


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion(scored: DataFrame, thresholds: Sequence[float], label: str = "label",
              score: str = "score") -> DataFrame:
    """One row per threshold: TP, FP, FN, TN, flagging rows with score >= threshold."""
    pos = F.col(label) == F.lit(1)
    neg = F.col(label) == F.lit(0)
    aggs = []
    for i, t in enumerate(thresholds):
        flag = F.col(score) >= F.lit(float(t))
        aggs += [F.count_if(flag & pos).alias(f"tp{i}"), F.count_if(flag & neg).alias(f"fp{i}"),
                 F.count_if(~flag & pos).alias(f"fn{i}"), F.count_if(~flag & neg).alias(f"tn{i}")]
    counts = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"),
                 F.col(f"tp{i}").cast("long").alias("true_positives"),
                 F.col(f"fp{i}").cast("long").alias("false_positives"),
                 F.col(f"fn{i}").cast("long").alias("false_negatives"),
                 F.col(f"tn{i}").cast("long").alias("true_negatives"))
        for i, t in enumerate(thresholds)]))
    return counts.select(rows.alias("r")).select("r.*")


def at_thresholds(scored: DataFrame, thresholds: Sequence[float] = (0.4, 0.6),
                  label: str = "label", score: str = "score") -> DataFrame:
    """Confusion matrix with unrounded precision, recall and F1 (0 on a zero denominator)."""
    c = confusion(scored, thresholds, label, score)
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return c.select(
        "*", _safe_ratio(tp, tp + fp).alias("precision"), _safe_ratio(tp, tp + fn).alias("recall"),
        _safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"))


def threshold_report(scored: DataFrame, thresholds: Sequence[float] = (0.1, 0.4, 0.6, 0.9),
                     label: str = "label", score: str = "score") -> DataFrame:
    """Per threshold: precision, recall, F1, accuracy (3 places, half up) and workloads."""
    c = confusion(scored, thresholds, label, score)
    tp, fp = F.col("true_positives"), F.col("false_positives")
    fn, tn = F.col("false_negatives"), F.col("true_negatives")

    def r3(num, den):
        return F.coalesce(ratio_half_up(num, den, places=3, scale=1), F.lit(0.0))

    return c.select(
        "threshold", r3(tp, tp + fp).alias("precision"), r3(tp, tp + fn).alias("recall"),
        r3(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
        r3(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        tp.alias("correctly_flagged_overdue"), fn.alias("missed_overdue"),
        fp.alias("on_time_flagged_incorrectly"), (tp + fp).alias("review_workload"))


def compare_flags(rows: DataFrame, rules: dict[str, Column], label: str = "label") -> DataFrame:
    """One row per named rule: how many rows it flags and how well these match the label.  All rules
    are counted in one pass."""
    late = F.col(label) == F.lit(1)
    counts = rows.agg(F.count(F.lit(1)).alias("test_tasks"), F.count_if(late).alias("overdue_tasks"), *[
        F.struct(F.lit(name).alias("rule"), F.count_if(flag).alias("flagged_tasks"),
                 F.count_if(flag & late).alias("caught_overdue")).alias(f"_{i}")
        for i, (name, flag) in enumerate(rules.items())])
    each = F.explode(F.array(*[f"_{i}" for i in range(len(rules))])).alias("r")
    total, overdue = F.col("test_tasks"), F.col("overdue_tasks")
    flagged, caught = F.col("flagged_tasks"), F.col("caught_overdue")
    right = caught + (total - overdue) - (flagged - caught)
    return counts.select("test_tasks", "overdue_tasks", each).select(
        "r.rule", "test_tasks", "overdue_tasks", "r.flagged_tasks", "r.caught_overdue").select(
        "*", _safe_ratio(caught, flagged).alias("precision"),
        _safe_ratio(caught, overdue).alias("recall"), _safe_ratio(right, total).alias("accuracy"))


def class_report(scored: DataFrame, threshold: float = 0.5, label: str = "label",
                 score: str = "score") -> DataFrame:
    """Per class 0 and 1: precision, recall, F1 and support."""
    c = confusion(scored, [threshold], label, score)
    tp, fp = F.col("true_positives"), F.col("false_positives")
    fn, tn = F.col("false_negatives"), F.col("true_negatives")
    rows = F.explode(F.array(
        F.struct(F.lit(0).alias("class"), _safe_ratio(tn, tn + fn).alias("precision"),
                 _safe_ratio(tn, tn + fp).alias("recall"),
                 _safe_ratio(F.lit(2) * tn, F.lit(2) * tn + fn + fp).alias("f1"),
                 (tn + fp).alias("support")),
        F.struct(F.lit(1).alias("class"), _safe_ratio(tp, tp + fp).alias("precision"),
                 _safe_ratio(tp, tp + fn).alias("recall"),
                 _safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
                 (tp + fn).alias("support"))))
    return c.select(rows.alias("r")).select("r.*")


def _per_score(scored: DataFrame, label: str, score: str) -> DataFrame:
    return (scored.groupBy(F.col(score).alias("_s"))
            .agg(F.count_if(F.col(label) == F.lit(1)).cast("long").alias("_pos"),
                 F.count_if(F.col(label) == F.lit(0)).cast("long").alias("_neg")))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ranked
    correctly, ties counting one half.  NULL when a class is empty."""
    per = _per_score(scored, label, score)
    cum = running_totals(per, "_s", ["_neg"])
    # Negatives strictly below each score, times positives at it, plus half the ties.
    terms = cum.select(
        (F.col("_pos").cast("decimal(38,0)")
         * (F.col("cum__neg") - F.col("_neg")).cast("decimal(38,0)")).alias("_below"),
        (F.col("_pos").cast("decimal(38,0)") * F.col("_neg").cast("decimal(38,0)")).alias("_tie"),
        "_pos", "_neg")
    agg = terms.agg(F.sum("_pos").alias("n_positive"), F.sum("_neg").alias("n_negative"),
                    F.sum("_below").alias("_b"), F.sum("_tie").alias("_t"))
    p = F.coalesce(F.col("n_positive"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("n_negative"), F.lit(0)).cast("long")
    auc = ((F.lit(2) * F.col("_b") + F.col("_t")).cast("double")
           / (F.lit(2.0) * p.cast("double") * n.cast("double")))
    return agg.select(p.alias("n_positive"), n.alias("n_negative"),
                      F.when((p > 0) & (n > 0), auc).alias("roc_auc"))


def average_precision(scored: DataFrame, label: str = "label",
                      score: str = "score") -> DataFrame:
    """Step-wise average precision: sum over distinct score thresholds, highest first, of
    the recall gained times the precision there.  NULL when no row is positive."""
    per = _per_score(scored, label, score)
    cum = running_totals(per, "_s", ["_pos", "_neg"], descending=True)
    terms = cum.select(
        "_pos",
        (F.col("_pos").cast("double") * F.col("cum__pos").cast("double")
         / (F.col("cum__pos") + F.col("cum__neg")).cast("double")).alias("_term"))
    agg = terms.agg(F.sum("_pos").alias("_p"), F.sum("_term").alias("_t"))
    p = F.coalesce(F.col("_p"), F.lit(0)).cast("long")
    return agg.select(p.alias("n_positive"),
                      F.when(p > 0, F.col("_t") / p.cast("double")).alias("average_precision"))


def score_summary(scored: DataFrame, score: str = "score") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of scores."""
    basic = scored.agg(F.count(F.col(score)).alias("n"), F.avg(score).alias("mean"),
                       F.stddev_samp(score).alias("std"), F.min(score).alias("min"),
                       F.max(score).alias("max"))
    quart = exact_quantiles(scored, score, [0.25, 0.5, 0.75])
    std = F.when(F.col("n") >= 2, F.col("std"))
    joined = basic.withColumn("_k", F.lit(1)).join(quart.withColumn("_k", F.lit(1)), "_k", "left")
    return joined.select(F.col("n").cast("long").alias("n"), "mean", std.alias("std"),
                         F.col("min").cast("double").alias("min"), "q25", "q50", "q75",
                         F.col("max").cast("double").alias("max"))


def score_quartiles_approx(scored: DataFrame, score: str = "score",
                           accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a single-pass sketch; each is a score present in the data whose rank
    is within n / accuracy of the exact one."""
    q = F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy)
    agg = scored.agg(F.count(F.col(score)).alias("n"), q.alias("_q"))
    return agg.select(F.col("n").cast("long").alias("n"),
                      F.col("_q")[0].cast("double").alias("q25"),
                      F.col("_q")[1].cast("double").alias("q50"),
                      F.col("_q")[2].cast("double").alias("q75"))


def uncertain_band(scored: DataFrame, lo: float = 0.4, hi: float = 0.6,
                   score: str = "score") -> DataFrame:
    s = F.col(score)
    return scored.agg(F.count_if((s >= F.lit(float(lo))) & (s <= F.lit(float(hi))))
                      .alias("in_band"), F.count(F.lit(1)).alias("total"))
