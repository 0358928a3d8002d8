"""Exact classifier metrics for any number of groups at once.

Scored rows are first aggregated into *score counts*: one row per group and distinct ``score``, with
its ``positives`` and ``negatives``. Tied scores are combined before the shuffle, and every metric
is derived from these counts and their running totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    try_divide,
    when,
)

from riskloom.domain import DECISION_THRESHOLD
from riskloom.functions.scalars import null_to_false
from riskloom.operators.running import (
    WindowMeasure,
    group_sum,
    row_number,
    running_sum,
    with_running_aggregates,
)
from riskloom.staging import Counted, count_table, semi_join, checkpoint_and_count

# The resolution of `count_by_score_bin`, in bins per unit of log-odds.
BINS_PER_LOG_ODDS = 512


def select_valid_scores(scored_rows: DataFrame) -> DataFrame:
    """Keep rows with a binary outcome and a valid probability, renamed to ``label`` and ``score``."""
    valid_rows = scored_rows.filter(
        col("y_true").isin(0, 1) & col("y_prob").between(0.0, 1.0)
    )
    return valid_rows.withColumnsRenamed({"y_true": "label", "y_prob": "score"})


def count_by_score(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str = "score",
    label_col: str = "label",
    **extra_conditions: Column,
) -> DataFrame:
    """Count the positives, negatives and any ``extra_conditions`` per group and score."""
    conditions = {
        "positives": col(label_col) == 1,
        "negatives": col(label_col) == 0,
        **extra_conditions,
    }
    return df.groupBy(*keys, col(score_col).alias("score")).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def sum_at_or_above_threshold(
    count_col: str, threshold: Column | float = DECISION_THRESHOLD
) -> Column:
    """Return an aggregate expression that sums ``count_col`` over scores at or above the threshold."""
    return F.sum(when(col("score") >= threshold, col(count_col)).otherwise(0))


def compute_classifier_metrics(
    score_counts: DataFrame | Counted,
    keys: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group with its counts, rates, ranking metrics and any extra ``aggregates``.

    Undefined metrics are null, except ``f1``, which defaults to 0. ``average_precision`` requires at
    least one positive. ``pr_auc`` has the same value but, like ``roc_auc``, requires both classes.
    """
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    support = positives + negatives
    sums = (
        _with_cumulative_counts(score_counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            sum_at_or_above_threshold("positives", threshold).alias("tp"),
            sum_at_or_above_threshold("negatives", threshold).alias("fp"),
            F.sum(positives * (tp / (tp + fp))).alias("_precisions"),
            F.sum(negatives * (tp - positives / 2)).alias("_ordered_pairs"),
            F.sum(
                positives * (1 - score) * (1 - score) + negatives * score * score
            ).alias("_errors"),
            F.sum(support * score).alias("_scores"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    recall = try_divide(tp, positives)
    specificity = try_divide(tn, negatives)
    average_precision = try_divide("_precisions", positives)
    confusion_counts = sums.withColumns({"fn": positives - tp, "tn": negatives - fp})
    return confusion_counts.withColumns(
        {
            "support": support,
            "precision": try_divide(tp, tp + fp),
            "recall": recall,
            "false_positive_rate": try_divide(fp, negatives),
            "f1": coalesce(try_divide(2 * tp, 2 * tp + fp + fn), lit(0.0)),
            "balanced_accuracy": coalesce(
                (recall + specificity) / 2, recall, specificity
            ),
            "average_precision": average_precision,
            "pr_auc": when(negatives > 0, average_precision),
            "roc_auc": try_divide(
                "_ordered_pairs", positives.cast("double") * negatives
            ),
            "brier_score": try_divide("_errors", support),
            "mean_score": try_divide("_scores", support),
        }
    ).drop("_precisions", "_ordered_pairs", "_errors", "_scores")


def fill_undefined_rates(metrics: DataFrame) -> DataFrame:
    """Report precision and recall as 0 where they are undefined, as leaderboards do."""
    return metrics.fillna(0.0, ["precision", "recall"])


def compute_curve_points(
    score_counts: DataFrame | Counted, keys: Sequence[str]
) -> DataFrame:
    """Return every point on each group's ROC and precision-recall curves, numbered by descending score."""
    points = _with_cumulative_counts(
        score_counts,
        keys,
        point_no=row_number(),
        all_positives=group_sum(col("positives")),
        all_negatives=group_sum(col("negatives")),
    )
    tp, fp = col("tp"), col("fp")
    return points.select(
        *keys,
        "point_no",
        col("score").alias("threshold"),
        tp,
        fp,
        (tp / (tp + fp)).alias("precision"),
        try_divide(tp, "all_positives").alias("recall"),
        try_divide(fp, "all_negatives").alias("false_positive_rate"),
    )


def highest_threshold_with_recall(
    score_counts: DataFrame, keys: Sequence[str], min_recall: float
) -> DataFrame:
    """Return each group's highest ``threshold`` that meets ``min_recall``, with its recall and precision."""
    candidates = compute_curve_points(score_counts, keys).filter(
        col("recall") >= min_recall
    )
    return candidates.groupBy(*keys).agg(
        F.max("threshold").alias("threshold"),
        *(max_by(rate, "threshold").alias(rate) for rate in ("recall", "precision")),
    )


def count_by_score_bin(
    df: DataFrame, keys: Sequence[str], max_roc_error: float, max_pr_error: float
) -> Counted:
    """Return binned score counts that keep ``roc_auc`` and ``pr_auc`` within the given error bounds.

    The first scan builds a bounded-size histogram, which also gives the worst-case error: only the
    ordering within bins that hold multiple distinct scores is unknown. If scores are too tightly
    clustered to meet the bounds, a second scan computes exact counts for the over-budget bins only.
    """
    score = col("score")
    # Log-odds are null for scores of 0 and 1, so bin those beyond the log-odds of any other double.
    log_odds = coalesce(log(score) - log1p(-score), (score - 0.5) * 2000)
    binned = df.withColumn("bin", floor(log_odds * BINS_PER_LOG_ODDS))
    histogram = binned.groupBy(*keys, "bin").agg(
        F.min(score).alias("score"),
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    bins = checkpoint_and_count(
        _flag_bins_over_error_budget(histogram, keys, max_roc_error, max_pr_error)
    )
    bins_within_budget = bins.rows.filter("NOT doubtful").select(
        *keys, "score", "positives", "negatives"
    )
    bins_over_budget = count_table(bins.rows.filter("doubtful"))
    if not bins_over_budget.size:
        return Counted(bins_within_budget, bins.size)
    rows_to_recount = semi_join(binned, bins_over_budget, *keys, "bin")
    return checkpoint_and_count(
        bins_within_budget.unionByName(count_by_score(rows_to_recount, keys))
    )


def _flag_bins_over_error_budget(
    histogram: DataFrame, keys: Sequence[str], max_roc_error: float, max_pr_error: float
) -> DataFrame:
    """Flag a bin as ``doubtful`` if its group exceeds an error budget and the bin exceeds its equal share."""
    group_window = Window.partitionBy(*keys)
    positives = col("positives")
    negatives = col("negatives")
    mixed = col("mixed")
    tp, fp = (
        F.sum(count).over(group_window.orderBy(desc("bin")))
        for count in (positives, negatives)
    )
    positive_share, negative_share = (
        try_divide(n, F.sum(n).over(group_window)) for n in (positives, negatives)
    )

    precision = tp / (tp + fp)
    max_precision = try_divide(tp, tp + fp - negatives)
    min_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    errors = histogram.withColumns(
        {
            "roc_error": when(mixed, positive_share * negative_share / 2),
            "pr_error": when(
                mixed,
                positive_share
                * greatest(max_precision - precision, precision - min_precision),
            ),
        }
    )

    def exceeds_budget(error: str, budget: float) -> Column:
        return (F.sum(error).over(group_window) > budget) & (
            col(error) * F.count(error).over(group_window) > budget
        )

    is_over_budget = exceeds_budget("roc_error", max_roc_error) | exceeds_budget(
        "pr_error", max_pr_error
    )
    return errors.withColumn("doubtful", null_to_false(is_over_budget))


def _with_cumulative_counts(
    score_counts: DataFrame | Counted, keys: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add ``tp`` and ``fp``: the number of positives and negatives at or above each score."""
    return with_running_aggregates(
        score_counts,
        keys,
        [-col("score")],
        tp=running_sum(col("positives")),
        fp=running_sum(col("negatives")),
        **measures,
    )
