"""Compare candidate models using their stored scores on held-out records.

Only valid scores are used: those between 0 and 1 with a label of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from riskloom.functions.risk import predicted_class, risk_outputs, served_risk
from riskloom.functions.scalars import null_to_false
from riskloom.operators import calibration, fairness
from riskloom.operators.leaderboard import (
    MODEL_SPLIT,
    model_rank,
    pr_auc_on,
    split_metrics,
)
from riskloom.operators.metrics import (
    compute_classifier_metrics,
    count_by_score_bin,
    compute_curve_points,
    highest_threshold_with_recall,
    count_by_score,
    select_valid_scores,
)
from riskloom.sources.run_reports import (
    BASELINE_MODEL,
    CONFUSION_COUNTS,
    DEFAULT_BASELINE_PR_AUC,
)
from riskloom.sources.tables import read_table, read_valid_profiles
from riskloom.staging import broadcast_if_small, checkpoint_and_count


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification, ranking and calibration metrics for each candidate.

    Returns one row per model and split with the confusion counts and rates at the decision threshold,
    exact average precision and ROC AUC, and the Brier score. Undefined rates are 0; the ranking
    metrics are null unless both classes are present.
    """
    return split_metrics(_scores(spark, data_dir), "score", "label").select(
        *MODEL_SPLIT,
        "n_rows",
        *CONFUSION_COUNTS,
        "precision",
        "recall",
        "f1",
        "balanced_accuracy",
        "pr_auc",
        "roc_auc",
        "brier_score",
    )


def approx_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    max_roc_error: float = 0.002,
    max_pr_error: float = 0.01,
) -> DataFrame:
    """Approximate average precision and ROC AUC from a histogram, avoiding a full sort of the scores.

    Returns one row per model and split. All scores are used, and the two metrics are guaranteed to be
    within ``max_pr_error`` and ``max_roc_error`` of their exact values.
    """
    histogram_df = count_by_score_bin(
        _scores(spark, data_dir), MODEL_SPLIT, max_roc_error, max_pr_error
    )
    return compute_classifier_metrics(histogram_df, MODEL_SPLIT).select(
        *MODEL_SPLIT, col("support").alias("n_rows"), "positives", "roc_auc", "pr_auc"
    )


def leaderboard_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates by PR AUC and flag those that meet or exceed the baseline.

    Returns one row per model. Ranking uses only validation scores, so the test split remains an
    unbiased comparison against the logistic regression baseline.
    """
    metrics_df = split_metrics(_scores(spark, data_dir), "score", "label")
    models_df = metrics_df.groupBy("model_name").agg(
        pr_auc_on("val").alias("val_pr_auc"), pr_auc_on("test").alias("test_pr_auc")
    )
    model_name = col("model_name")
    test_pr_auc = col("test_pr_auc")
    rank = model_rank(col("val_pr_auc"), model_name)
    measured_baseline = F.max(when(model_name == BASELINE_MODEL, test_pr_auc)).over(
        Window.partitionBy()
    )
    baseline_pr_auc = coalesce(measured_baseline, lit(DEFAULT_BASELINE_PR_AUC))
    return models_df.withColumns(
        {
            "model_rank": rank,
            "is_winner": rank == 1,
            "baseline_pr_auc": baseline_pr_auc,
            "meets_baseline": null_to_false(
                F.round(test_pr_auc - baseline_pr_auc, 12) >= 0
            ),
        }
    )


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves over all thresholds.

    Returns one row per model, split and distinct score, representing a point on both curves.
    The points are not downsampled.
    """
    return compute_curve_points(
        count_by_score(_scores(spark, data_dir), MODEL_SPLIT), MODEL_SPLIT
    )


def recall_threshold_choice(
    spark: SparkSession, data_dir: str, min_recall: float = 0.88
) -> DataFrame:
    """Select each model's highest threshold that meets ``min_recall``, to minimize false positives.

    The threshold is selected on validation scores only. Returns one row per model with the threshold
    and its validation and test metrics.
    """
    val_counts_df = count_by_score(_scores(spark, data_dir, "val"), ["model_name"])
    thresholds = checkpoint_and_count(
        highest_threshold_with_recall(val_counts_df, ["model_name"], min_recall)
    )
    is_flagged = col("score") >= col("threshold")
    is_positive = col("label") == 1
    tp = count_if(is_flagged & is_positive)
    fp = count_if(is_flagged & ~is_positive)
    test_scores_df = _scores(spark, data_dir, "test").join(
        broadcast_if_small(thresholds), "model_name"
    )
    test_metrics_df = test_scores_df.groupBy("model_name").agg(
        (tp + fp).alias("test_flagged"),
        try_divide(tp, count_if(is_positive)).alias("test_recall"),
        try_divide(tp, tp + fp).alias("test_precision"),
        try_divide(fp, count_if(~is_positive)).alias("test_false_positive_rate"),
    )
    val_metrics_df = thresholds.rows.withColumnsRenamed(
        {"recall": "val_recall", "precision": "val_precision"}
    )
    return val_metrics_df.join(test_metrics_df, "model_name", "left").fillna(
        0, ["test_flagged"]
    )


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing mean predicted probabilities with observed positive rates.

    Returns one row per model, split and non-empty bin, out of ten equal-width bins. ``ece`` and ``mce``
    are the weighted mean and the maximum of the per-bin absolute errors.
    """
    bins_df = calibration.calibration_bins(
        _scores(spark, data_dir), MODEL_SPLIT, col("label"), lit(1)
    )
    return calibration.with_calibration_errors(bins_df, MODEL_SPLIT)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean predicted probabilities and observed positive rates for calibration plots.

    Returns one row per model, split and non-empty bin, out of ten equal-width bins. Unlike in
    `reliability_bins`, bins are right-closed, so a score on an edge belongs to the lower bin.
    """
    bins_df = calibration.calibration_bins(
        _scores(spark, data_dir), MODEL_SPLIT, col("label"), lit(1), right_closed=True
    )
    return bins_df.withColumnsRenamed(
        {"accuracy": "prob_true", "confidence": "prob_pred"}
    )


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's probabilities with Platt scaling and evaluate the effect.

    Class weights inflate probabilities. Returns one row per model with the slope and intercept fitted
    on validation scores, and the test Brier score before and after calibration.
    """
    calibrators = calibration.fit_sigmoid(_scores(spark, data_dir, "val"), "model_name")
    score, label = col("score"), col("label")
    test_scores_df = _scores(spark, data_dir, "test").join(
        broadcast_if_small(calibrators), "model_name"
    )
    test_metrics_df = test_scores_df.groupBy("model_name").agg(
        count("*").alias("test_rows"),
        avg((score - label) ** 2).alias("brier_before"),
        avg((calibration.calibrated(score) - label) ** 2).alias("brier_after"),
    )
    return calibrators.rows.join(test_metrics_df, "model_name", "left").select(
        "model_name",
        col("fitted_rows").alias("val_rows"),
        coalesce("test_rows", lit(0)).alias("test_rows"),
        "slope",
        "intercept",
        "brier_before",
        "brier_after",
    )


def fairness_slices(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = fairness.DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Evaluate each candidate per patient subgroup, since overall metrics can hide a weak slice.

    Returns one row per model, attribute and value on the test split. Slices with fewer than 30 rows
    are kept but flagged. ``attributes`` may include any profile or derived field.
    """
    sliced_df = _read_sliced_test_scores(spark, data_dir, attributes)
    group_keys = ["model_name", *fairness.SLICE]
    return fairness.slice_metrics(
        count_by_score(sliced_df, group_keys), ["model_name"]
    ).select(
        *group_keys,
        "support",
        "positives",
        "prevalence",
        "small_sample",
        *CONFUSION_COUNTS,
        "recall",
        "false_positive_rate",
        "precision",
        "f1",
        "pr_auc",
        "roc_auc",
    )


def fairness_disparity(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = fairness.DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Compute the disparity between each candidate's best- and worst-performing slices.

    Returns one row per model and attribute with differences and ratios of recall and false positive
    rate. Small slices are excluded, and the disparities are null unless at least two slices remain.
    """
    sliced_df = _read_sliced_test_scores(spark, data_dir, attributes)
    # Rates depend only on the predicted class, so each slice aggregates to at most two rows.
    predictions_df = sliced_df.withColumn("score", predicted_class(col("score")))
    metrics_df = fairness.slice_metrics(
        count_by_score(predictions_df, ["model_name", *fairness.SLICE]), ["model_name"]
    )
    return fairness.disparities(metrics_df, ["model_name"])


def adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk outputs patients would have received if each candidate had been served.

    Returns one row per valid score of a valid profile with the served risk and its class, score and tier.
    """
    scores_df = _scores(spark, data_dir).join(
        read_valid_profiles(spark, data_dir), "record_id"
    )
    served_df = scores_df.select(
        "record_id", "model_name", served_risk("score").alias("served_risk")
    )
    return served_df.withColumns(risk_outputs(col("served_risk")))


def _read_sliced_test_scores(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> DataFrame:
    slice_columns = fairness.attribute_values(attributes)
    patients_df = (
        read_table(spark, data_dir, "cohort")
        .withColumns(slice_columns)
        .select("record_id", *slice_columns)
    )
    scores_df = _scores(spark, data_dir, "test").join(patients_df, "record_id", "left")
    return fairness.into_slices(scores_df, {name: col(name) for name in slice_columns})


def _scores(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    scores_df = select_valid_scores(read_table(spark, data_dir, "scored_rows"))
    return scores_df.filter(col("split") == split) if split else scores_df
