"""DuckDB reference queries for the jobs that compare stored candidate scores."""

from riskloom.plans.shared_sql import (
    VALID_PROFILES,
    metrics,
    with_served_risk,
    unpivot_slices,
)

_SCORES = """(
    SELECT record_id, model_name, split, y_true AS y, y_prob AS p FROM scored_rows
    WHERE y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1)"""

MODEL_METRICS = f"""
SELECT model_name, split, support AS n_rows, tn, fp, fn, tp, coalesce(precision, 0) AS precision,
    coalesce(recall, 0) AS recall, f1,
    list_avg([m.recall, 1 - false_positive_rate]) AS balanced_accuracy, pr_auc, roc_auc, brier_score
FROM {metrics(_SCORES, "model_name, split")} m
"""

LEADERBOARD_RANK = f"""
WITH models AS (
    SELECT model_name, max(pr_auc) FILTER (split = 'val') AS val_pr_auc,
        max(pr_auc) FILTER (split = 'test') AS test_pr_auc
    FROM ({MODEL_METRICS}) GROUP BY model_name),
baseline AS (
    SELECT coalesce(max(test_pr_auc), 0.8124) AS baseline_pr_auc
    FROM models WHERE model_name = 'logistic_regression')
SELECT models.*,
    row_number() OVER (ORDER BY round(val_pr_auc, 12) DESC NULLS LAST, model_name)::INT AS model_rank,
    model_rank = 1 AS is_winner, baseline_pr_auc,
    coalesce(test_pr_auc >= baseline_pr_auc - 1e-13, false) AS meets_baseline
FROM models, baseline
"""

THRESHOLD_CURVES = f"""
SELECT DISTINCT model_name, split, dense_rank() OVER falling AS point_no, p AS threshold,
    (sum(y) OVER falling)::BIGINT AS tp, (sum(1 - y) OVER falling)::BIGINT AS fp,
    tp / (tp + fp) AS precision, tp / nullif(sum(y) OVER whole, 0) AS recall,
    fp / nullif(sum(1 - y) OVER whole, 0) AS false_positive_rate
FROM {_SCORES}
WINDOW whole AS (PARTITION BY model_name, split),
    falling AS (PARTITION BY model_name, split ORDER BY p DESC)
"""

RECALL_THRESHOLD_CHOICE = f"""
WITH chosen AS (
    SELECT model_name, threshold, recall AS val_recall, precision AS val_precision
    FROM ({THRESHOLD_CURVES}) WHERE split = 'val' AND recall >= 0.88
    QUALIFY threshold = max(threshold) OVER (PARTITION BY model_name))
SELECT model_name, threshold, val_recall, val_precision,
    count(*) FILTER (p >= threshold) AS test_flagged,
    avg((p >= threshold)::INT) FILTER (y = 1) AS test_recall,
    avg(y) FILTER (p >= threshold) AS test_precision,
    avg((p >= threshold)::INT) FILTER (y = 0) AS test_false_positive_rate
FROM chosen LEFT JOIN (FROM {_SCORES} WHERE split = 'test') USING (model_name)
GROUP BY ALL
"""


def _calibration_bins_sql(comparison: str) -> str:
    return f"""(
    SELECT model_name, split,
        len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE {comparison} p])::INT AS bin_index,
        count(*) AS n_rows, avg(y) AS accuracy, avg(p) AS confidence
    FROM {_SCORES} GROUP BY ALL)"""


RELIABILITY_BINS = f"""
SELECT *, abs(accuracy - confidence) AS absolute_error,
    10 * n_rows / sum(n_rows) OVER whole AS density,
    sum(n_rows * absolute_error) OVER whole / sum(n_rows) OVER whole AS ece,
    max(absolute_error) OVER whole AS mce
FROM {_calibration_bins_sql("<=")} WINDOW whole AS (PARTITION BY model_name, split)
"""

CALIBRATION_CURVE = f"""
SELECT model_name, split, bin_index, n_rows, accuracy AS prob_true, confidence AS prob_pred
FROM {_calibration_bins_sql("<")}
"""

_TEST_SLICES = unpivot_slices(
    f"(FROM {_SCORES} LEFT JOIN cohort USING (record_id) WHERE split = 'test')"
)

FAIRNESS_SLICES = f"""
SELECT model_name, attribute, slice_value, support, positives, positives / support AS prevalence,
    support < 30 AS small_sample, tn, fp, fn, tp, recall, false_positive_rate,
    coalesce(precision, CASE WHEN positives > 0 THEN 0 END) AS precision, f1, pr_auc, roc_auc
FROM {metrics(_TEST_SLICES, "model_name, attribute, slice_value")}
"""

FAIRNESS_DISPARITY = f"""
WITH slices AS ({FAIRNESS_SLICES}),
gaps AS (
    SELECT model_name, attribute, max(recall) - min(recall) AS recall_diff,
        CASE WHEN max(recall) = 0 THEN 0 ELSE min(recall) / max(recall) END AS recall_ratio,
        max(false_positive_rate) - min(false_positive_rate) AS fpr_diff,
        max(false_positive_rate) / nullif(min(false_positive_rate), 0) AS fpr_ratio
    FROM slices WHERE support >= 30 GROUP BY ALL HAVING count(*) >= 2)
FROM (SELECT model_name, attribute, (count(*) FILTER (support >= 30))::INT AS supported_slices
      FROM slices GROUP BY ALL)
LEFT JOIN gaps USING (model_name, attribute)
"""

_SCORED_PROFILES = f"(SELECT *, p AS probability FROM {_SCORES} JOIN {VALID_PROFILES} USING (record_id))"

ADJUSTED_RISK = f"""
SELECT record_id, model_name, served_risk, (served_risk >= 0.5)::INT AS prediction,
    served_score AS risk_score, served_tier AS risk_category
FROM {with_served_risk(_SCORED_PROFILES)}
"""
