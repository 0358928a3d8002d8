"""DuckDB SQL equivalents of the production monitoring jobs."""

from riskloom.plans.shared_sql import VALID_ASSESSMENTS, metrics, unpivot_slices


def _join_labels(assessments: str, labels: str = "ground_truth_labels") -> str:
    return f"""(
    SELECT h.*, verified_diabetes_label AS y, risk_probability AS p, verified_at
    FROM {assessments} h JOIN {labels} USING (assessment_id)
    WHERE y IN (0, 1) AND p BETWEEN 0 AND 1)"""


def performance_sql(assessments: str, labels: str) -> str:
    return f"""
WITH pairs AS (
    SELECT unnest([false, true]) AS is_total, unnest([model_version, 'all']) AS model_version, y, p
    FROM {_join_labels(assessments, labels)}),
versions AS (
    SELECT false AS is_total, model_version FROM {assessments} UNION SELECT true, 'all')
SELECT is_total, model_version,
    CASE WHEN support > 0 THEN 'evaluated' ELSE 'insufficient_data' END AS status,
    coalesce(support, 0) AS total_evaluated, coalesce(positives, 0) AS positive_cases,
    coalesce(negatives, 0) AS negative_cases, pr_auc, roc_auc,
    CASE WHEN support > 0 THEN coalesce(precision, 0) END AS precision,
    CASE WHEN support > 0 THEN coalesce(recall, 0) END AS recall, f1 AS f1_score, brier_score,
    CASE WHEN round(brier_score, 4) <= 0.15 THEN 'well_calibrated'
         WHEN support > 0 THEN 'poorly_calibrated' END AS calibration_status
FROM versions LEFT JOIN {metrics("pairs", "is_total, model_version")} USING (is_total, model_version)
"""


PRODUCTION_PERFORMANCE = performance_sql("assessment_history", "ground_truth_labels")

WEEKLY_PRODUCTION_PERFORMANCE = f"""
WITH weekly AS (
    SELECT *, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start
    FROM assessment_history),
pairs AS (FROM {_join_labels("weekly")}),
verified AS (
    SELECT * REPLACE (coalesce(precision, 0) AS precision, coalesce(recall, 0) AS recall)
    FROM {metrics("pairs", "week_start, model_version")}
    JOIN (SELECT week_start, model_version,
              median((epoch_us(verified_at) - epoch_us(created_at)) / 86400e6) AS median_delay_days
          FROM pairs GROUP BY ALL) USING (week_start, model_version))
SELECT week_start, model_version, assessments, coalesce(support, 0) AS labelled,
    labelled / assessments AS coverage, median_delay_days, precision, recall, brier_score, pr_auc
FROM (SELECT week_start, model_version, count(*) AS assessments FROM weekly GROUP BY ALL)
LEFT JOIN verified USING (week_start, model_version)
"""

PRODUCTION_FAIRNESS = f"""
SELECT model_version, attribute, slice_value, support, positives, support < 30 AS small_sample,
    recall, false_positive_rate, pr_auc,
    CASE WHEN count(*) FILTER (support >= 30) OVER peers >= 2
         THEN max(recall) FILTER (support >= 30) OVER peers
            - min(recall) FILTER (support >= 30) OVER peers END AS recall_gap
FROM {metrics(unpivot_slices(_join_labels(VALID_ASSESSMENTS)), "model_version, attribute, slice_value")}
WINDOW peers AS (PARTITION BY model_version, attribute)
"""
