"""DuckDB reference queries for the jobs that evaluate stored models."""

from riskloom.plans.run_history_sql import MODEL_INFO_SUMMARY
from riskloom.plans.shared_sql import (
    VALID_MODEL_VERSIONS,
    PROFILE_COLUMNS_SQL,
    VALID_PROFILES,
    VALID_RECORDS,
    assess_profiles,
    with_derived_features,
    metrics,
    with_model_scores,
)

EVALUATE_CHAMPION = f"""
WITH slices AS MATERIALIZED (
    SELECT unnest(['all', 'gender', 'age_group']) AS attribute,
        unnest(['all', gender, age_group]) AS slice_value, diabetes AS y, probability AS p
    FROM {with_model_scores(with_derived_features(VALID_RECORDS))}),
bins AS (
    SELECT attribute, slice_value, count(*) AS n, abs(avg(y) - avg(p)) AS error
    FROM slices GROUP BY attribute, slice_value, least(floor(10 * p), 9)),
errors AS (
    SELECT attribute, slice_value, sum(n * error) / sum(n) AS ece, max(error) AS mce
    FROM bins GROUP BY ALL)
SELECT attribute, slice_value, support, positives, support < 30 AS small_sample, pr_auc, roc_auc,
    recall, false_positive_rate, f1, brier_score, ece, mce
FROM {metrics("slices", "attribute, slice_value")} JOIN errors USING (attribute, slice_value)
"""

QUALITY_GATE_PROMOTION = f"""
WITH scores AS MATERIALIZED (
    SELECT version AS model_version, gender, diabetes AS y, probability AS p
    FROM {with_model_scores(with_derived_features(VALID_RECORDS), VALID_MODEL_VERSIONS)}),
gaps AS (
    SELECT model_version, abs(avg((p >= 0.5)::INT) FILTER (gender = 'Male')
        - avg((p >= 0.5)::INT) FILTER (gender = 'Female')) AS recall_gap
    FROM scores WHERE y = 1 GROUP BY ALL),
baseline AS (
    SELECT coalesce(arg_max(baseline_pr_auc, (finished_at, run_id)), 0.8124) AS baseline_pr_auc
    FROM ({MODEL_INFO_SUMMARY}) JOIN run_reports USING (run_id)),
measured AS (
    SELECT model_version, coalesce(average_precision, 0) AS pr_auc, coalesce(recall, 0) AS recall,
        coalesce(brier_score, 1) AS brier_score, recall_gap, baseline_pr_auc, registered_at,
        len(inputs) > 0 AS intact
    FROM model_versions LEFT JOIN {metrics("scores", "model_version")} USING (model_version)
    LEFT JOIN gaps USING (model_version), baseline),
decided AS (
    SELECT *, list_filter([
            CASE WHEN pr_auc < 0.85 OR pr_auc < baseline_pr_auc THEN 'primary_pr_auc' END,
            CASE WHEN recall < 0.88 THEN 'clinical_recall' END,
            CASE WHEN brier_score > 0.10 THEN 'calibration_brier' END,
            CASE WHEN recall_gap IS NULL OR recall_gap > 0.08 THEN 'fairness_disparity' END,
            CASE WHEN NOT intact THEN 'artifact_integrity' END],
        lambda gate: gate IS NOT NULL) AS failed_gates,
        CASE WHEN len(failed_gates) = 0 THEN 'PASSED' ELSE 'FAILED' END AS decision
    FROM measured)
SELECT * EXCLUDE (registered_at, intact), decision = 'PASSED' AND 1 = row_number()
    OVER (PARTITION BY decision ORDER BY registered_at DESC, model_version DESC) AS promoted
FROM decided
"""

RAW_VERSUS_SERVED_METRICS = f"""
WITH scores AS (
    SELECT version AS model_version, unnest(['raw', 'served']) AS score_kind, diabetes AS y,
        unnest([probability, served_risk]) AS p
    FROM {assess_profiles(VALID_RECORDS, VALID_MODEL_VERSIONS)})
SELECT model_version, score_kind, support AS records, mean_score, tp + fp AS flagged,
    coalesce(precision, 0) AS precision, coalesce(recall, 0) AS recall, pr_auc, roc_auc, brier_score
FROM {metrics("scores", "model_version, score_kind")}
"""

TRAIN_SERVE_SKEW = f"""
WITH as_trained AS (FROM {with_derived_features(VALID_PROFILES)}),
as_served AS (
    SELECT * REPLACE ((hypertension = 1 OR heart_disease = 1 OR bmi >= 30)::INT AS cardiometabolic_risk)
    FROM as_trained)
SELECT version AS model_version, t.cardiometabolic_risk AS train_value,
    s.cardiometabolic_risk AS serve_value, count(*) AS records, train_value <> serve_value AS skewed,
    avg(t.probability) AS mean_train_probability, avg(s.probability) AS mean_serve_probability,
    count(*) FILTER ((t.probability >= 0.5) <> (s.probability >= 0.5)) AS flipped
FROM {with_model_scores("as_trained", VALID_MODEL_VERSIONS)} t
JOIN {with_model_scores("as_served", VALID_MODEL_VERSIONS)} s USING (record_id, version)
GROUP BY 1, 2, 3
"""

BENCHMARK_PROFILE_AUDIT = f"""
WITH patients (profile_no, {PROFILE_COLUMNS_SQL}, lowest, highest) AS (VALUES
    (1, 'Female', 22e0, 0, 0, 'never', 21e0, 4.8e0, 85e0, 0, 20),
    (2, 'Male', 48, 0, 0, 'never', 27.5, 6.0, 128, 30, 65),
    (3, 'Female', 60, 1, 0, 'former', 34, 7.6, 190, 75, 100),
    (4, 'Male', 68, 1, 1, 'current', 38, 8.8, 240, 90, 100),
    (5, 'Male', 32, 0, 0, 'never', 25.3, 6.6, 102, 45, 100)),
scores AS (FROM {assess_profiles("patients", VALID_MODEL_VERSIONS)})
SELECT version AS model_version, profile_no, served_risk, served_score AS risk_score,
    served_tier AS risk_category, served_score BETWEEN lowest AND highest AS passed,
    s[1] < s[2] AND s[2] < s[3] AND s[3] <= s[4] AS progression_ok
FROM scores
JOIN (SELECT version, list(served_score ORDER BY profile_no) AS s FROM scores GROUP BY ALL)
USING (version)
"""

COHORT_RISK_BY_AGE_GROUP = f"""
SELECT age_group, served_tier AS risk_category, count(*) AS records,
    count(*) FILTER (diabetes = 1) AS positives, positives / records AS positive_rate,
    avg(served_risk) AS mean_served_risk,
    records / sum(count(*)) OVER (PARTITION BY age_group) AS share_of_age_group
FROM {assess_profiles(VALID_RECORDS)} GROUP BY 1, 2
"""
