"""DuckDB SQL equivalent of the end-to-end release job."""

from riskloom.plans.evaluation_sql import QUALITY_GATE_PROMOTION
from riskloom.plans.history_sql import MERGED_LABELS
from riskloom.plans.production_sql import performance_sql
from riskloom.plans.shared_sql import VALID_REQUESTS, assess_profiles, round_half_even

RELEASE_SERVE_AND_MEASURE = f"""
WITH gate AS MATERIALIZED (
    SELECT coalesce(max(decision), 'FAILED') AS decision FROM ({QUALITY_GATE_PROMOTION}) WHERE model_version = '8'),
serving AS MATERIALIZED (
    SELECT model_versions.* FROM model_versions, gate
    ORDER BY (model_version = '8' AND decision = 'PASSED') DESC, promoted_at DESC, model_version DESC LIMIT 1),
enlarged AS MATERIALIZED (
    SELECT assessment_id, model_version, patient_id, risk_probability, NULL AS new_score FROM assessment_history
    UNION ALL
    SELECT NULL, version, nullif(doc ->> 'patient_id', ''), {round_half_even("served_risk", 4)}, served_score
    FROM {assess_profiles(VALID_REQUESTS, "serving")}),
volumes AS (
    SELECT grouping(model_version) = 1 AS is_total, coalesce(model_version, 'all') AS version,
        count(*) AS assessments, count(DISTINCT patient_id) + count(*) - count(patient_id) AS patients,
        count(new_score) AS new_assessments, avg(new_score) AS mean_new_score
    FROM enlarged GROUP BY ROLLUP (model_version))
SELECT q.is_total, q.model_version, decision, serving.model_version AS serving_version,
    v.* EXCLUDE (is_total, version), q.* EXCLUDE (is_total, model_version, negative_cases, calibration_status)
FROM ({performance_sql("enlarged", f"({MERGED_LABELS})")}) q
JOIN volumes v ON v.is_total = q.is_total AND v.version = q.model_version, gate, serving
"""
