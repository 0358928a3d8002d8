"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from riskloom.plans.drift_sql import compare_distributions
from riskloom.plans.history_sql import MERGED_LABELS
from riskloom.plans.service_sql import COUNTED_REQUESTS
from riskloom.plans.serving_sql import ACCEPTED_ASSESSMENTS
from riskloom.plans.shared_sql import PROFILE_FIELDS, VALID_REQUESTS
from riskloom.plans.whatif_sql import ANSWER_WHATIF_REQUESTS

STREAM_WHATIF_ANSWERS = ANSWER_WHATIF_REQUESTS

STREAM_DEDUP_REQUESTS = (
    "SELECT DISTINCT request_id, received_at, body FROM predict_requests"
)

STREAM_DRIFT_MONITOR = f"""
SELECT batch AS day_start, feature, m AS current_rows, distance AS score, score >= 0.1 AS drifted,
    count(*) FILTER (distance >= 0.1) OVER (PARTITION BY batch) >= 3 AS alert
FROM {compare_distributions(VALID_REQUESTS, "(received_at AT TIME ZONE 'UTC')::DATE", PROFILE_FIELDS)}
"""

STREAM_REQUEST_RATES = f"""
SELECT minute_start, http_method, endpoint, count(*) AS requests, requests / 60 AS request_rate,
    count(*) FILTER (final_status BETWEEN 400 AND 599) AS errors, 100 * errors / requests AS error_pct
FROM {COUNTED_REQUESTS} GROUP BY 1, 2, 3
"""

STREAM_TIER_COUNTS = """
SELECT date_trunc('minute', created_at) AS minute_start, model_version, count(*) AS predictions,
    predictions / 60 AS prediction_rate, count(*) FILTER (risk_category = 'Low') AS low_count,
    count(*) FILTER (risk_category = 'Moderate') AS moderate_count,
    count(*) FILTER (risk_category = 'High') AS high_count, avg(risk_score) AS mean_score
FROM assessment_history GROUP BY 1, 2
"""

STREAM_PATIENT_STATE = """
SELECT patient_id, count(*) AS visits, max(risk_score) AS max_score, min(created_at) AS first_seen,
    first(risk_score ORDER BY created_at, assessment_id) AS first_score, max(created_at) AS last_seen,
    last(risk_score ORDER BY created_at, assessment_id) AS last_score,
    last(risk_category ORDER BY created_at, assessment_id) AS last_category,
    last(assessment_id ORDER BY created_at, assessment_id) AS last_assessment_id
FROM assessment_history GROUP BY patient_id
"""

STREAM_PATIENT_SESSIONS = """
WITH marked AS (
    SELECT *, created_at - lag(created_at) OVER (
        PARTITION BY patient_id ORDER BY created_at, assessment_id) > INTERVAL 30 MINUTES AS opens
    FROM assessment_history),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY patient_id ORDER BY created_at, assessment_id) AS session_no
    FROM marked)
SELECT patient_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS assessments, first(risk_score ORDER BY created_at, assessment_id) AS first_score,
    last(risk_score ORDER BY created_at, assessment_id) AS last_score, max(risk_score) AS max_score
FROM numbered GROUP BY patient_id, session_no
"""

STREAM_LABEL_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({MERGED_LABELS})"

STREAM_LABEL_JOIN = """
SELECT DISTINCT h.assessment_id, feedback_id, patient_id, created_at, risk_probability,
    verified_diabetes_label, verified_at
FROM assessment_history h LEFT JOIN label_feedback f
    ON f.assessment_id = h.assessment_id AND verified_diabetes_label IN (0, 1)
    AND epoch_us(verified_at) - epoch_us(created_at) BETWEEN 0 AND 90 * 86400000000
"""

# The live service's patient records, limited to columns that are independent of ID generation.
PATIENT_RECORDS = f"""
WITH visits AS (
    SELECT 'history' AS origin, assessment_id AS source_id, * FROM assessment_history
    UNION ALL BY NAME
    SELECT 'request' AS origin, request_id AS source_id, given_patient_id AS patient_id, *,
        CASE WHEN given_patient_id IS NULL THEN request_id END AS anonymous
    FROM ({ACCEPTED_ASSESSMENTS}))
SELECT origin, source_id, created_at, risk_probability, risk_score, risk_category, model_version,
    verified_diabetes_label, verified_at,
    row_number() OVER (PARTITION BY visits.patient_id, anonymous ORDER BY created_at, origin, source_id) AS visit_no,
    count(*) OVER (PARTITION BY visits.patient_id, anonymous) AS total_records
FROM visits LEFT JOIN ({MERGED_LABELS}) USING (assessment_id)
"""
