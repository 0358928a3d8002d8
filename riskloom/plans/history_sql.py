"""DuckDB SQL equivalents of the assessment history jobs."""

from riskloom.plans.shared_sql import (
    IS_VALID_PROFILE,
    PARSED_ASSESSMENTS,
    VALIDITY_PREDICATES,
    PROFILE_FIELDS,
    VALID_ASSESSMENTS,
    assess_profiles,
)

_HISTORY_WITH_LABELS = """assessment_history
LEFT JOIN (SELECT * EXCLUDE (patient_id) FROM ground_truth_labels) USING (assessment_id)"""

PATIENT_HISTORY = f"""
SELECT assessment_history.*,
    row_number() OVER (PARTITION BY patient_id ORDER BY created_at, assessment_id) AS visit_no,
    count(*) OVER (PARTITION BY patient_id) AS total_records,
    verified_diabetes_label, verified_at, notes
FROM {_HISTORY_WITH_LABELS}
"""

HISTORY_PAGE = f"""
SELECT assessment_id, row_number() OVER (ORDER BY created_at DESC, assessment_id DESC) AS row_no,
    patient_id, created_at, risk_probability, risk_score, risk_category, model_version,
    verified_diabetes_label, verified_at, count(*) OVER () AS total_records
FROM {_HISTORY_WITH_LABELS}
QUALIFY row_no <= 100
"""

RISK_TRAJECTORY = """
SELECT assessment_id, patient_id, row_number() OVER visits AS visit_no, risk_score,
    risk_score - lag(risk_score) OVER visits AS change_from_previous,
    lag(risk_category) OVER visits AS previous_category,
    risk_score - first_value(risk_score) OVER visits AS change_from_first,
    max(risk_score) OVER visits AS peak_score,
    coalesce(risk_category <> previous_category, false) AS tier_changed
FROM assessment_history
WINDOW visits AS (PARTITION BY patient_id ORDER BY created_at, assessment_id)
"""


def _null_if_invalid(field: str) -> str:
    cast = "::INT" if field in ("hypertension", "heart_disease") else ""
    return f"CASE WHEN {VALIDITY_PREDICATES[field]} THEN {field}{cast} END AS {field}"


ASSESSMENT_FEATURES = f"""
SELECT assessment_id, {", ".join(map(_null_if_invalid, PROFILE_FIELDS))},
    coalesce({IS_VALID_PROFILE}, false) AS is_valid
FROM {PARSED_ASSESSMENTS}
"""

RESCORE_HISTORY_MIGRATION = f"""
SELECT model_version, risk_category AS old_category, served_tier AS new_category,
    count(*) AS assessments, count(DISTINCT patient_id) AS patients,
    avg(risk_score) AS mean_old_score, avg(served_score) AS mean_new_score,
    assessments / sum(count(*)) OVER (PARTITION BY model_version, risk_category) AS share
FROM {assess_profiles(VALID_ASSESSMENTS)} GROUP BY 1, 2, 3
"""

REJECTED_LABELS = """
FROM (
    SELECT DISTINCT feedback_id, assessment_id, verified_diabetes_label, verified_at,
        CASE WHEN assessment_id IS NULL THEN 'missing_assessment_id'
             WHEN NOT coalesce(verified_diabetes_label IN (0, 1), false) THEN 'invalid_label'
             WHEN assessment_id NOT IN (SELECT assessment_id FROM assessment_history)
             THEN 'unknown_assessment' END AS reason
    FROM label_feedback)
WHERE reason IS NOT NULL
"""

# The merged label table. Label IDs are omitted because those of new labels are arbitrary.
MERGED_LABELS = """
WITH offered AS (
    SELECT assessment_id, verified_diabetes_label, verified_at, notes, NULL AS feedback_id
    FROM ground_truth_labels
    UNION ALL
    SELECT assessment_id, verified_diabetes_label, verified_at, notes, feedback_id
    FROM label_feedback SEMI JOIN assessment_history USING (assessment_id)
    WHERE verified_diabetes_label IN (0, 1))
SELECT assessment_id, coalesce(s.patient_id, h.patient_id) AS patient_id, w.verified_diabetes_label,
    w.verified_at, w.notes, feedback_id,
    CASE WHEN label_id IS NULL THEN 'inserted' WHEN feedback_id IS NULL THEN 'kept' ELSE 'updated' END
        AS outcome
FROM offered w LEFT JOIN ground_truth_labels s USING (assessment_id)
LEFT JOIN assessment_history h USING (assessment_id)
QUALIFY 1 = row_number()
    OVER (PARTITION BY assessment_id ORDER BY w.verified_at DESC, feedback_id DESC NULLS LAST)
"""
