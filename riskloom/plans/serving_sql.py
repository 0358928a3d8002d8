"""DuckDB reference queries for the serving jobs."""

from riskloom.plans.shared_sql import (
    JSON_KEYS,
    MEASUREMENTS,
    PARSED_REQUESTS,
    VALIDITY_PREDICATES,
    PROFILE_FIELDS,
    VALID_REQUESTS,
    assess_profiles,
    round_half_even,
    risk_tier,
    union_all,
)

# The columns of an accepted request that do not depend on ID generation.
ACCEPTED_ASSESSMENTS = f"""
SELECT request_id, received_at AS created_at, nullif(doc ->> 'patient_id', '') AS given_patient_id,
    (served_risk >= 0.5)::INT AS prediction, {round_half_even("served_risk", 4)} AS risk_probability,
    served_score AS risk_score, served_tier AS risk_category, version AS model_version
FROM {assess_profiles(VALID_REQUESTS)}
"""


def _field_error(field: str) -> str:
    error_type = "'not_allowed'"
    if field in MEASUREMENTS:
        error_type = (
            f"CASE WHEN {field} IS NULL THEN 'not_a_number' ELSE 'out_of_range' END"
        )
    return f"""SELECT request_id, '{JSON_KEYS[field]}',
        CASE WHEN coalesce({field}_type, 'NULL') = 'NULL' THEN 'missing' ELSE {error_type} END
    FROM requests WHERE is_object AND NOT coalesce({VALIDITY_PREDICATES[field]}, false)"""


REQUEST_FIELD_ERRORS = f"""
WITH requests AS MATERIALIZED (FROM {PARSED_REQUESTS})
SELECT request_id, 'body' AS field_name, 'malformed' AS error_type FROM requests WHERE NOT is_object
UNION ALL
{union_all(map(_field_error, PROFILE_FIELDS))}
"""

RULE_SCORE = f"""
SELECT request_id, least(99, 5
        + CASE WHEN blood_glucose_level >= 200 THEN 45 WHEN blood_glucose_level >= 140 THEN 25
               WHEN blood_glucose_level >= 100 THEN 10 ELSE 0 END
        + CASE WHEN hba1c_level >= 7 THEN 35 WHEN hba1c_level >= 6 THEN 20
               WHEN hba1c_level >= 5.7 THEN 8 ELSE 0 END
        + CASE WHEN bmi >= 35 THEN 15 WHEN bmi >= 30 THEN 10 WHEN bmi >= 25 THEN 5 ELSE 0 END
        + CASE WHEN age >= 60 THEN 8 WHEN age >= 45 THEN 4 ELSE 0 END
        + 6 * hypertension + 6 * heart_disease)::INT AS risk_score,
    risk_score / 100 AS probability, (risk_score >= 50)::INT AS prediction,
    {risk_tier("risk_score")} AS risk_category
FROM {VALID_REQUESTS}
"""

_DISPLAY_FIELDS = [
    ("gender", "Biological Sex", "gender"),
    ("age", "Age", r"regexp_replace(age::VARCHAR, '\.0$', '') || ' years'"),
    ("hypertension", "High Blood Pressure", "hypertension::INT::VARCHAR"),
    ("heart_disease", "Heart Disease History", "heart_disease::INT::VARCHAR"),
    ("smoking_history", "Smoking Status", "smoking_history"),
    ("bmi", "Body Mass Index (BMI)", "round(bmi::DECIMAL(18, 12), 1) || ' kg/m²'"),
    (
        "hba1c_level",
        "HbA1c (Average Blood Sugar)",
        "round(hba1c_level::DECIMAL(18, 12), 1) || '%'",
    ),
    (
        "blood_glucose_level",
        "Blood Sugar Level",
        r"regexp_replace(blood_glucose_level::VARCHAR, '\.0$', '') || ' mg/dL'",
    ),
]

FEATURE_DISPLAY_VALUES = f"WITH requests AS MATERIALIZED (FROM {VALID_REQUESTS})\n" + union_all(
    f"SELECT request_id, '{field}' AS feature, '{label}' AS display_label, {value} AS display_value "
    "FROM requests"
    for field, label, value in _DISPLAY_FIELDS
)
