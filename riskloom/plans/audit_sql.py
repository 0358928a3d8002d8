"""DuckDB reference queries for the cohort audit jobs."""

from riskloom.plans.shared_sql import (
    IS_VALID_RECORD,
    MEASUREMENTS,
    VALIDITY_PREDICATES,
    PROFILE_COLUMNS_SQL,
    PROFILE_FIELDS,
    RECORD_FIELDS,
    VALID_RECORDS,
    nan_as_null,
    union_all,
)

_NAN_AS_NULL = ", ".join(f"{nan_as_null(field)} AS {field}" for field in MEASUREMENTS)
COHORT_WITHOUT_NAN = f"(SELECT * REPLACE ({_NAN_AS_NULL}) FROM cohort)"

NULL_PROFILE = union_all(
    f"""SELECT '{field}' AS column_name, count(*) - count({field}) AS missing_values,
        count(*) AS total_records, 100 * missing_values / nullif(total_records, 0) AS missing_pct,
        missing_values = 0 AS passed
    FROM {COHORT_WITHOUT_NAN}""" for field in RECORD_FIELDS
)

RANGE_VIOLATIONS = union_all(
    f"""SELECT '{field}' AS column_name, {low}::DOUBLE AS min_allowed, {high}::DOUBLE AS max_allowed,
        count(*) AS violations, coalesce(list({field} ORDER BY record_id)[1:3], []) AS first_values,
        violations = 0 AS passed
    FROM {COHORT_WITHOUT_NAN} WHERE {field} < {low} OR {field} > {high}"""
    for field, (low, high) in zip(
        MEASUREMENTS, [(0, 120), (10, 100), (3, 20), (30, 500)]
    )
)

DOMAIN_VIOLATIONS = union_all(
    f"""SELECT '{field}' AS column_name, {field}::VARCHAR AS bad_value, count(*) AS records,
        min(record_id) AS first_record_id
    FROM cohort WHERE NOT {VALIDITY_PREDICATES[field]} GROUP BY {field}"""
    for field in RECORD_FIELDS
    if field not in MEASUREMENTS
)

LABEL_CONFLICTS = f"""
SELECT min(record_id) AS first_record_id, {PROFILE_COLUMNS_SQL}, count(*) AS records,
    count(*) FILTER (diabetes = 1) AS positives, count(*) FILTER (diabetes = 0) AS negatives
FROM {COHORT_WITHOUT_NAN}
WHERE {" AND ".join(f"{field} IS NOT NULL" for field in PROFILE_FIELDS)}
GROUP BY {PROFILE_COLUMNS_SQL} HAVING count(DISTINCT diabetes) > 1
"""

CATEGORY_COUNTS = union_all(
    f"""SELECT '{field}' AS column_name, {field}::VARCHAR AS category, count(*) AS records,
        100 * records / (SELECT count(*) FROM cohort) AS pct,
        CASE WHEN column_name = 'diabetes' AND category IN ('0', '1')
             THEN (SELECT count(*) FROM cohort WHERE diabetes IN (0, 1)) / (2 * records)
        END AS class_weight
    FROM cohort WHERE {field} IS NOT NULL GROUP BY {field}"""
    for field in ("gender", "smoking_history", "diabetes")
)

AUDIT_COHORT_REPORT = f"""
WITH conflicts AS ({LABEL_CONFLICTS}),
counts AS (
    SELECT count(*) AS total_records, nullif(total_records, 0) / 100 AS hundredth,
        total_records - count(*) FILTER ({IS_VALID_RECORD}) AS invalid_records,
        total_records - count(DISTINCT ({PROFILE_COLUMNS_SQL}, diabetes)) AS duplicate_records,
        count(*) FILTER (age < 1) AS infant_records,
        count(*) FILTER (gender = 'Other') AS other_gender_records,
        count(*) FILTER (smoking_history = 'No Info') AS no_info_records,
        count(*) FILTER (diabetes = 0) AS negatives, count(*) FILTER (diabetes = 1) AS positives
    FROM {COHORT_WITHOUT_NAN})
SELECT total_records, invalid_records,
    CASE WHEN invalid_records = 0 THEN 'PASSED' ELSE 'FAILED' END AS validation_status,
    duplicate_records, duplicate_records / hundredth AS duplicate_pct,
    infant_records, infant_records / hundredth AS infant_pct,
    (SELECT count(*) FROM conflicts) AS conflict_groups,
    (SELECT coalesce(sum(records), 0)::BIGINT FROM conflicts) AS conflict_rows,
    other_gender_records, other_gender_records / hundredth AS other_gender_pct,
    no_info_records, no_info_records / hundredth AS no_info_pct,
    negatives, negatives / hundredth AS negative_pct, positives, positives / hundredth AS positive_pct,
    negatives / greatest(positives, 1) AS imbalance_ratio
FROM counts
"""

_UNPIVOTED_MEASUREMENTS = union_all(
    f"SELECT '{field}' AS feature, diabetes, {field} AS x FROM {VALID_RECORDS}"
    for field in MEASUREMENTS
)

MEASUREMENT_PROFILE = f"""
SELECT feature, diabetes, count(*) AS records, count(DISTINCT x) AS distinct_values, min(x) AS minimum,
    quantile_disc(x, 0.25) AS lower_quartile, quantile_disc(x, 0.5) AS median,
    quantile_disc(x, 0.75) AS upper_quartile, max(x) AS maximum, avg(x) AS mean,
    stddev_pop(x) AS standard_deviation, first(x ORDER BY copies DESC, x) AS mode,
    max(copies) / count(*) AS mode_share
FROM (SELECT *, count(*) OVER (PARTITION BY feature, diabetes, x) AS copies FROM ({_UNPIVOTED_MEASUREMENTS}))
GROUP BY feature, diabetes
"""
