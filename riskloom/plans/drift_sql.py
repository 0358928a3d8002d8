"""DuckDB reference queries for the drift jobs."""

from riskloom.plans.intake_sql import DELIVERED_RECORDS
from riskloom.plans.shared_sql import (
    IS_VALID_RECORD,
    MEASUREMENTS,
    PROFILE_FIELDS,
    RECORD_FIELDS,
    VALID_ASSESSMENTS,
    VALID_RECORDS,
    VALID_REQUESTS,
    union_all,
)


def _value_counts_sql(relation: str, fields: tuple[str, ...]) -> str:
    return union_all(
        f"""SELECT batch, '{field}' AS feature, coalesce(TRY_CAST({field} AS DOUBLE), 0) AS x,
            CASE WHEN typeof({field}) = 'VARCHAR' THEN {field}::VARCHAR ELSE '' END AS category,
            count(*) AS records
        FROM {relation} GROUP BY batch, {field}"""
        for field in fields
    )


def compare_distributions(
    relation: str, batch_expr: str, fields: tuple[str, ...]
) -> str:
    """Build SQL for drift statistics per batch and feature, over all reference and current values."""
    return f"""(
    WITH old AS MATERIALIZED (SELECT *, 0 AS batch FROM {VALID_RECORDS}),
    new AS MATERIALIZED (SELECT *, {batch_expr} AS batch FROM {relation}),
    merged AS (
        SELECT batch, feature, x, category, sum(r)::BIGINT AS r, sum(c)::BIGINT AS c
        FROM (SELECT b.batch, feature, x, category, records AS r, 0 AS c
              FROM ({_value_counts_sql("old", fields)}), (SELECT DISTINCT batch FROM new) b
              UNION ALL
              SELECT batch, feature, x, category, 0, records FROM ({_value_counts_sql("new", fields)}))
        WHERE EXISTS (FROM old) GROUP BY ALL),
    laid_out AS (
        SELECT *, r / sum(r) OVER whole AS p, c / sum(c) OVER whole AS q,
            sum(r * x) OVER whole / sum(r) OVER whole AS mean, lead(x) OVER rising - x AS width,
            abs(sum(r) OVER rising / sum(r) OVER whole - sum(c) OVER rising / sum(c) OVER whole) AS gap
        FROM merged
        WINDOW whole AS (PARTITION BY batch, feature),
            rising AS (PARTITION BY batch, feature ORDER BY x, category))
    SELECT batch, feature, sum(r)::BIGINT AS n, sum(c)::BIGINT AS m, count(*) AS distinct_values,
        sum(gap * coalesce(width, 0)) / greatest(sqrt(sum(p * (x - mean) ^ 2)), 0.001) AS wasserstein,
        sqrt(greatest(0, sum(CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
            + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2)) AS jensen_shannon,
        CASE WHEN feature IN {MEASUREMENTS} THEN wasserstein ELSE jensen_shannon END AS distance,
        max(gap) AS largest_gap, count(*) FILTER (r > 0) - 1 AS degrees,
        CASE WHEN min(r) > 0 THEN m * sum((q - p) ^ 2 / nullif(p, 0)) END AS chi_square,
        sum(p * x) AS old_rate, sum(q * x) AS new_rate
    FROM laid_out GROUP BY batch, feature)"""


DRIFT_REPORT = f"""
WITH scores AS (
    SELECT *, feature IN {MEASUREMENTS} AND distinct_values > 5 AS continuous,
        CASE WHEN continuous THEN wasserstein ELSE jensen_shannon END AS score
    FROM {compare_distributions(VALID_REQUESTS, "0", PROFILE_FIELDS)})
SELECT feature, CASE WHEN continuous THEN 'wasserstein' ELSE 'jensen_shannon' END AS stat_test,
    score, score >= 0.1 AS drifted, avg((score >= 0.1)::INT) OVER () AS drift_share,
    drift_share >= 0.3 AS dataset_drift, n AS reference_rows, m AS current_rows
FROM scores
"""

_SHIFTED_RECORDS = f"""(
    SELECT * REPLACE (
        CASE WHEN blood_glucose_level >= 180 OR hba1c_level >= 7 THEN 1 ELSE diabetes END AS diabetes)
    FROM (
        SELECT * REPLACE (least(greatest(blood_glucose_level + 35, 50), 500) AS blood_glucose_level,
            least(greatest(hba1c_level + 1.2, 3.5), 18) AS hba1c_level,
            least(greatest(age + 10, 1), 110) AS age)
        FROM {VALID_RECORDS}))"""

DRIFT_STRESS_CHECK = f"""
SELECT feature, distance AS score, score >= 0.1 AS drifted,
    avg((distance >= 0.1)::INT) OVER () AS drift_share, drift_share >= 0.3 AS dataset_drift
FROM {compare_distributions(_SHIFTED_RECORDS, "0", RECORD_FIELDS)}
"""

_WEEK = "date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE"

WEEKLY_DRIFT_MONITOR = f"""
SELECT batch AS week_start, feature, m AS current_rows, distance AS score, score >= 0.1 AS drifted,
    avg((distance >= 0.1)::INT) OVER (PARTITION BY batch) AS drift_share, drift_share >= 0.3 AS alert
FROM {compare_distributions(VALID_ASSESSMENTS, _WEEK, PROFILE_FIELDS)}
"""

# Exact distances used as the reference for the approximate daily estimates.
EXACT_DAILY_DISTANCES = f"""
SELECT batch AS day_start, feature, m AS current_rows, distance AS score
FROM {compare_distributions(VALID_ASSESSMENTS, "(created_at AT TIME ZONE 'UTC')::DATE", MEASUREMENTS)}
"""

_VALID_DELIVERED_RECORDS = f"(FROM {DELIVERED_RECORDS} WHERE {IS_VALID_RECORD})"

DELIVERY_DRIFT_NUMERIC = f"""
SELECT batch AS file_id, feature, m AS sample_rows, largest_gap AS statistic,
    CASE WHEN t < 0.05 THEN 1 ELSE round(
        2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * t * t) FOR k IN range(1, 200)]), 6
    ) END AS p_value,
    p_value < 0.05 AS drifted
FROM (SELECT *, largest_gap * sqrt(n * m / (n + m)) AS t
      FROM {compare_distributions(_VALID_DELIVERED_RECORDS, "file_id", MEASUREMENTS)})
"""

_DISCRETE_FIELDS = tuple(field for field in RECORD_FIELDS if field not in MEASUREMENTS)

# Compute the p-value by numerically integrating the chi distribution's upper tail from sqrt(chi-square).
DELIVERY_DRIFT_CATEGORICAL = f"""
WITH tests AS (
    SELECT *, feature IN ('gender', 'smoking_history') AS is_category,
        (n * old_rate + m * new_rate) / (n + m) AS pooled,
        CASE WHEN is_category THEN chi_square WHEN old_rate = new_rate THEN 0
             ELSE abs(old_rate - new_rate) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
        END AS statistic,
        CASE WHEN is_category THEN sqrt(statistic) ELSE statistic END AS root,
        CASE WHEN is_category THEN degrees ELSE 1 END AS k
    FROM {compare_distributions(_VALID_DELIVERED_RECORDS, "file_id", _DISCRETE_FIELDS)})
SELECT batch AS file_id, feature, m AS sample_rows, statistic,
    CASE WHEN statistic IS NULL THEN 0 WHEN statistic = 0 THEN 1 ELSE list_sum([
            CASE WHEN i = 0 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                * pow(root + i / 200, k - 1) * exp(-pow(root + i / 200, 2) / 2)
            FOR i IN range(2000)]) / 600 / pow(2, k / 2 - 1) / gamma(k / 2) END AS p_value,
    p_value < 0.05 AS drifted
FROM tests
"""

_VERIFIED_OUTCOMES = """(
    SELECT created_at, verified_diabetes_label AS diabetes
    FROM assessment_history JOIN ground_truth_labels USING (assessment_id)
    WHERE diabetes IN (0, 1) AND risk_probability BETWEEN 0 AND 1)"""

WEEKLY_OUTCOME_DRIFT = f"""
SELECT batch AS week_start, m AS labelled, new_rate AS positive_rate, jensen_shannon AS score,
    score >= 0.1 AS drifted,
    coalesce(abs(new_rate - old_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)), 0), 0)
        AS z_statistic
FROM (
    SELECT *, (n * old_rate + m * new_rate) / (n + m) AS pooled
    FROM {compare_distributions(_VERIFIED_OUTCOMES, _WEEK, ("diabetes",))})
"""
