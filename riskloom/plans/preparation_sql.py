"""DuckDB SQL equivalents of the data preparation jobs whose results do not depend on randomness."""

from riskloom.plans.audit_sql import COHORT_WITHOUT_NAN
from riskloom.plans.shared_sql import (
    CHAMPION,
    DERIVED_FEATURES_SQL,
    INPUT_VALUES,
    MEASUREMENTS,
    VALIDITY_PREDICATES,
    PROFILE_COLUMNS_SQL,
    VALID_PROFILES,
    VALID_RECORDS,
    with_derived_features,
    union_all,
)

DEDUP_COHORT = f"""
SELECT min(record_id) AS record_id, {PROFILE_COLUMNS_SQL}, diabetes, count(*) AS copies
FROM {COHORT_WITHOUT_NAN} GROUP BY {PROFILE_COLUMNS_SQL}, diabetes
"""

ENGINEERED_FEATURES = f"SELECT record_id, {PROFILE_COLUMNS_SQL}, {DERIVED_FEATURES_SQL} FROM {VALID_PROFILES}"

STRATIFIED_SPLIT_SUMMARY = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (diabetes = 1) AS p, (3 * n + 9) // 10 AS held_out,
        (held_out + 1) // 2 AS test, held_out - test AS val, n - held_out AS train,
        (2 * p * train + n) // nullif(2 * n, 0) AS train_p,
        (2 * (p - train_p) * val + held_out) // nullif(2 * held_out, 0) AS val_p
    FROM (SELECT DISTINCT {PROFILE_COLUMNS_SQL}, diabetes FROM {VALID_RECORDS}))
SELECT *, positives / records AS positive_rate
FROM (SELECT unnest(['train', 'val', 'test']) AS split, unnest([train, val, test]) AS records,
          unnest([train_p, val_p, p - train_p - val_p]) AS positives
      FROM sizes)
WHERE records > 0
"""

_SCALED_FIELDS = (*MEASUREMENTS, "glucose_hba1c_interaction", "age_bmi_interaction")
_INPUTS = [
    *(
        f"""'num__{field}', '{field}', NULL, avg({field}),
        CASE WHEN count(DISTINCT {field}) = 1 THEN 1 ELSE stddev_pop({field}) END FROM training"""
        for field in _SCALED_FIELDS
    ),
    *(
        f"'cat__{field}_' || {field}, '{field}', {field}, 0, 1 FROM training"
        for field in ("gender", "smoking_history", "age_group", "bmi_category")
    ),
    *(
        f"'bin__{field}', '{field}', NULL, 0, 1"
        for field in ("hypertension", "heart_disease", "cardiometabolic_risk")
    ),
]

PREPROCESSOR_FIT = f"""
WITH training AS (FROM {with_derived_features(VALID_RECORDS)}),
inputs (place, feature, source_field, category, mean, scale) AS (
    {union_all(f"SELECT DISTINCT {position}, {input_sql}" for position, input_sql in enumerate(_INPUTS))})
SELECT feature, (row_number() OVER (ORDER BY place, category) - 1)::INT AS input_no, source_field,
    category, mean, scale
FROM inputs WHERE EXISTS (FROM training)
"""

DESIGN_MATRIX = f"""
SELECT record_id, features,
    (list_unique([i.source_field FOR i IN inputs IF i.category IS NOT NULL])
     - list_unique([i.source_field FOR i, n IN inputs IF i.category IS NOT NULL AND features[n] = 1])
    )::INT AS unseen_fields
FROM (
    SELECT record_id, m.inputs, {INPUT_VALUES} AS features FROM {with_derived_features("cohort")}, {CHAMPION} m
    WHERE {" AND ".join(VALIDITY_PREDICATES[f] for f in (*MEASUREMENTS, "hypertension", "heart_disease"))})
"""
