"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries implement each definition as directly as possible, with their own constants and without
optimizing for scale, so that they share no logic with the Spark code.
"""

PROFILE_COLUMNS_SQL = (
    "gender, age, hypertension, heart_disease, smoking_history, bmi, hba1c_level, "
    "blood_glucose_level"
)
MEASUREMENTS = ("age", "bmi", "hba1c_level", "blood_glucose_level")
PROFILE_FIELDS = tuple(PROFILE_COLUMNS_SQL.split(", "))
RECORD_FIELDS = (*PROFILE_FIELDS, "diabetes")
JSON_KEYS = {field: field.replace("hba1c", "HbA1c") for field in RECORD_FIELDS}

VALIDITY_PREDICATES = {
    "gender": "gender IN ('Female', 'Male', 'Other')",
    "age": "(age BETWEEN 0 AND 120 AND NOT isnan(age))",
    "hypertension": "hypertension IN (0, 1)",
    "heart_disease": "heart_disease IN (0, 1)",
    "smoking_history": (
        "smoking_history IN ('never', 'No Info', 'current', 'former', 'ever', 'not current')"
    ),
    "bmi": "(bmi BETWEEN 10 AND 100 AND NOT isnan(bmi))",
    "hba1c_level": "(hba1c_level BETWEEN 3 AND 20 AND NOT isnan(hba1c_level))",
    "blood_glucose_level": (
        "(blood_glucose_level BETWEEN 30 AND 500 AND NOT isnan(blood_glucose_level))"
    ),
    "diabetes": "diabetes IN (0, 1)",
}
IS_VALID_PROFILE = " AND ".join(VALIDITY_PREDICATES[field] for field in PROFILE_FIELDS)
IS_VALID_RECORD = " AND ".join(VALIDITY_PREDICATES.values())

VALID_PROFILES = f"(FROM cohort WHERE {IS_VALID_PROFILE})"
VALID_RECORDS = f"(FROM cohort WHERE {IS_VALID_RECORD})"

AGE_GROUP = """CASE WHEN age < 0 OR isnan(age) THEN NULL WHEN age < 18 THEN '<18'
    WHEN age < 35 THEN '18-35' WHEN age < 50 THEN '36-50' WHEN age < 65 THEN '51-65'
    WHEN age >= 65 THEN '65+' END"""
DERIVED_FEATURES_SQL = f"""{AGE_GROUP} AS age_group,
    CASE WHEN bmi < 0 OR isnan(bmi) THEN NULL WHEN bmi <= 18.5 THEN 'Underweight'
         WHEN bmi <= 24.9 THEN 'Normal' WHEN bmi <= 29.9 THEN 'Overweight'
         WHEN bmi > 29.9 THEN 'Obese' END AS bmi_category,
    hypertension + heart_disease AS cardiometabolic_risk,
    blood_glucose_level * hba1c_level AS glucose_hba1c_interaction,
    age * bmi AS age_bmi_interaction"""

CHAMPION = "(FROM model_versions ORDER BY promoted_at DESC, model_version DESC LIMIT 1)"
VALID_MODEL_VERSIONS = "(FROM model_versions WHERE len(inputs) > 0)"

_TEXT_FIELDS = ("gender", "smoking_history", "age_group", "bmi_category")
_NUMERIC_FIELDS = (
    *MEASUREMENTS,
    "hypertension",
    "heart_disease",
    "cardiometabolic_risk",
    "glucose_hba1c_interaction",
    "age_bmi_interaction",
)


def _lookup_source_field(fields: tuple[str, ...]) -> str:
    return f"CASE i.source_field {' '.join(f'WHEN {f!r} THEN {f}' for f in fields)} END"


INPUT_VALUES = f"""list_transform(m.inputs, lambda i: CASE WHEN i.category IS NULL
    THEN ({_lookup_source_field(_NUMERIC_FIELDS)} - i.mean) / i.scale
    ELSE coalesce({_lookup_source_field(_TEXT_FIELDS)} = i.category, false)::DOUBLE END)"""


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def nan_as_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def sigmoid(value: str) -> str:
    return f"(1 / (1 + exp(-({value}))))"


def round_half_even(value: str, decimals: int) -> str:
    """Build an expression that rounds half to even using decimal arithmetic."""
    scaled = f"(({value})::DECIMAL(28, 12) * {10**decimals})"
    should_truncate = f"abs({scaled} % 2) = 0.5"
    return f"((CASE WHEN {should_truncate} THEN trunc({scaled}) ELSE round({scaled}) END)::DOUBLE / {10**decimals})"


def risk_tier(score: str) -> str:
    return f"CASE WHEN {score} < 30 THEN 'Low' WHEN {score} <= 70 THEN 'Moderate' ELSE 'High' END"


def with_served_risk(relation: str) -> str:
    """Add the served risk, score and tier to a relation with ``probability`` and profile columns."""
    p = "least(greatest(probability, 0.000001), 0.999999)"
    hba1c = "hba1c_level"
    glucose = "blood_glucose_level"
    return f"""(
    SELECT *, round(least(1, greatest(
            {sigmoid(f"ln({p} / (1 - {p})) / 1.15")},
            CASE WHEN {hba1c} >= 6.5 THEN 0.45 + 0.5 * {sigmoid(f"2.5 * ({hba1c} - 6.65)")}
                 WHEN {hba1c} >= 5.7 THEN 0.15 + 0.25 * ({hba1c} - 5.7) ELSE 0 END,
            CASE WHEN {glucose} >= 140 THEN 0.45 + 0.48 * {sigmoid(f"0.035 * ({glucose} - 160)")}
                 WHEN {glucose} >= 100 THEN 0.1 + 0.007 * ({glucose} - 100) ELSE 0 END)
            + greatest(0, 0.001 * ({glucose} - 100)) + greatest(0, 0.015 * ({hba1c} - 5))), 12) AS served_risk,
        round(100 * {round_half_even("served_risk", 2)})::INT AS served_score,
        {risk_tier("served_score")} AS served_tier
    FROM {relation})"""


def with_derived_features(profiles: str) -> str:
    return f"(SELECT *, {DERIVED_FEATURES_SQL} FROM {profiles})"


def tree_nodes(models: str) -> str:
    return f"(SELECT model_version AS version, unnest(nodes, recursive := true) FROM {models})"


def with_model_scores(relation: str, models: str = CHAMPION) -> str:
    """Score each feature row with each model, adding ``version``, inputs ``x``, margin and probability."""
    return f"""(
    WITH RECURSIVE encoded AS MATERIALIZED (
        SELECT r.*, (row_number() OVER ())::INT AS pair, m.model_version AS version, {INPUT_VALUES} AS x,
            m.intercept + list_dot_product(x, list_transform(m.inputs, lambda i: i.weight)) AS linear
        FROM {relation} r, (SELECT model_version, intercept, inputs FROM {models}) m),
    numbered AS MATERIALIZED (SELECT *, (row_number() OVER ())::INT AS place FROM {tree_nodes(models)}),
    branches AS MATERIALIZED (
        SELECT n.place, n.input_no, n.threshold, b.place AS below, a.place AS above
        FROM numbered n
        JOIN numbered b ON (b.version, b.tree_no, b.node_no) = (n.version, n.tree_no, n.below)
        JOIN numbered a ON (a.version, a.tree_no, a.node_no) = (n.version, n.tree_no, n.above)
        WHERE n.leaf_value IS NULL),
    walk AS (
        SELECT pair, place FROM encoded JOIN numbered USING (version) WHERE node_no = 0
        UNION ALL
        SELECT pair, CASE WHEN x[input_no + 1] < threshold THEN below ELSE above END
        FROM walk JOIN branches USING (place) JOIN (SELECT pair, x FROM encoded) USING (pair)),
    reached AS (SELECT pair, sum(leaf_value) AS leaves FROM walk JOIN numbered USING (place) GROUP BY pair)
    SELECT encoded.* EXCLUDE (pair, linear), linear + coalesce(leaves, 0) AS margin,
        {sigmoid("margin")} AS probability
    FROM encoded LEFT JOIN reached USING (pair))"""


def assess_profiles(profiles: str, models: str = CHAMPION) -> str:
    return with_served_risk(with_model_scores(with_derived_features(profiles), models))


def parse_json_profile(relation: str, json_column: str) -> str:
    """Parse a JSON column, adding ``is_object`` and each field's value and JSON type (``<field>_type``)."""

    def extract_field(field: str) -> str:
        type_column = f"{field}_type"
        raw_value = f"json_extract_string(doc, '$.{JSON_KEYS[field]}')"
        if field in _TEXT_FIELDS:
            value = f"CASE WHEN {type_column} = 'VARCHAR' THEN {raw_value} END"
        else:
            is_number = f"{type_column} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
            if field in MEASUREMENTS:
                is_number += (
                    rf" OR regexp_full_match({raw_value}, '-?[0-9]+(\.[0-9]+)?')"
                )
            value = f"CASE WHEN {is_number} THEN TRY_CAST({raw_value} AS DOUBLE) END"
        return f"json_type(doc, '$.{JSON_KEYS[field]}') AS {type_column}, {value} AS {field}"

    return f"""(
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        {", ".join(map(extract_field, PROFILE_FIELDS))}
    FROM (SELECT *, CASE WHEN json_valid({json_column}) THEN {json_column} END AS doc FROM {relation}))"""


PARSED_REQUESTS = parse_json_profile(
    "(SELECT DISTINCT * FROM predict_requests)", "body"
)
VALID_REQUESTS = f"(FROM {PARSED_REQUESTS} WHERE {IS_VALID_PROFILE})"
PARSED_ASSESSMENTS = parse_json_profile("assessment_history", "input_features")
VALID_ASSESSMENTS = f"(FROM {PARSED_ASSESSMENTS} WHERE {IS_VALID_PROFILE})"


def metrics(relation: str, group_keys: str) -> str:
    """Compute counts and classification metrics per group from label ``y`` and probability ``p``.

    Undefined metrics are null. Average precision is the mean of the precision at each positive
    example, and ROC AUC is computed from ranks.
    """
    return f"""(
    SELECT {group_keys}, count(*) AS support, count(*) FILTER (y = 1) AS positives,
        support - positives AS negatives,
        count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
        count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 1 AND p >= 0.5) AS tp,
        tp / nullif(tp + fp, 0) AS precision, tp / nullif(positives, 0) AS recall,
        fp / nullif(negatives, 0) AS false_positive_rate,
        CASE WHEN tp > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
        avg(precision_here) FILTER (y = 1) AS average_precision,
        CASE WHEN negatives > 0 THEN average_precision END AS pr_auc,
        (avg(mid_rank) FILTER (y = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
        avg((p - y) ^ 2) AS brier_score, avg(p) AS mean_score
    FROM (
        SELECT {group_keys}, y, p, avg(y) OVER (PARTITION BY {group_keys} ORDER BY p DESC) AS precision_here,
            (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM {relation} WINDOW rising AS (PARTITION BY {group_keys} ORDER BY p))
    GROUP BY {group_keys})"""


def unpivot_slices(relation: str) -> str:
    """Unpivot gender and age group into ``attribute`` and ``slice_value``, two rows per input row."""
    return f"""(
    SELECT *, unnest(['gender', 'age_group']) AS attribute,
        unnest([coalesce(gender, 'Unknown'), coalesce({AGE_GROUP}, 'Unknown')]) AS slice_value
    FROM {relation})"""
