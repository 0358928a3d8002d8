"""DuckDB reference queries for the what-if jobs."""

from riskloom.plans.shared_sql import (
    IS_VALID_PROFILE,
    MEASUREMENTS,
    PROFILE_FIELDS,
    assess_profiles,
    round_half_even,
    nan_as_null,
    sigmoid,
)

_MODIFIABLE_FIELDS = ("bmi", "hba1c_level", "blood_glucose_level", "smoking_history")
_MODIFIABLE_COLUMNS_SQL = ", ".join(_MODIFIABLE_FIELDS)


def _override_value(overrides: str, field: str) -> str:
    value = f"{overrides}.{field}"
    return nan_as_null(value) if field in MEASUREMENTS else value


def _has_any_override(overrides: str) -> str:
    return " OR ".join(
        f"{_override_value(overrides, field)} IS NOT NULL" for field in PROFILE_FIELDS
    )


def _proposed_value(field: str) -> str:
    return f"coalesce({_override_value('active', field)}, {field})"


def _step_toward_goal(field: str, goal: float, decimals: int) -> str:
    interpolated = round_half_even(
        f"{field} + ({goal} - {field}) * (40 + 9 * step) / 490", decimals
    )
    return f"CASE WHEN step > 0 AND {field} > {goal} THEN {interpolated} ELSE {field} END AS {field}"


def _smoking_weight(status: str) -> str:
    return f"""CASE {status} WHEN 'No Info' THEN 0.02 WHEN 'former' THEN 0.03
        WHEN 'not current' THEN 0.03 WHEN 'ever' THEN 0.04 WHEN 'current' THEN 0.08 ELSE 0 END"""


_VALID_SCENARIOS = f"""(
    FROM (
        SELECT request_id, patient.*,
            coalesce({nan_as_null("target_risk_threshold")}, 0.5) AS target,
            CASE WHEN {_has_any_override("overrides")} THEN overrides
                 WHEN {_has_any_override("modifiable_overrides")} THEN modifiable_overrides END AS active
        FROM whatif_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
    WHERE {IS_VALID_PROFILE} AND target BETWEEN 0.01 AND 0.99)"""

_ORIGINAL_RISKS = f"(SELECT request_id, served_risk AS original_probability FROM {assess_profiles(_VALID_SCENARIOS)})"

_OVERRIDDEN_PROFILES = f"""(
    SELECT * REPLACE ({", ".join(f"{_proposed_value(field)} AS {field}" for field in _MODIFIABLE_FIELDS)})
    FROM {_VALID_SCENARIOS} WHERE active IS NOT NULL)"""

WHATIF_OVERRIDES = f"""
SELECT request_id, {_MODIFIABLE_COLUMNS_SQL}, original_probability, served_risk AS counterfactual_probability,
    {round_half_even("served_risk - original_probability", 4)} AS probability_delta,
    served_risk < target AS target_achieved
FROM {assess_profiles(_OVERRIDDEN_PROFILES)} JOIN {_ORIGINAL_RISKS} USING (request_id)
"""

_CANDIDATES = f"""(
    SELECT * REPLACE (
        {_step_toward_goal("blood_glucose_level", 99, 1)}, {_step_toward_goal("hba1c_level", 5.6, 2)}, {_step_toward_goal("bmi", 24.9, 2)},
        CASE WHEN smoking_history IN ('current', 'ever') THEN 'former' ELSE smoking_history END
            AS smoking_history)
    FROM {_VALID_SCENARIOS}, range(51) steps (step) WHERE active IS NULL)"""

COUNTERFACTUAL_SEARCH = f"""
SELECT request_id, step::INT AS step, {_MODIFIABLE_COLUMNS_SQL}, original_probability,
    served_risk AS counterfactual_probability, served_risk < target AS target_achieved
FROM {assess_profiles(_CANDIDATES)} JOIN {_ORIGINAL_RISKS} USING (request_id)
WINDOW own AS (PARTITION BY request_id)
QUALIFY step = coalesce(min(step) FILTER (served_risk < target) OVER own,
    arg_min(step, (served_risk, step)) OVER own)
"""


def _delta(field: str) -> str:
    return f"CASE WHEN n.{field} <> o.{field} THEN {round_half_even(f'n.{field} - o.{field}', 2)} END"


_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN n.{field} <> o.{field} THEN '{field}' END"
    for field in ("bmi", "blood_glucose_level", "hba1c_level", "smoking_history")
)

ANSWER_WHATIF_REQUESTS = f"""
WITH answers AS (
    SELECT *, 'overrides' AS handling FROM ({WHATIF_OVERRIDES})
    UNION ALL BY NAME
    SELECT *, 'search' AS handling FROM ({COUNTERFACTUAL_SEARCH})),
described AS (
    SELECT request_id, handling, original_probability, counterfactual_probability,
        target AS target_threshold, target_achieved,
        list_filter([{_CHANGED_FIELDS}], lambda field: field IS NOT NULL) AS changed_fields,
        {_delta("bmi")} AS bmi_delta, {_delta("blood_glucose_level")} AS glucose_delta,
        {_delta("hba1c_level")} AS hba1c_delta,
        nullif(n.smoking_history, o.smoking_history) AS new_smoking_history
    FROM answers n JOIN {_VALID_SCENARIOS} o USING (request_id))
SELECT * REPLACE (coalesce(handling, 'rejected') AS handling)
FROM (SELECT DISTINCT request_id FROM whatif_requests) LEFT JOIN described USING (request_id)
"""

SENSITIVITY_PROJECTION = f"""
WITH shifted AS (
    SELECT request_id, {_proposed_value("hba1c_level")} AS new_hba1c,
        greatest(CASE WHEN served_score = 0 THEN 0.05 ELSE served_score / 100 END,
            CASE WHEN hba1c_level >= 6.5 THEN 0.48 ELSE 0 END) AS base_probability,
        least(greatest(base_probability, 0.001), 0.999) AS p,
        ({_proposed_value("blood_glucose_level")} - blood_glucose_level) * 0.0025
            + (new_hba1c - hba1c_level) * 0.065 + ({_proposed_value("bmi")} - bmi) * 0.015
            + {_smoking_weight(_proposed_value("smoking_history"))} - {_smoking_weight("smoking_history")} AS shift
    FROM {assess_profiles(_VALID_SCENARIOS)} WHERE active IS NOT NULL)
SELECT request_id, base_probability,
    greatest(round({sigmoid("3 * shift + ln(p / (1 - p))")}, 4),
        CASE WHEN new_hba1c >= 6.5 THEN 0.48 ELSE 0 END) AS projected_probability,
    round(projected_probability - base_probability, 4) AS probability_delta
FROM shifted
"""

_GLUCOSE_SWEEP_PROFILES = f"""(
    SELECT * EXCLUDE (active) REPLACE (glucose::DOUBLE AS blood_glucose_level)
    FROM {_VALID_SCENARIOS}, range(30, 501) sweep (glucose))"""

GLUCOSE_SWEEP_AUDIT = f"""
SELECT request_id, (count(*) FILTER (step < -0.000001))::INT AS falls,
    (count(*) FILTER (abs(step) >= 0.05))::INT AS jumps,
    (min(glucose) FILTER (abs(step) >= 0.05))::INT AS first_jump_at,
    round(max(abs(step)), 9) AS max_step, min(served_risk) AS min_risk, max(served_risk) AS max_risk,
    falls = 0 AND jumps = 0 AS passed
FROM (
    SELECT request_id, glucose, served_risk,
        served_risk - lag(served_risk) OVER (PARTITION BY request_id ORDER BY glucose) AS step
    FROM {assess_profiles(_GLUCOSE_SWEEP_PROFILES)})
GROUP BY request_id
"""
