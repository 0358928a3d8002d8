"""Convert raw model probabilities to patient-facing risks, scores and tiers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, rint

from riskloom.domain import DECISION_THRESHOLD
from riskloom.functions.reuse import reused
from riskloom.functions.scalars import (
    first_match,
    log_odds,
    round_to_scaled_int,
    sigmoid,
    sum_of,
)

TEMPERATURE = 1.15
TIERS = ("Low", "Moderate", "High")

# Rule-based fallback: (threshold, points) pairs per field. Only the highest threshold reached counts.
RULE_POINTS = {
    "blood_glucose_level": ((200, 45), (140, 25), (100, 10)),
    "hba1c_level": ((7.0, 35), (6.0, 20), (5.7, 8)),
    "bmi": ((35, 15), (30, 10), (25, 5)),
    "age": ((60, 8), (45, 4)),
    "hypertension": ((1, 6),),
    "heart_disease": ((1, 6),),
}
RULE_BASE_POINTS = 5
RULE_MAX_POINTS = 99


@reused
def served_risk(probability: str = "probability") -> Column:
    """Compute the served risk from the raw probability column and the row's HbA1c and glucose.

    Temperature scaling reduces model overconfidence. Floors enforce a minimum risk when a reading is
    in the prediabetic or diabetic range, and two small linear terms let the risk increase where the
    model output is flat. The result is rounded to 12 decimals so equal risks compare equal across machines.
    """
    hba1c = col("hba1c_level")
    glucose = col("blood_glucose_level")
    scaled = sigmoid(log_odds(col(probability)) / TEMPERATURE)
    floored = greatest(scaled, _hba1c_floor(hba1c), _glucose_floor(glucose))
    adjusted = (
        floored
        + _excess_over_normal(glucose, 100.0) * 0.001
        + _excess_over_normal(hba1c, 5.0) * 0.015
    )
    return rint(least(adjusted, lit(1.0)) * 1e12) / 1e12


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is at or above the decision threshold, otherwise 0."""
    return (probability >= DECISION_THRESHOLD).cast("int")


def risk_score(risk: Column) -> Column:
    """Convert a risk to an integer score from 0 to 100."""
    return round_to_scaled_int(risk, 2).cast("int")


def risk_tier(score: Column, moderate_min: int = 30, moderate_max: int = 70) -> Column:
    """Map a risk score to its tier name."""
    low, moderate, high = TIERS
    return first_match(
        [(score < moderate_min, low), (score <= moderate_max, moderate)], high
    )


def risk_outputs(risk: Column) -> dict[str, Column]:
    """Return the predicted class, score and tier of a served risk, for use with ``withColumns``."""
    score = risk_score(risk)
    return {
        "prediction": predicted_class(risk),
        "risk_score": score,
        "risk_category": risk_tier(score),
    }


@reused
def rule_points() -> Column:
    """Compute a fallback risk score from clinical thresholds, used when no model is available."""
    total_points = sum_of(
        first_match(
            ((col(field) >= threshold, points) for threshold, points in bands), 0
        )
        for field, bands in RULE_POINTS.items()
    )
    return least(total_points + RULE_BASE_POINTS, lit(RULE_MAX_POINTS))


def _hba1c_floor(hba1c: Column) -> Column:
    diabetic_floor = 0.45 + 0.5 * sigmoid(2.5 * (hba1c - 6.65))
    prediabetic_floor = 0.15 + 0.25 * (hba1c - 5.7)
    return first_match(
        [(hba1c >= 6.5, diabetic_floor), (hba1c >= 5.7, prediabetic_floor)], 0.0
    )


def _glucose_floor(glucose: Column) -> Column:
    diabetic_floor = 0.45 + 0.48 * sigmoid(0.035 * (glucose - 160.0))
    prediabetic_floor = 0.1 + 0.007 * (glucose - 100.0)
    return first_match(
        [(glucose >= 140.0, diabetic_floor), (glucose >= 100.0, prediabetic_floor)], 0.0
    )


def _excess_over_normal(reading: Column, normal: float) -> Column:
    return greatest(reading - normal, lit(0.0))
