"""Clinical features derived from a patient profile, and one-hot encoding of categorical fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, col, isnan, when

from riskloom.functions.reuse import reused
from riskloom.functions.scalars import any_of, first_match

# Upper bounds of the age groups (exclusive) and BMI categories (inclusive).
AGE_GROUPS = ((18.0, "<18"), (35.0, "18-35"), (50.0, "36-50"), (65.0, "51-65"))
OLDEST_AGE_GROUP = "65+"
BMI_CATEGORIES = ((18.5, "Underweight"), (24.9, "Normal"), (29.9, "Overweight"))
HEAVIEST_BMI_CATEGORY = "Obese"
OBESITY_BMI = 30.0

DERIVED_FIELDS = (
    "age_group",
    "bmi_category",
    "cardiometabolic_risk",
    "glucose_hba1c_interaction",
    "age_bmi_interaction",
)


@reused
def age_group() -> Column:
    """Return the age group, or null if ``age`` is missing or negative."""
    age = col("age")
    group = first_match(
        ((age < upper_bound, label) for upper_bound, label in AGE_GROUPS),
        OLDEST_AGE_GROUP,
    )
    return when(_is_valid_measurement(age), group)


@reused
def bmi_category() -> Column:
    """Return the BMI category, or null if ``bmi`` is missing or negative."""
    bmi = col("bmi")
    cases = ((bmi <= upper_bound, label) for upper_bound, label in BMI_CATEGORIES)
    return when(_is_valid_measurement(bmi), first_match(cases, HEAVIEST_BMI_CATEGORY))


def cardiometabolic_count() -> Column:
    """Count cardiovascular conditions. This is the feature definition used in training."""
    return col("hypertension") + col("heart_disease")


def cardiometabolic_flag() -> Column:
    """Flag any cardiovascular condition or obesity. This is the feature definition used in online scoring."""
    return ((cardiometabolic_count() > 0) | (col("bmi") >= OBESITY_BMI)).cast("int")


def derived_fields() -> dict[str, Column]:
    """Return the five derived feature expressions, for use with ``withColumns``."""
    return {
        "age_group": age_group(),
        "bmi_category": bmi_category(),
        "cardiometabolic_risk": cardiometabolic_count(),
        "glucose_hba1c_interaction": col("blood_glucose_level") * col("hba1c_level"),
        "age_bmi_interaction": col("age") * col("bmi"),
    }


def indicator_name(field: str, category: str) -> str:
    return f"cat__{field}_{category}"


def indicator(field: str, category: str) -> Column:
    """Return 1 if the field equals the category and 0 otherwise, including for nulls."""
    return col(field).eqNullSafe(category).cast("double")


def decode_indicators(indicators: Mapping[str, Column]) -> tuple[Column, Column]:
    """Return the label of the largest indicator (first on ties) and whether any indicator is nonzero."""
    max_value = array_max(array(*indicators.values()))
    label = first_match(
        (value == max_value, name) for name, value in indicators.items()
    )
    return label, any_of(value != 0 for value in indicators.values())


def _is_valid_measurement(value: Column) -> Column:
    return (value >= 0) & ~isnan(value)
