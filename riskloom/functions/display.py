"""Plain-language labels and unit-formatted values for patients."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    when,
)

from riskloom.domain import PROFILE_FIELDS
from riskloom.functions.reuse import reused

# Patient-facing labels for profile fields and derived fields.
FIELD_LABELS = {
    "gender": "Biological Sex",
    "age": "Age",
    "hypertension": "High Blood Pressure",
    "heart_disease": "Heart Disease History",
    "smoking_history": "Smoking Status",
    "bmi": "Body Mass Index (BMI)",
    "hba1c_level": "HbA1c (Average Blood Sugar)",
    "blood_glucose_level": "Blood Sugar Level",
    "age_group": "Age Bracket",
    "bmi_category": "Weight Category",
    "cardiometabolic_risk": "Heart & Metabolic Health Score",
    "glucose_hba1c_interaction": "Blood Sugar & HbA1c Combined Effect",
    "age_bmi_interaction": "Age & Weight Combined Effect",
}

# Patient-facing labels for one-hot indicators, keyed by field and category.
CATEGORY_LABELS = {
    "gender": {"Female": "Female", "Male": "Male", "Other": "Other Gender"},
    "smoking_history": {
        "never": "Non-Smoker",
        "No Info": "Smoking Status Unknown",
        "current": "Current Smoker",
        "former": "Former Smoker",
        "ever": "Has Smoked Before",
        "not current": "Not Currently Smoking",
    },
    "bmi_category": {
        "Underweight": "Underweight",
        "Normal": "Normal Weight",
        "Overweight": "Overweight",
        "Obese": "Obese",
    },
}

# Unit suffix for each measurement.
UNITS = {
    "age": " years",
    "bmi": " kg/m²",
    "hba1c_level": "%",
    "blood_glucose_level": " mg/dL",
}
_ONE_DECIMAL_FIELDS = ("bmi", "hba1c_level")


def display_label(field: str, category: str | None = None) -> str:
    """Return the display label for a field, or for its one-hot indicator if ``category`` is given."""
    if category is None:
        return FIELD_LABELS[field]
    return CATEGORY_LABELS.get(field, {}).get(
        category, f"{FIELD_LABELS[field]}: {category}"
    )


@reused
def display_value(field: str, category: str | None = None) -> Column:
    """Format a valid field value with its unit, or as Yes/No if ``category`` is given.

    Numeric derived features are not meaningful to patients, so they return null.
    """
    value = col(field)
    if category is not None:
        return when(value == category, "Yes").otherwise("No")
    if field not in PROFILE_FIELDS:
        return lit(None).cast("string")
    if field not in UNITS:
        return value.cast("string")
    if field in _ONE_DECIMAL_FIELDS:
        formatted = value.cast("decimal(10,1)").cast("string")
    else:
        formatted = _format_decimal(value)
    return concat(formatted, lit(UNITS[field]))


def _format_decimal(value: Column) -> Column:
    """Format a number from 0 to 10^7 without scientific notation or trailing zeros."""
    text = F.abs(value).cast("string")
    digits = replace(substring_index(text, "E", 1), lit("."))
    leading_zeros = repeat(lit("0"), substring_index(text, "E-", -1).cast("int") - 1)
    fixed_point = when(
        text.contains("E-"), concat(lit("0."), leading_zeros, digits)
    ).otherwise(text)
    return regexp_replace(fixed_point, r"\.?0+$", "")
