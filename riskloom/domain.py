"""Clinical domain definitions: patient profile fields and their allowed values."""

PROFILE_FIELDS = (
    "gender",
    "age",
    "hypertension",
    "heart_disease",
    "smoking_history",
    "bmi",
    "hba1c_level",
    "blood_glucose_level",
)
OUTCOME = "diabetes"
RECORD_FIELDS = (*PROFILE_FIELDS, OUTCOME)

# Inclusive physiological bounds, in years, kg/m², percent and mg/dL.
MEASUREMENT_RANGES = {
    "age": (0.0, 120.0),
    "bmi": (10.0, 100.0),
    "hba1c_level": (3.0, 20.0),
    "blood_glucose_level": (30.0, 500.0),
}

# Allowed values of the categorical fields.
CATEGORIES = {
    "gender": ("Female", "Male", "Other"),
    "smoking_history": ("never", "No Info", "current", "former", "ever", "not current"),
}

FLAGS = ("hypertension", "heart_disease", OUTCOME)

# Fields a patient can change; the other profile fields are held constant in what-if scenarios.
MODIFIABLE_FIELDS = ("bmi", "blood_glucose_level", "hba1c_level", "smoking_history")
IMMUTABLE_FIELDS = tuple(
    field for field in PROFILE_FIELDS if field not in MODIFIABLE_FIELDS
)

DECISION_THRESHOLD = 0.5


def get_serialized_name(field: str) -> str:
    """Return the field name used in CSV headers and JSON documents."""
    return "HbA1c_level" if field == "hba1c_level" else field
