"""What-if analysis jobs that use the champion model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.scalars import round_half_even
from riskloom.models.registry import load_champion
from riskloom.operators import whatif
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import Table
from riskloom.sources.tables import read_table, read_valid_profiles

_NEW_VALUES = ("bmi", "hba1c_level", "blood_glucose_level", "smoking_history")
_RISKS = ("original_probability", "counterfactual_probability")


def answer_whatif_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the change in risk for each what-if request, using its overrides or a counterfactual search.

    Returns one row per distinct request, with its ``handling``, the original and counterfactual risk,
    and the changed fields. Age, gender and diagnoses are never modified. The ``whatif_answers`` table
    also stores each full counterfactual profile with a medical disclaimer, and the field errors of
    rejected requests.
    """
    requests = read_table(spark, data_dir, "whatif_requests")
    answers_table = Table(resolve_output_dir(spark, output_dir) / "whatif_answers")
    answers_table.replace(
        whatif.build_responses(requests, load_champion(spark, data_dir))
    )
    return answers_table.read().drop(*whatif.RESPONSE_DETAIL_COLUMNS)


def whatif_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore patient profiles with the requested overrides applied.

    Returns one row per valid request with overrides. Only BMI, HbA1c, glucose and smoking history are
    modifiable; other overrides are ignored.
    """
    scenarios = _read_scenarios(spark, data_dir).filter(
        "is_valid AND proposed IS NOT NULL"
    )
    original_risk, counterfactual_risk = map(col, _RISKS)
    return whatif.apply_proposals(scenarios, load_champion(spark, data_dir)).select(
        "request_id",
        *_NEW_VALUES,
        *_RISKS,
        round_half_even(counterfactual_risk - original_risk, 4).alias(
            "probability_delta"
        ),
        "target_achieved",
    )


def counterfactual_search(
    spark: SparkSession, data_dir: str, steps: int = whatif.SEARCH_STEPS
) -> DataFrame:
    """Search for a counterfactual profile that brings each patient's risk below their target.

    Smoking cessation is applied first, then elevated measurements move toward healthy values in up to
    ``steps`` increments. Returns one row per valid request without overrides: the first step that
    achieves the target, or the lowest-risk step if none does.
    """
    scenarios = _read_scenarios(spark, data_dir).filter("is_valid AND proposed IS NULL")
    counterfactuals = whatif.search_counterfactuals(
        scenarios, load_champion(spark, data_dir), steps=steps
    )
    return counterfactuals.select(
        "request_id", "step", *_NEW_VALUES, *_RISKS, "target_achieved"
    )


def cohort_action_plans(
    spark: SparkSession, data_dir: str, target: float = whatif.DEFAULT_TARGET
) -> DataFrame:
    """Build outreach action plans for at-risk patients in the cohort.

    Returns one row per valid profile whose served risk is at least ``target``, with its top
    ``risk_factors`` and the changes that `counterfactual_search` would find.
    """
    champion = load_champion(spark, data_dir)
    return whatif.build_action_plans(
        read_valid_profiles(spark, data_dir), champion, "record_id", target
    )


def sensitivity_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of overrides heuristically, as a fallback when rescoring is unavailable.

    Returns one row per valid request with overrides. Each changed value shifts the log-odds of the
    patient's current score linearly, with a fixed coefficient.
    """
    scenarios = _read_scenarios(spark, data_dir).filter(
        "is_valid AND proposed IS NOT NULL"
    )
    return whatif.project_linearly(scenarios, load_champion(spark, data_dir)).select(
        "request_id", "base_probability", "projected_probability", "probability_delta"
    )


def glucose_sweep_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that served risk is monotonic and smooth in glucose, since drops and jumps confuse patients.

    Scores each valid request at every integer glucose value in the allowed range. Returns one row per
    request with the number of drops and jumps. Violations are reported but do not fail the job.
    """
    scenarios = _read_scenarios(spark, data_dir).filter("is_valid")
    return whatif.measure_sweep_smoothness(
        scenarios, load_champion(spark, data_dir), "blood_glucose_level"
    )


def _read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return whatif.build_scenarios(read_table(spark, data_dir, "whatif_requests"))
