"""What-if scenarios: simulate how changes to modifiable fields affect a patient's risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
)

from riskloom.domain import (
    IMMUTABLE_FIELDS,
    MEASUREMENT_RANGES,
    MODIFIABLE_FIELDS,
    PROFILE_FIELDS,
)
from riskloom.functions.risk import risk_score
from riskloom.functions.scalars import (
    all_matches,
    all_of,
    any_of,
    first_match,
    null_to_false,
    log_odds,
    nan_to_null,
    round_half_even,
    sigmoid,
    struct_of,
    sum_of,
)
from riskloom.functions.validity import error_list, field_errors, valid_profile
from riskloom.models.artifact import RiskModel
from riskloom.models.scoring import with_served_risk
from riskloom.operators.explanations import strongest_factors
from riskloom.staging import repartition_for_fan_out

DEFAULT_TARGET = 0.5
TARGET_RANGE = (0.01, 0.99)
DISCLAIMER = "This is a statistical simulation, not medical advice. Discuss any change with a clinician."

# Response columns that are persisted for the requester but excluded from the job's result.
RESPONSE_DETAIL_COLUMNS = ("new_profile", "notice", "errors")

# Healthy goals for the counterfactual search, as (goal value, decimal places) per measurement.
HEALTHY_GOALS = {
    "blood_glucose_level": (99.0, 1),
    "hba1c_level": (5.6, 2),
    "bmi": (24.9, 2),
}
SEARCH_STEPS = 50
FIRST_STEP_FRACTION = 0.1

# Model-free projection coefficients: risk change per measurement unit and per smoking status.
SENSITIVITIES = {"blood_glucose_level": 0.0025, "hba1c_level": 0.065, "bmi": 0.015}
SMOKING_SENSITIVITIES = {
    "No Info": 0.02,
    "former": 0.03,
    "not current": 0.03,
    "ever": 0.04,
    "current": 0.08,
}
LOG_ODDS_PER_RISK = 3.0
DIAGNOSTIC_HBA1C, DIAGNOSTIC_FLOOR = 6.5, 0.48

# Sweep thresholds: the largest risk decrease treated as noise and the smallest change flagged as a jump.
MONOTONICITY_TOLERANCE = 1e-6
JUMP_THRESHOLD = 0.05


def build_scenarios(requests_df: DataFrame) -> DataFrame:
    """Return one row per distinct request with its profile, ``target``, ``is_valid`` and ``proposed``.

    ``proposed`` holds the modifiable fields of the first overrides struct with any non-null field.
    It is null if neither struct has one.
    """

    def parse_overrides(column_name: str) -> Column:
        overrides = {field: col(column_name)[field] for field in PROFILE_FIELDS}
        overrides.update(
            {field: nan_to_null(overrides[field]) for field in MEASUREMENT_RANGES}
        )
        modifiable = struct_of(
            **{field: overrides[field] for field in MODIFIABLE_FIELDS}
        )
        return when(
            any_of(value.isNotNull() for value in overrides.values()), modifiable
        )

    flattened_df = requests_df.select(
        "request_id",
        "patient.*",
        coalesce(nan_to_null(col("target_risk_threshold")), lit(DEFAULT_TARGET)).alias(
            "target"
        ),
        coalesce(
            parse_overrides("overrides"), parse_overrides("modifiable_overrides")
        ).alias("proposed"),
    )
    is_valid = null_to_false(valid_profile() & col("target").between(*TARGET_RANGE))
    return flattened_df.distinct().withColumn("is_valid", is_valid)


def build_responses(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    """Return one response per distinct request: ``new_profile`` and ``notice``, or ``errors`` if invalid."""
    scenarios_df = build_scenarios(requests_df)
    responses_df = search_counterfactuals(
        scenarios_df.filter("is_valid"), model
    ).select(
        "request_id",
        when(isnull("proposed"), "search").otherwise("overrides").alias("handling"),
        "original_probability",
        "counterfactual_probability",
        col("target").alias("target_threshold"),
        "target_achieved",
        *(value.alias(name) for name, value in describe_changes().items()),
        validated_new_profile().alias("new_profile"),
        lit(DISCLAIMER).alias("notice"),
    )
    rejected_df = scenarios_df.filter(~col("is_valid")).select(
        "request_id",
        lit("rejected").alias("handling"),
        scenario_errors().alias("errors"),
    )
    return responses_df.unionByName(rejected_df, allowMissingColumns=True)


def scenario_errors() -> Column:
    """Return a scenario's validation errors as an array of (field_name, error_type)."""
    target_error = when(~col("target").between(*TARGET_RANGE), "out_of_range")
    return error_list(
        {**field_errors(PROFILE_FIELDS), "target_risk_threshold": target_error}
    )


def apply_proposals(valid_df: DataFrame, model: RiskModel) -> DataFrame:
    """Apply each scenario's proposed values and add the original and counterfactual risks."""
    updates = {field: _proposed_value(field) for field in MODIFIABLE_FIELDS}
    return _with_counterfactual_risk(
        _with_original_risk(valid_df, model).withColumns(updates), model
    )


def search_counterfactuals(
    valid_df: DataFrame,
    model: RiskModel,
    key: str = "request_id",
    steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Apply proposals as in `apply_proposals`, and search for a counterfactual where there is no proposal.

    Step 0 applies smoking cessation, and each later ``step`` moves the measurements closer to their
    goals. Select the first step with risk below the target, falling back to the lowest-risk step.
    All steps of a scenario are generated, scored and ranked in one task. Steps after 0 are generated
    only for scenarios that need a search.
    """
    if steps < 2:
        raise ValueError(f"A search needs at least 2 steps, got {steps}")
    has_proposal = isnotnull("proposed")
    is_smoker = col("smoking_history").isin("current", "ever")
    meets_target = (col("original_probability") < col("target")) & ~is_smoker
    can_improve = any_of(
        col(field) > goal for field, (goal, _) in HEALTHY_GOALS.items()
    )
    last_step = when(~has_proposal & ~meets_target & can_improve, steps).otherwise(0)

    step_values = {field: _step_toward_goal(field, steps) for field in HEALTHY_GOALS}
    step_values["smoking_history"] = when(is_smoker, "former").otherwise(
        col("smoking_history")
    )
    updates = {
        f: when(has_proposal, _proposed_value(f)).otherwise(step_values[f])
        for f in MODIFIABLE_FIELDS
    }
    original_df = _with_original_risk(repartition_for_fan_out(valid_df, key), model)
    steps_df = original_df.withColumn("step", explode(sequence(lit(0), last_step)))
    scored_df = _with_counterfactual_risk(steps_df.withColumns(updates), model)

    sort_key = when(col("target_achieved"), 0.0).otherwise(
        col("counterfactual_probability")
    )
    step_rank = row_number().over(Window.partitionBy(key).orderBy(sort_key, "step"))
    return scored_df.withColumn("_place", step_rank).filter("_place = 1").drop("_place")


def build_action_plans(
    profiles_df: DataFrame, model: RiskModel, key: str, target: float
) -> DataFrame:
    """Return risk factors and suggested changes for valid profiles with risk at or above the target."""
    if not TARGET_RANGE[0] <= target <= TARGET_RANGE[1]:
        raise ValueError(
            f"The target must lie in {TARGET_RANGE[0]}..{TARGET_RANGE[1]}, got {target}"
        )
    at_risk_df = with_served_risk(profiles_df, model).filter(
        col("served_risk") >= target
    )
    null_proposal = when(lit(False), struct(*MODIFIABLE_FIELDS))
    scenarios_df = at_risk_df.drop("served_risk").withColumns(
        {"target": lit(target), "proposed": null_proposal}
    )
    changes = describe_changes()
    plan_columns = [
        key,
        "original_probability",
        "counterfactual_probability",
        "target_achieved",
        *changes,
    ]
    plans_df = (
        search_counterfactuals(scenarios_df, model, key)
        .withColumns(changes)
        .select(*plan_columns, "original.*")
    )
    return strongest_factors(plans_df, model, plan_columns).select(
        *plan_columns,
        col("top_increasing").alias("risk_factors"),
        lit(DISCLAIMER).alias("notice"),
    )


def describe_changes() -> dict[str, Column]:
    """Return columns describing the differences between the updated profile and ``original``."""
    original = col("original")

    def if_changed(field: str, value: Column) -> Column:
        return when(col(field) != original[field], value)

    def delta(field: str) -> Column:
        return if_changed(field, round_half_even(col(field) - original[field], 2))

    return {
        "changed_fields": all_matches(
            (col(f) != original[f], f) for f in MODIFIABLE_FIELDS
        ),
        "bmi_delta": delta("bmi"),
        "glucose_delta": delta("blood_glucose_level"),
        "hba1c_delta": delta("hba1c_level"),
        "new_smoking_history": if_changed("smoking_history", col("smoking_history")),
    }


def validated_new_profile() -> Column:
    """Return the updated profile. Fail the job rather than recommend changing an immutable field."""
    immutables_unchanged = all_of(
        col(field) == col("original")[field] for field in IMMUTABLE_FIELDS
    )
    return when(immutables_unchanged, struct(*PROFILE_FIELDS)).otherwise(
        raise_error("A what-if answer changed a frozen field")
    )


def project_linearly(valid_df: DataFrame, model: RiskModel) -> DataFrame:
    """Estimate each proposal's effect from the patient's current risk score and fixed sensitivities."""

    def smoking_effect(status: Column) -> Column:
        return first_match(
            ((status == s, rate) for s, rate in SMOKING_SENSITIVITIES.items()), 0.0
        )

    def apply_diagnostic_floor(risk: Column, hba1c: Column) -> Column:
        return greatest(risk, when(hba1c >= DIAGNOSTIC_HBA1C, DIAGNOSTIC_FLOOR))

    shift = sum_of(
        (_proposed_value(field) - col(field)) * rate
        for field, rate in SENSITIVITIES.items()
    )
    shift += smoking_effect(_proposed_value("smoking_history")) - smoking_effect(
        col("smoking_history")
    )
    score = risk_score(col("served_risk"))
    base_risk = col("base_probability")
    displayed_risk = when(score == 0, 0.05).otherwise(score / 100)
    projected_risk = round_half_even(
        sigmoid(log_odds(base_risk, 0.001) + LOG_ODDS_PER_RISK * shift), 4
    )
    return (
        with_served_risk(valid_df, model)
        .withColumn(
            "base_probability",
            apply_diagnostic_floor(displayed_risk, col("hba1c_level")),
        )
        .withColumn(
            "projected_probability",
            apply_diagnostic_floor(projected_risk, _proposed_value("hba1c_level")),
        )
        .withColumn(
            "probability_delta",
            round_half_even(col("projected_probability") - base_risk, 4),
        )
    )


def measure_sweep_smoothness(
    valid_df: DataFrame, model: RiskModel, field: str
) -> DataFrame:
    """Sweep a measurement over its integer range and report risk decreases and jumps per scenario."""
    low, high = (lit(int(bound)) for bound in MEASUREMENT_RANGES[field])
    sweep_df = repartition_for_fan_out(valid_df, "request_id").withColumn(
        "at", explode(sequence(low, high))
    )
    scored_df = with_served_risk(
        sweep_df.withColumn(field, col("at").cast("double")), model
    )
    risk = col("served_risk")
    risk_delta = col("step")
    sweep_window = Window.partitionBy("request_id").orderBy("at")
    is_jump = F.abs(risk_delta) >= JUMP_THRESHOLD
    summary_df = (
        scored_df.withColumn("step", risk - lag(risk).over(sweep_window))
        .groupBy("request_id")
        .agg(
            count_if(risk_delta < -MONOTONICITY_TOLERANCE).cast("int").alias("falls"),
            count_if(is_jump).cast("int").alias("jumps"),
            F.min(when(is_jump, col("at"))).alias("first_jump_at"),
            F.round(F.max(F.abs(risk_delta)), 9).alias("max_step"),
            F.min(risk).alias("min_risk"),
            F.max(risk).alias("max_risk"),
        )
    )
    return summary_df.withColumn("passed", (col("falls") == 0) & (col("jumps") == 0))


def _proposed_value(field: str) -> Column:
    return coalesce(col("proposed")[field], field)


def _step_toward_goal(field: str, steps: int) -> Column:
    goal, decimals = HEALTHY_GOALS[field]
    value, step = col(field), col("step")
    fraction = FIRST_STEP_FRACTION + (1 - FIRST_STEP_FRACTION) * (step - 1) / (
        steps - 1
    )
    interpolated = round_half_even(value + fraction * (goal - value), decimals)
    return when((step > 0) & (value > goal), interpolated).otherwise(value)


def _with_original_risk(valid_df: DataFrame, model: RiskModel) -> DataFrame:
    scored_df = with_served_risk(valid_df, model, "original_probability")
    return scored_df.withColumn("original", struct(*PROFILE_FIELDS))


def _with_counterfactual_risk(updated_df: DataFrame, model: RiskModel) -> DataFrame:
    scored_df = with_served_risk(updated_df, model, "counterfactual_probability")
    return scored_df.withColumn(
        "target_achieved", col("counterfactual_probability") < col("target")
    )
