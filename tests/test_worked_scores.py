"""Test encoding, scoring and drift reports on small synthetic datasets against hand-computed results."""

import json
import math

from riskloom.models.artifact import ModelInput
from riskloom.plans import (
    candidates,
    history,
    preparation,
    production,
    run_history,
    whatif,
)
from tests import tables
from tests.comparison import assert_table
from tests.tables import (
    make_assessment,
    at,
    body,
    make_hba1c_model,
    label,
    make_profile,
    make_record,
    scores,
    write_tables,
)

# The model predicts ~0, so served risk is the glucose floor plus increment: 0.24 + 0.02 at 120, 0.69 + 0.06 at 160.
FLOORS_ONLY_REGISTRY = [make_hba1c_model("1", 0.0, intercept=-40.0)]
RAISED = {"blood_glucose_level": 120.0}
HIGH = {"blood_glucose_level": 160.0}


def make_model_registry(
    *inputs: ModelInput, intercept: float = 0.0
) -> list[tables.Row]:
    artifact_fields = {
        "inputs": [entry._asdict() for entry in inputs],
        "background": [[0.0] * len(inputs)],
    }
    return [make_hba1c_model("1", 0.0, intercept, **artifact_fields)]


def test_design_matrix_encodes_records_with_stored_scales_and_categories(
    spark, tmp_path
):
    age_input = ModelInput("num__age", "age", mean=40.0, scale=2.0)
    models = make_model_registry(
        age_input, ModelInput("cat__gender_Female", "gender", "Female")
    )
    cohort = [
        make_record(1),
        make_record(2, None, gender="female", age=38),
        make_record(3, age=121),
    ]
    result_df = preparation.design_matrix(
        spark, write_tables(tmp_path, cohort=cohort, model_versions=models)
    )
    assert_table(
        result_df,
        "record_id features unseen_fields",
        (1, [2.0, 1.0], 0),
        (2, [-1.0, 0.0], 1),
    )


def test_preprocessor_fits_on_valid_records_and_uses_unit_scale_for_constant_features(
    spark, tmp_path
):
    cohort = [
        make_record(1, age=20),
        make_record(2, age=40, gender="Male"),
        make_record(3, age=130, gender="Other"),
    ]
    fitted_df = preparation.preprocessor_fit(
        spark, write_tables(tmp_path, cohort=cohort)
    )
    assert_table(
        fitted_df.filter(
            "source_field IN ('age', 'bmi', 'gender', 'age_group', 'hypertension')"
        ),
        "input_no feature mean scale",
        (0, "num__age", 30.0, 10.0),
        (1, "num__bmi", 24.0, 1.0),
        (6, "cat__gender_Female", 0.0, 1.0),
        (7, "cat__gender_Male", 0.0, 1.0),
        (9, "cat__age_group_18-35", 0.0, 1.0),
        (10, "cat__age_group_36-50", 0.0, 1.0),
        (12, "bin__hypertension", 0.0, 1.0),
    )


def test_adjusted_risk_applies_floors_and_increments_and_caps_at_one(spark, tmp_path):
    cohort = [
        make_record(1),
        make_record(2, **RAISED),
        make_record(3, **HIGH),
        make_record(4, hba1c_level=6.2),
        make_record(5),
    ]
    scored_rows = scores(
        "made_up", "test", [(0, 0.5), (0, 0.0), (1, 1.0), (0, 0.0), (0, 1.5)]
    )
    assert_table(
        candidates.adjusted_risk(
            spark, write_tables(tmp_path, cohort=cohort, scored_rows=scored_rows)
        ),
        "record_id served_risk prediction risk_score risk_category",
        (1, 0.5, 1, 50, "Moderate"),
        (2, 0.26, 0, 26, "Low"),
        (3, 1.0, 1, 100, "High"),
        (4, 0.275 + 0.018, 0, 29, "Low"),
    )


def test_run_metrics_include_only_numeric_metrics_from_parseable_leaderboards(
    spark, tmp_path
):
    champion = {
        "model_name": "a",
        "val_metrics": {"recall": 0.5, "f1": None, "other": 1},
    }
    challenger = {"model_name": "b", "test_metrics": {"confusion_matrix": {"tp": 7}}}
    report = json.dumps({"champion": champion, "leaderboard": [champion, challenger]})
    runs = [
        {"run_id": 1, "comparison_report": report},
        {"run_id": 2, "comparison_report": report[:-1]},
    ]
    assert_table(
        run_history.run_metrics_long(spark, write_tables(tmp_path, run_reports=runs)),
        "run_id entry_no model_name metric_name metric_value",
        (1, 1, "a", "val_recall", 0.5),
        (1, 2, "b", "test_tp", 7.0),
    )


def test_whatif_preserves_immutable_fields_and_does_not_merge_override_sets(
    spark, tmp_path
):
    requests = [
        tables.make_whatif_request(
            1, make_profile(**HIGH), overrides={**RAISED, "age": 20.0}
        ),
        tables.make_whatif_request(
            2,
            make_profile(**HIGH),
            overrides={"age": 20.0},
            modifiable_overrides=RAISED,
        ),
        tables.make_whatif_request(
            3, make_profile(**HIGH), 0.26, modifiable_overrides=RAISED
        ),
        tables.make_whatif_request(4, make_profile(**HIGH)),
    ]
    assert_table(
        whatif.whatif_overrides(
            spark,
            write_tables(
                tmp_path, whatif_requests=requests, model_versions=FLOORS_ONLY_REGISTRY
            ),
        ),
        "request_id blood_glucose_level counterfactual_probability probability_delta target_achieved",
        (1, 120.0, 0.26, -0.49, True),
        (2, 160.0, 0.75, 0.0, False),
        (3, 120.0, 0.26, -0.49, False),
    )


def test_rescoring_counts_assessments_and_patients_per_risk_category_transition(
    spark, tmp_path
):
    payloads = [body(**HIGH), body(**HIGH), body(**RAISED), "{}"]
    assessments = [
        make_assessment(i, input_features=features)
        for i, features in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path, assessment_history=assessments, model_versions=FLOORS_ONLY_REGISTRY
    )
    assert_table(
        history.rescore_history_migration(spark, data_dir),
        "old_category new_category assessments patients mean_old_score mean_new_score share",
        ("Low", "High", 2, 1, 20.0, 75.0, 2 / 3),
        ("Low", "Low", 1, 1, 20.0, 26.0, 1 / 3),
    )


def test_recall_gap_excludes_small_sample_slices(spark, tmp_path):
    gender_risk_pairs = (
        [("Female", 0.5)] * 30
        + [("Male", 0.9), ("Male", 0.4)] * 15
        + [("Other", 0.1)] * 29
    )
    assessments = [
        make_assessment(i, input_features=body(gender=gender), risk_probability=risk)
        for i, (gender, risk) in enumerate(gender_risk_pairs)
    ]
    labels = [label(i, 1) for i in range(len(gender_risk_pairs))]
    data_dir = write_tables(
        tmp_path, assessment_history=assessments, ground_truth_labels=labels
    )
    assert_table(
        production.production_fairness(spark, data_dir).filter("attribute = 'gender'"),
        "slice_value support small_sample recall false_positive_rate recall_gap",
        ("Female", 30, False, 1.0, None, 0.5),
        ("Male", 30, False, 0.5, None, 0.5),
        ("Other", 29, True, 0.0, None, 0.5),
    )
