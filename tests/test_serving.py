import json

import pytest

from riskloom.domain import PROFILE_FIELDS
from riskloom.errors import ModelUnavailableError
from riskloom.operators.whatif import DISCLAIMER
from riskloom.plans.explanations_sql import EXPLAIN_REQUESTS
from riskloom.plans.serving import score_requests
from riskloom.plans.serving_sql import ACCEPTED_ASSESSMENTS
from riskloom.plans.whatif import (
    answer_whatif_requests,
    cohort_action_plans,
    glucose_sweep_audit,
)
from riskloom.plans.whatif_sql import ANSWER_WHATIF_REQUESTS
from riskloom.sources.files import Location
from riskloom.sources.outputs import Table
from tests.comparison import (
    assert_matches_sql,
    assert_scalable_plan,
    collect_by_key,
    get_query_plan,
    run_sql,
)
from tests.odd_rows import HIGH_RISK_PROFILE
from tests.tables import (
    make_assessment,
    body,
    make_hba1c_model,
    make_profile,
    make_record,
    request,
    read_table_rows,
    make_whatif_request,
    write_tables,
)


def test_accepted_requests_get_champion_scores_and_new_ids(spark, tiny_dir):
    result = score_requests(spark, tiny_dir)
    accepted_df = result.filter("status = 'accepted'")
    assert_matches_sql(
        accepted_df.drop("status", "patient_id", "assessment_id"),
        tiny_dir,
        ACCEPTED_ASSESSMENTS,
    )

    responses = collect_by_key(result, "request_id")
    assert responses.keys() == {
        row["request_id"] for row in read_table_rows(tiny_dir, "predict_requests")
    }
    assert {
        value
        for row in result.filter("status = 'rejected'").collect()
        for value in row[2:]
    } == {None}
    history = read_table_rows(tiny_dir, "assessment_history")
    assert (
        collect_by_key(accepted_df, "assessment_id")
        .keys()
        .isdisjoint(row["assessment_id"] for row in history)
    )
    anonymous = collect_by_key(
        accepted_df.filter("given_patient_id IS NULL"), "patient_id"
    )
    assert anonymous and anonymous.keys().isdisjoint(
        row["patient_id"] for row in history
    )


def test_rerun_preserves_existing_responses_and_appends_only_new_requests(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        predict_requests=[
            request(5, body(age="44", patient_id="p")),
            request(6, body(bmi=5)),
        ]
        * 2,
        assessment_history=[make_assessment(70)],
        model_versions=[make_hba1c_model("1", 2.0)],
    )
    first_run = collect_by_key(
        score_requests(spark, data_dir, output_dir), "request_id"
    )
    write_tables(
        tmp_path,
        predict_requests=[request(1, body())],
        model_versions=[make_hba1c_model("2", 1.0)],
    )
    second_run = collect_by_key(
        score_requests(spark, data_dir, output_dir), "request_id"
    )
    assert second_run == {**first_run, 1: second_run[1]}

    output = Location(spark, output_dir)
    history = collect_by_key(
        Table(output / "assessment_history.parquet").read(), "assessment_id"
    )
    assert {
        assessment_id: row["request_id"] for assessment_id, row in history.items()
    } == {70: None, 71: 5, 72: 1}
    assert json.loads(history[71]["input_features"]) == json.loads(body())
    (rejected,) = Table(output / "quarantine").read().collect()
    assert (rejected["body"], dict(rejected["errors"])) == (
        body(bmi=5),
        {"bmi": "out_of_range"},
    )


def test_scoring_raises_without_champion(spark, tmp_path):
    with pytest.raises(ModelUnavailableError):
        score_requests(
            spark, write_tables(tmp_path, predict_requests=[request(1, body())])
        )


def test_whatif_responses_include_new_profile_and_disclaimer_or_errors(
    spark, tmp_path, output_dir
):
    requests = [
        make_whatif_request(1, HIGH_RISK_PROFILE),
        make_whatif_request(2, HIGH_RISK_PROFILE, overrides={"age": 20.0, "bmi": 30.0}),
        make_whatif_request(3, make_profile(age=None), target=2.0),
    ]
    data_dir = write_tables(
        tmp_path, whatif_requests=requests, model_versions=[make_hba1c_model("1", 2.0)]
    )
    answer_whatif_requests(spark, data_dir, output_dir)
    responses = collect_by_key(
        Table(Location(spark, output_dir) / "whatif_answers").read(), "request_id"
    )
    counterfactual = responses[1]
    overridden = responses[2]
    rejected = responses[3]
    assert (
        counterfactual["counterfactual_probability"]
        < 0.5
        < counterfactual["original_probability"]
    )
    assert (
        counterfactual["new_profile"]["smoking_history"],
        counterfactual["notice"],
    ) == ("former", DISCLAIMER)
    assert overridden["new_profile"] == {**HIGH_RISK_PROFILE, "bmi": 30.0}
    errors = {error["field_name"]: error["error_type"] for error in rejected["errors"]}
    assert errors == {"age": "missing", "target_risk_threshold": "out_of_range"}


def test_cohort_action_plans_match_per_patient_requests(spark, tiny_dir, tmp_path):
    profiles = [
        {field: row[field] for field in PROFILE_FIELDS}
        for row in read_table_rows(tiny_dir, "cohort")
    ]
    patients = list(
        enumerate(
            [
                HIGH_RISK_PROFILE,
                HIGH_RISK_PROFILE,
                {**HIGH_RISK_PROFILE, "age": None},
                {**HIGH_RISK_PROFILE, "gender": "male"},
                *profiles,
            ]
        )
    )
    data_dir = write_tables(
        tmp_path,
        cohort=[make_record(i, None, **patient) for i, patient in patients],
        whatif_requests=[
            make_whatif_request(i, patient, target=0.4) for i, patient in patients
        ],
        predict_requests=[request(i, body(**patient)) for i, patient in patients],
        model_versions=read_table_rows(tiny_dir, "model_versions"),
    )
    plans_df = cohort_action_plans(spark, data_dir, target=0.4)
    assert_scalable_plan(plans_df)
    expected_sql = f"""SELECT request_id AS record_id, * EXCLUDE (request_id, handling, target_threshold)
        FROM ({ANSWER_WHATIF_REQUESTS}) WHERE original_probability >= 0.4"""
    assert_matches_sql(plans_df.drop("risk_factors", "notice"), data_dir, expected_sql)

    explanations = run_sql(data_dir, EXPLAIN_REQUESTS)
    plans_by_id = collect_by_key(plans_df, "record_id")
    assert plans_by_id.keys() >= {0, 1}
    for record_id, plan in plans_by_id.items():
        attributions = {
            row["feature"]: row["attribution"]
            for row in explanations
            if row["request_id"] == record_id
        }
        top_attributions = sorted(
            (value for value in attributions.values() if value > 0), reverse=True
        )[:5]
        assert [
            attributions[name] for name in plan["risk_factors"] if attributions[name]
        ] == top_attributions
    with pytest.raises(ValueError, match="target"):
        cohort_action_plans(spark, data_dir, target=0.0)


def test_glucose_sweep_has_no_shuffle_after_explode(spark, tiny_dir):
    operators_top_down = get_query_plan(glucose_sweep_audit(spark, tiny_dir)).split(
        "\n\n"
    )[0]
    assert "Exchange" not in operators_top_down.partition("Generate")[0]
