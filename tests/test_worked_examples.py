"""Test jobs on small synthetic datasets against hand-calculated results."""

import math

import pytest

from riskloom.plans.audit import measurement_profile
from riskloom.plans.candidates import reliability_bins
from riskloom.plans.history import risk_trajectory
from riskloom.plans.preparation import prepare_training_splits
from riskloom.plans.service import requests_in_flight, service_dashboard
from riskloom.plans.serving import rule_score
from riskloom.plans.whatif import counterfactual_search, sensitivity_projection
from tests.comparison import collect_by_key
from tests.tables import (
    make_assessment,
    at,
    body,
    make_api_call,
    make_hba1c_model,
    make_profile,
    make_record,
    request,
    scores,
    make_whatif_request,
    write_tables,
)


def assert_rows(df, key_column: str, columns: str, expected: dict) -> None:
    actual = {
        key: [row[column] for column in columns.split()]
        for key, row in collect_by_key(df, key_column).items()
    }
    assert actual == {key: pytest.approx(values) for key, values in expected.items()}


def test_dashboard_interpolates_within_latency_buckets(spark, tmp_path):
    log = [
        *[make_api_call(1, at(), 0.01)] * 2,
        make_api_call(2, at(seconds=1), 0.2, status_code=None),
        make_api_call(3, at(seconds=2), 0.25),
        make_api_call(4, at(seconds=3), 60.0, status_code=404),
        make_api_call(5, at(seconds=59), None),
        make_api_call(6, at(), 0.01, endpoint="/metrics"),
        make_api_call(7, at(minutes=1), -1.0),
    ]
    result = service_dashboard(spark, write_tables(tmp_path, request_log=log))
    expected = {at(): [5, 40, 0.175, 2.5], at(minutes=1): [1, 0, 0, 0]}
    assert_rows(result, "minute_start", "requests error_pct p50 p90", expected)


def test_back_to_back_requests_do_not_overlap(spark, tmp_path):
    spans = [(10, 200.0), (20, 5.0), (25, 5.0), (26, 0.0), (120, 1.0), (250, 1.0)]
    log = [
        make_api_call(i, at(seconds=start), latency)
        for i, (start, latency) in enumerate(spans)
    ]
    result = requests_in_flight(spark, write_tables(tmp_path, request_log=log))
    expected = {at(): [4, 0, 2], at(minutes=2): [1, 2, 2], at(minutes=4): [1, 0, 1]}
    assert_rows(
        result, "minute_start", "started in_flight_at_start peak_in_flight", expected
    )


def test_rule_score_at_threshold_boundaries(spark, tmp_path):
    bodies = [
        body(),
        body(blood_glucose_level=140, hba1c_level=5.7, age=45, bmi=30),
        body(blood_glucose_level=200, hba1c_level=7, bmi=35, hypertension=1),
    ]
    result = rule_score(
        spark,
        write_tables(tmp_path, predict_requests=list(map(request, range(3), bodies))),
    )
    expected = {
        0: [5, 0, "Low"],
        1: [5 + 25 + 8 + 4 + 10, 1, "Moderate"],
        2: [99, 1, "High"],
    }
    assert_rows(result, "request_id", "risk_score prediction risk_category", expected)


def test_sensitivity_projection_shifts_log_odds_and_applies_clinical_floor(
    spark, tmp_path
):
    requests = [
        make_whatif_request(1, make_profile(), overrides={"bmi": 14.0}),
        make_whatif_request(
            2, make_profile(bmi=90), overrides=make_profile(hba1c_level=7)
        ),
    ]
    data_dir = write_tables(
        tmp_path, whatif_requests=requests, model_versions=[make_hba1c_model("1", 0.0)]
    )
    expected = {1: [0.5, round(1 / (1 + math.exp(0.45)), 4)], 2: [0.5, 0.48]}
    result = sensitivity_projection(spark, data_dir)
    assert_rows(
        result, "request_id", "base_probability projected_probability", expected
    )


def test_two_step_counterfactual_search_reaches_target_on_last_step(spark, tmp_path):
    requests = [make_whatif_request(1, make_profile(hba1c_level=9.6))]
    data_dir = write_tables(
        tmp_path, whatif_requests=requests, model_versions=[make_hba1c_model("1", 2.0)]
    )
    assert_rows(
        counterfactual_search(spark, data_dir, steps=2),
        "request_id",
        "step target_achieved",
        {1: [2, True]},
    )


def test_reliability_bins_assign_point_three_to_lower_bin(spark, tmp_path):
    rows = scores("model", "test", [(0, 0.2), (1, 0.3), (0, 0.25), (0, 1.0), (1, None)])
    result = reliability_bins(spark, write_tables(tmp_path, scored_rows=rows))
    expected = {2: [3, 1 / 3, 0.25, 7.5, 5 / 16, 1], 9: [1, 0, 1, 2.5, 5 / 16, 1]}
    assert_rows(
        result, "bin_index", "n_rows accuracy confidence density ece mce", expected
    )


def test_measurement_profile_computes_statistics_for_valid_ages(spark, tmp_path):
    cohort = [make_record(i, age=age) for i, age in enumerate([10, 20, 20, 50, 500])]
    result = measurement_profile(spark, write_tables(tmp_path, cohort=cohort)).filter(
        "feature = 'age'"
    )
    columns = (
        "records lower_quartile median maximum mean standard_deviation mode mode_share"
    )
    assert_rows(result, "diabetes", columns, {0: [4, 10, 20, 50, 25, 15, 20, 0.5]})


def test_risk_trajectory_orders_by_timestamp_then_id(spark, tmp_path):
    visits = [(3, 0, 20), (1, 5, 60), (2, 5, 50)]
    history = [
        make_assessment(i, "p", at(days=day), risk_score=score)
        for i, day, score in visits
    ]
    result = risk_trajectory(spark, write_tables(tmp_path, assessment_history=history))
    expected = {3: [1, None, 0, 20], 1: [2, 40, 40, 60], 2: [3, -10, 30, 60]}
    assert_rows(
        result,
        "assessment_id",
        "visit_no change_from_previous change_from_first peak_score",
        expected,
    )


def test_training_splits_keep_duplicates_when_requested(spark, tmp_path):
    data_dir = write_tables(tmp_path, cohort=[make_record(i, i % 2) for i in range(20)])
    split_counts_df = (
        prepare_training_splits(spark, data_dir, keep_copies=True)
        .groupBy("split")
        .count()
    )
    assert dict(split_counts_df.collect()) == {"train": 14, "val": 3, "test": 3}
