"""Test count and ranking reports on small synthetic datasets against hand-calculated results."""

from datetime import date

from riskloom.plans import (
    audit,
    candidates,
    history,
    preparation,
    production,
    service,
    serving,
)
from tests.comparison import assert_table
from tests.tables import (
    INF,
    NAN,
    make_assessment,
    at,
    body,
    make_api_call,
    label,
    make_record,
    request,
    scores,
    make_feedback,
    write_tables,
)


def test_counts_raw_categories_and_reports_domain_violations(spark, tmp_path):
    cohort = [
        make_record(1),
        make_record(2, gender="male"),
        make_record(3, gender="male"),
        make_record(4, 1, gender=None),
        make_record(5, 2),
    ]
    data_dir = write_tables(tmp_path, cohort=cohort)
    assert_table(
        audit.category_counts(spark, data_dir),
        "column_name category records pct class_weight",
        ("diabetes", "0", 3, 60.0, 4 / 6),
        ("diabetes", "1", 1, 20.0, 2.0),
        ("diabetes", "2", 1, 20.0, None),
        ("gender", "Female", 2, 40.0, None),
        ("gender", "male", 2, 40.0, None),
        ("smoking_history", "never", 5, 100.0, None),
    )
    columns = "column_name bad_value records first_record_id"
    assert_table(
        audit.domain_violations(spark, data_dir),
        columns,
        ("diabetes", "2", 1, 5),
        ("gender", "male", 2, 2),
    )


def test_range_violations_include_infinity_but_not_boundary_or_missing_values(
    spark, tmp_path
):
    cohort = [
        make_record(i, age=age)
        for i, age in enumerate([120, NAN, None, 121, INF, 121, -1, 0])
    ]
    result = audit.range_violations(
        spark, write_tables(tmp_path, cohort=cohort)
    ).filter("NOT passed")
    assert_table(
        result, "column_name violations first_values", ("age", 4, [121, INF, 121])
    )


def test_dedup_treats_null_and_nan_as_equal_but_distinguishes_labels(spark, tmp_path):
    cohort = [
        make_record(4, bmi=None),
        make_record(3, bmi=NAN),
        make_record(2, 1, bmi=None),
        make_record(1),
    ]
    result = preparation.dedup_cohort(spark, write_tables(tmp_path, cohort=cohort))
    assert_table(
        result, "record_id bmi copies", (1, 24.0, 1), (2, None, 1), (3, None, 2)
    )


def test_engineered_features_at_bin_boundaries(spark, tmp_path):
    cohort = [
        make_record(1, age=35, bmi=18.5),
        make_record(2, None, age=65, bmi=29.9, hypertension=1, heart_disease=1),
        make_record(3, age=121),
    ]
    assert_table(
        preparation.engineered_features(spark, write_tables(tmp_path, cohort=cohort)),
        "record_id age_group bmi_category cardiometabolic_risk glucose_hba1c_interaction age_bmi_interaction",
        (1, "36-50", "Underweight", 0, 450.0, 647.5),
        (2, "65+", "Overweight", 2, 450.0, 1943.5),
    )


def test_tied_scores_are_grouped_in_curves_and_threshold_selection(spark, tmp_path):
    val = scores("model", "val", [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.45), (0, 0.1)])
    test = scores("model", "test", [(1, 0.5), (1, 0.4), (0, 0.9), (0, 0.6), (0, 0.2)])
    data_dir = write_tables(tmp_path, scored_rows=[*val, *test])
    assert_table(
        candidates.threshold_curves(spark, data_dir).filter("split = 'val'"),
        "point_no threshold tp fp precision recall",
        (1, 1.0, 1, 0, 1.0, 0.5),
        (2, 0.5, 2, 1, 2 / 3, 1.0),
        (3, 0.45, 2, 2, 0.5, 1.0),
        (4, 0.1, 2, 3, 0.4, 1.0),
    )
    assert_table(
        candidates.calibration_curve(spark, data_dir).filter("split = 'val'"),
        "bin_index n_rows prob_true prob_pred",
        (0, 1, 0.0, 0.1),
        (4, 3, 1 / 3, 1.45 / 3),
        (9, 1, 1.0, 1.0),
    )
    assert_table(
        candidates.recall_threshold_choice(spark, data_dir),
        "threshold val_precision test_flagged test_recall test_precision test_false_positive_rate",
        (0.5, 2 / 3, 3, 0.5, 1 / 3, 2 / 3),
    )


def test_best_validation_model_can_underperform_baseline_on_test_split(spark, tmp_path):
    correct_scores = [(1, 0.9), (0, 0.1)]
    inverted_scores = [(1, 0.1), (0, 0.9)]
    rows = [
        *scores("forest", "val", correct_scores),
        *scores("forest", "test", inverted_scores),
        *scores("logistic_regression", "val", inverted_scores),
        *scores("logistic_regression", "test", correct_scores),
        *scores("bayes", "test", correct_scores),
    ]
    assert_table(
        candidates.leaderboard_rank(spark, write_tables(tmp_path, scored_rows=rows)),
        "model_rank model_name val_pr_auc test_pr_auc meets_baseline",
        (1, "forest", 1.0, 0.5, False),
        (2, "logistic_regression", 0.5, 1.0, True),
        (3, "bayes", None, 1.0, True),
    )


def test_status_error_and_latency_reports_deduplicate_api_calls(spark, tmp_path):
    log = [
        *[make_api_call(1, at(), 0.01)] * 2,
        make_api_call(2, at(seconds=1), 0.1, status_code=None, error_type="Timeout"),
        make_api_call(3, at(seconds=2), 3.0, status_code=500, error_type="Timeout"),
        make_api_call(4, at(seconds=3), None, status_code=404),
        make_api_call(5, at(), 0.01, endpoint="/metrics"),
    ]
    data_dir = write_tables(tmp_path, request_log=log)
    assert_table(
        service.requests_by_status(spark, data_dir),
        "status_code requests",
        (200, 1),
        (404, 1),
        (500, 2),
    )
    errors_df = service.errors_by_type(spark, data_dir)
    assert_table(
        errors_df,
        "errors first_seen last_seen error_pct",
        (2, at(seconds=1), at(seconds=2), 50.0),
    )
    buckets = [
        (i, count, 3.11) for i, count in enumerate([1, 1, 1, 1, 2, 2, 2, 2, 2, 3], 1)
    ]
    assert_table(
        service.latency_buckets(spark, data_dir),
        "bucket_no cumulative_requests latency_sum",
        *buckets
    )


def test_score_bucket_upper_bounds_are_inclusive(spark, tmp_path):
    assessments = [
        make_assessment(i, risk_score=score)
        for i, score in enumerate([10, 11, 20, 100])
    ]
    result = service.score_buckets(
        spark, write_tables(tmp_path, assessment_history=assessments)
    )
    assert_table(
        result,
        "bucket_no cumulative_share",
        *enumerate([0.25, *[0.75] * 8, 1.0, 1.0], 1)
    )


def test_invalid_value_nulls_one_feature_and_malformed_json_nulls_all(spark, tmp_path):
    assessments = [
        make_assessment(i, input_features=text)
        for i, text in enumerate([body(), body(age=500), body()[:-1]])
    ]
    result = history.assessment_features(
        spark, write_tables(tmp_path, assessment_history=assessments)
    )
    expected = (0, 44.0, 24.0, True), (1, None, 24.0, False), (2, None, None, False)
    assert_table(result, "assessment_id age bmi is_valid", *expected)


def test_rejected_labels_report_first_validation_error(spark, tmp_path):
    id_label_pairs = [(None, 7), (404, 7), (404, 1), (1, 1), (1, None)]
    feedback = [
        make_feedback(i, *fields, at(days=-1))
        for i, fields in enumerate(id_label_pairs)
    ]
    data_dir = write_tables(
        tmp_path, assessment_history=[make_assessment(1)], label_feedback=feedback * 2
    )
    expected = (
        (0, "missing_assessment_id"),
        (1, "invalid_label"),
        (2, "unknown_assessment"),
        (4, "invalid_label"),
    )
    assert_table(
        history.rejected_labels(spark, data_dir), "feedback_id reason", *expected
    )


def test_weekly_performance_is_computed_from_labelled_assessments(spark, tmp_path):
    risks = [0.5, 0.8, 0.1, 0.9]
    data_dir = write_tables(
        tmp_path,
        assessment_history=[
            make_assessment(i, "p", at(days=3 * i), risk_probability=risks[i])
            for i in range(4)
        ],
        ground_truth_labels=[label(0, 1, at(days=1)), label(1, 0, at(days=5))],
    )
    assert_table(
        production.weekly_production_performance(spark, data_dir),
        "week_start coverage median_delay_days precision recall brier_score pr_auc",
        (date(2026, 7, 6), 2 / 3, 1.5, 0.5, 1.0, (0.25 + 0.64) / 2, 0.5),
        (date(2026, 7, 13), 0.0, None, None, None, None, None),
    )


def test_measurement_display_values_include_units(spark, tmp_path):
    requests = [request(1, body(bmi=27.45, blood_glucose_level=90.5))]
    result = serving.feature_display_values(
        spark, write_tables(tmp_path, predict_requests=requests)
    )
    measurements_df = result.filter(
        "feature IN ('age', 'bmi', 'hba1c_level', 'blood_glucose_level')"
    )
    assert_table(
        measurements_df,
        "display_value",
        ("27.5 kg/m²",),
        ("44 years",),
        ("5.0%",),
        ("90.5 mg/dL",),
    )
