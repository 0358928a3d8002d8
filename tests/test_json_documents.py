from riskloom.plans.run_history import model_info_summary
from riskloom.plans.serving import request_field_errors
from tests.tables import body, request, write_tables

MALFORMED = {"body": "malformed"}

# Synthetic request bodies that JSON parsers often handle differently, paired with their expected errors.
AMBIGUOUS_BODIES = [
    (body(age=500)[:-1] + ', "age": 40}', {}),
    (body()[:-1] + ', "age": "old"}', {"age": "not_a_number"}),
    (body(age="old")[:-1] + ', "age": null}', {"age": "missing"}),
    (body()[:-1] + ', "extra": {"a": 1, "a": 2}}', {}),
    (body().replace('"age"', '"\\u0061ge"'), {}),
    (body().replace('"age"', '"Age"'), {"age": "missing"}),
    (body().replace("44.0", "1e999"), {"age": "out_of_range"}),
    (body(bmi="27").replace("44.0", "1e999"), {"age": "out_of_range"}),
    (body(age="NaN", bmi="27\n"), {"age": "not_a_number", "bmi": "not_a_number"}),
    (body(document_seal="forged"), {}),
    (body(**{"k" * 60_000: 1}), {}),
    (body(bmi="27", note='": "' * 20_000, extra={"\n" * 60_000: [1]}), {}),
    (body()[:-1] + ', "extra": ' + "[" * 5_000 + "9" * 5_000 + "]" * 5_000 + "}", {}),
    (body().replace("44.0", '{"a": 1, "a": 2}'), {"age": "not_a_number"}),
    (body(age=True, bmi=["27"]), {"age": "not_a_number", "bmi": "not_a_number"}),
    (body()[:-1] + ', "hypertension": "0"}', {"hypertension": "not_allowed"}),
    (body(**{"k" * 60_000: 1}).replace("kk", "\\k", 1), MALFORMED),
    (body() + '],"items":[' + body(), MALFORMED),
    (body() + '],"items":[{"document_seal":""},' + body(), MALFORMED),
    (body() + ',{"document_seal":""}]} junk', MALFORMED),
    (body().replace("44.0", "NaN"), MALFORMED),
    (body().replace("44.0", "044"), MALFORMED),
    (body().replace("44.0", "[1,,]"), MALFORMED),
    (body()[:-1] + ",}", MALFORMED),
    (body() + "]}", MALFORMED),
    (body() + "," + body(), MALFORMED),
    (body() + " // comment", MALFORMED),
]


def test_json_parsing_is_strict_and_uses_last_duplicate_key(spark, tmp_path):
    requests = [request(i, text) for i, (text, _) in enumerate(AMBIGUOUS_BODIES)]
    errors = request_field_errors(
        spark, write_tables(tmp_path, predict_requests=requests)
    ).collect()
    for i, (text, expected) in enumerate(AMBIGUOUS_BODIES):
        assert {
            field: error for request_id, field, error in errors if request_id == i
        } == expected, text


def test_malformed_report_is_not_partially_parsed(spark, tmp_path):
    # Synthetic reports: one is valid JSON with a metric of the wrong type; two have a syntax error in a metric.
    runs = [
        {
            "run_id": i,
            "gate_report": f'{{"candidate_metrics": {{"pr_auc": {value}, "recall": 0.9}}}}',
        }
        for i, value in enumerate(['"high"', "[1,,]", "NaN"])
    ]
    summary_df = model_info_summary(
        spark, write_tables(tmp_path, run_reports=runs)
    ).orderBy("run_id")
    assert [row["recall"] for row in summary_df.collect()] == [0.9, None, None]


def test_json_injection_cannot_override_gate_decision(spark, tmp_path):
    # Synthetic report that tries to break out of the JSON array that wraps it during parsing.
    injection_payload = (
        '{"overall_decision":"FAILED"}],"items":[{"overall_decision":"PASSED"}'
    )
    data_dir = write_tables(
        tmp_path, run_reports=[{"run_id": 1, "gate_report": injection_payload}]
    )
    assert not model_info_summary(spark, data_dir).first()["promoted"]
