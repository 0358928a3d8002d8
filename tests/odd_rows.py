"""Edge-case rows for every table. All values, including the malformed texts, are synthetic test data."""

import json
from itertools import count

from tests.tables import (
    VALID_CSV_LINE,
    CSV_HEADER,
    INF,
    NAN,
    Row,
    make_assessment,
    at,
    body,
    make_api_call,
    csv,
    make_cohort_file,
    label,
    make_profile,
    make_record,
    request,
    scores,
    make_feedback,
    make_whatif_request,
)

FIRST_ID = 9_000_000

CSV_TEXTS = [
    None,
    "",
    "\ufeff",
    "\r\n\n",
    CSV_HEADER,
    f"{CSV_HEADER},age\n{VALID_CSV_LINE},44",
    f" {CSV_HEADER}\n{VALID_CSV_LINE}",
    f"\ufeff\n{CSV_HEADER}\r\n\r\n{VALID_CSV_LINE}\r\n",
    csv(VALID_CSV_LINE + "\r"),
    csv(
        '"Male","44","1.0","0","No Info","27","6","100","1"',
        "Male,-0,0,0,ever,10,3,30,0",
    ),
    csv(VALID_CSV_LINE, VALID_CSV_LINE + ",", "Female,44", " "),
    csv(
        "Male,1e1,0,0,never,27.,.5,+90,0",
        "Male,x,0,0,never,27,5, 90,0",
        'Male,"4,0",0,never,27,5,90,0',
    ),
    csv(',NA,NaN,"",never,"NA",5,90,', '",44,0,0,"a"b",27,5,90,0'),
    csv("Male,121,0,0,never,9,5,90,0", "male,44,0,0,never,9,5,90,0"),
    csv("Male,44,0.5,2,never,27,5,90,0"),
]

REQUEST_BODIES = [
    None,
    "",
    "null",
    "7",
    f"[{body()}]",
    body() + " x",
    body() + body(),
    body()[:-1],
    body().replace('"', "'"),
    "{}",
    f"\n {body(patient_id='')}\t",
    body(age="44.5", bmi="27.45", hba1c_level=6.25, patient_id=" Ünïcode "),
    body(age=0, bmi=100, hypertension=1.0, blood_glucose_level=500),
    body(age="4e1", bmi=" 27", hba1c_level=True, blood_glucose_level=[90]),
    body(
        hypertension="1",
        heart_disease=True,
        gender=1,
        smoking_history={"gender": "Male"},
    ),
    body(age=-1, bmi="9", heart_disease=0.5, gender=None),
    body(device={"age": 500, "fault": "x", "items": []}),
    body().replace("44.0", "4.4e1"),
]

HIGH_RISK_PROFILE = make_profile(
    smoking_history="current", bmi=38.25, hba1c_level=8.85, blood_glucose_level=244.5
)


def _make_run(run_id: int, comparison_report: object, gate_report: object) -> Row:
    reports = {
        "comparison_report": json.dumps(comparison_report, indent=1),
        "gate_report": json.dumps(gate_report),
    }
    return {"run_id": run_id, "finished_at": at(days=-300), **reports}


def make_edge_case_rows() -> dict[str, list[Row]]:
    ids = count(FIRST_ID + 100)
    first_id = FIRST_ID
    second_id = FIRST_ID + 1
    third_id = FIRST_ID + 2
    metrics = {"pr_auc": 0.7, "recall": "0.9", "f1": 1}
    baseline = {"model_name": "logistic_regression", "test_metrics": metrics}
    return {
        "cohort_files": [
            make_cohort_file(next(ids), text, n_rows)
            for text in CSV_TEXTS
            for n_rows in (None, 1)
        ],
        "cohort": [
            *(
                make_record(next(ids), y, age=age)
                for age in (NAN, None, 0.0, -0.0)
                for y in (0, 1, None)
            ),
            *(
                make_record(next(ids), 1, bmi=bmi)
                for bmi in (INF, -INF, 18.5, 24.9, 29.9, 30.0)
            ),
            *(make_record(next(ids), outcome, gender="") for outcome in (2, -1, 2)),
            *(
                make_record(next(ids), age=age, hypertension=1, heart_disease=1)
                for age in (18, 35, 50, 65, 120)
            ),
            {"record_id": next(ids)},
        ],
        "scored_rows": [
            *scores("only positives", "val", [(1, 0.3), (1, 1.0)]),
            *scores("only negatives", "test", [(0, 0.0), (0, -0.0), (0, 0.7)]),
            *scores("all tied", "val", [(0, 0.5), (1, 0.5), (1, 0.5)]),
            *scores("all tied", "test", [(i % 2, 0.1) for i in range(200)]),
            *scores(
                "unusable",
                "val",
                [(None, 0.5), (2, 0.5), (1, NAN), (1, 1.5), (0, None)],
            ),
        ],
        "run_reports": [
            _make_run(next(ids), [], "PASSED"),
            _make_run(
                next(ids),
                {"leaderboard": [None, {}, baseline]},
                {"candidate_metrics": {"recall": 1}},
            ),
            _make_run(
                next(ids),
                {"champion": baseline},
                {"overall_decision": "passed", "candidate_metrics": {}},
            ),
            _make_run(
                next(ids),
                {"leaderboard": [{"model_name": "logistic_regression"}, baseline]},
                None,
            ),
        ],
        "predict_requests": [
            request(next(ids), text, at(days=40)) for text in REQUEST_BODIES
        ]
        * 2,
        "whatif_requests": [
            make_whatif_request(next(ids), None),
            make_whatif_request(next(ids), make_profile(bmi=NAN)),
            *(
                make_whatif_request(next(ids), HIGH_RISK_PROFILE, target)
                for target in (NAN, 0.01, 0.99, 0.0, 1.0)
            ),
            make_whatif_request(next(ids), make_profile(), 0.01),
            make_whatif_request(
                next(ids),
                HIGH_RISK_PROFILE,
                overrides={"bmi": NAN},
                modifiable_overrides={},
            ),
            make_whatif_request(
                next(ids),
                HIGH_RISK_PROFILE,
                overrides={"age": 20.0},
                modifiable_overrides={"bmi": 20.0},
            ),
            make_whatif_request(
                next(ids),
                HIGH_RISK_PROFILE,
                overrides={},
                modifiable_overrides={"bmi": -3.0, "smoking_history": ""},
            ),
            make_whatif_request(
                next(ids),
                make_profile(),
                overrides={"hba1c_level": 58.0, "blood_glucose_level": 0.0},
            ),
        ]
        * 2,
        "assessment_history": [
            make_assessment(
                first_id, "tied", risk_probability=0.5, model_version="all"
            ),
            make_assessment(
                second_id,
                "tied",
                risk_score=101,
                risk_category="high",
                model_version="",
            ),
            make_assessment(
                third_id, "Tied", risk_probability=1.5, model_version="unusable"
            ),
            make_assessment(next(ids), "tied", at(minutes=30), risk_score=-1),
            make_assessment(next(ids), "tied", at(minutes=60, microseconds=1)),
            *(
                make_assessment(next(ids), "json", at(days=7), input_features=text)
                for text in REQUEST_BODIES[1:]
            ),
        ],
        "ground_truth_labels": [
            label(first_id, 1),
            label(second_id, 2),
            label(third_id, 0),
            label(next(ids), 1),
        ],
        "label_feedback": [
            make_feedback(next(ids), first_id, 0, at(days=1)),
            make_feedback(next(ids), first_id, 1, at(days=1)),
            make_feedback(next(ids), second_id, 1, at(microseconds=-1)),
            make_feedback(next(ids), third_id, 1, at(days=90)),
            make_feedback(next(ids), third_id, 0, at(days=90, microseconds=1)),
            make_feedback(next(ids), None, None, at()),
            make_feedback(next(ids), -5, 2, at()),
            make_feedback(next(ids), -5, 1, at()),
        ]
        * 2,
        "request_log": [
            *(
                make_api_call(next(ids), at(days=1), latency)
                for latency in (None, NAN, INF, -1.0)
            ),
            *(
                make_api_call(next(ids), at(days=2), latency)
                for latency in (0.0, 0.01, 2.5, 60.0, 200_000.0)
            ),
            make_api_call(
                next(ids), at(days=2, minutes=1), 0.0, status_code=None, error_type=""
            ),
            make_api_call(
                next(ids),
                at(days=4, seconds=30),
                1.0,
                endpoint="/Metrics",
                status_code=600,
            ),
            make_api_call(next(ids), at(days=5), 1.0, endpoint="/api/metrics"),
        ]
        * 2,
        "model_versions": [],
    }
