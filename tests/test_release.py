"""Test the serving loop end to end on a single shared store, without copying directories."""

import pytest
from riskloom.models.registry import load_champion
from riskloom.plans.history import label_upsert, patient_history
from riskloom.plans.production import production_performance
from riskloom.plans.release import release_serve_and_measure
from riskloom.plans.serving import score_requests
from riskloom.sources.files import Location
from riskloom.sources.outputs import Report, Table
from riskloom.streaming.assessments import stream_patient_state
from riskloom.streaming.live_service import stream_serve_and_label
from riskloom.streaming.requests import stream_score_requests
from tests.comparison import collect_by_key
from tests.tables import (
    make_assessment,
    at,
    body,
    make_hba1c_model,
    label,
    make_record,
    request,
    make_feedback,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write tables where the champion (version 1) predicts inverted risk and version 2 classifies perfectly."""
    patients = [
        (gender, diabetes) for gender in ("Male", "Female") for diabetes in (0, 1)
    ]
    return write_tables(
        tmp_path,
        cohort=[
            make_record(i, diabetes, gender=gender, hba1c_level=5.0 + 3 * diabetes)
            for i, (gender, diabetes) in enumerate(patients)
        ],
        model_versions=[
            make_hba1c_model("1", -2.0, promoted_at=at(days=1)),
            make_hba1c_model("2", 2.0),
        ],
        run_reports=[],
        assessment_history=[make_assessment(70)],
        ground_truth_labels=[label(70, 1)],
        predict_requests=[
            request(1, body(patient_id="p", hba1c_level=9)),
            request(2, "{"),
        ]
        * 2,
        label_feedback=[],
    )


@pytest.mark.parametrize(
    ("options", "gated", "decision", "serving"),
    [
        ({"candidate_version": "2"}, "2", "PASSED", "2"),
        ({"candidate_version": "2", "dry_run": True}, "2", "PASSED", "1"),
        ({"candidate_version": None}, "1", "FAILED", "1"),
        ({"candidate_version": "99"}, "99", "FAILED", "1"),
    ],
)
def test_promotes_only_when_gate_passes_without_dry_run(
    spark, data_dir, output_dir, options, gated, decision, serving
):
    rows = collect_by_key(
        release_serve_and_measure(spark, data_dir, output_dir, **options),
        "model_version",
    )
    assert {(row["decision"], row["serving_version"]) for row in rows.values()} == {
        (decision, serving)
    }
    assert (
        rows[serving]["new_assessments"],
        rows["all"]["assessments"],
        rows["all"]["patients"],
    ) == (1, 2, 1)
    assert load_champion(spark, output_dir).model_version == serving
    report = Report(Location(spark, output_dir), "gate").read()
    assert [
        (entry["model_version"], entry["decision"]) for entry in report["versions"]
    ] == [(gated, decision)]


def test_later_feedback_is_joined_to_streamed_assessment(
    spark, tmp_path, data_dir, output_dir
):
    assessment = collect_by_key(
        stream_serve_and_label(spark, data_dir, output_dir), "origin"
    )["request"]
    write_tables(
        tmp_path,
        label_feedback=[make_feedback(1, assessment["assessment_id"], 1, at(days=3))],
    )
    labelled = collect_by_key(
        stream_serve_and_label(spark, data_dir, output_dir), "origin"
    )["request"]
    assert labelled == {
        **assessment,
        "verified_diabetes_label": 1,
        "verified_at": at(days=3),
    }
    assert (labelled["visit_no"], labelled["total_records"]) == (2, 2)
