import pytest

from riskloom.plans.history import history_page, label_upsert, patient_history
from riskloom.plans.history_sql import REJECTED_LABELS
from riskloom.plans.production import production_performance
from tests.comparison import collect_by_key, get_query_plan
from tests.tables import make_assessment, at, label, make_feedback, write_tables


def test_pagination_covers_history_without_gaps_or_overlap(
    spark, tmp_path, small_tasks
):
    history = [make_assessment(i, created_at=at(minutes=i % 3)) for i in range(70)]
    data_dir = write_tables(
        tmp_path, assessment_history=history, ground_truth_labels=[]
    )
    pages = [
        history_page(spark, data_dir, offset, 30).orderBy("row_no")
        for offset in (0, 30, 60, 90)
    ]
    ids_newest_first = sorted(range(70), key=lambda i: (i % 3, i), reverse=True)
    actual = [
        (row["row_no"], row["assessment_id"])
        for page in pages
        for row in page.collect()
    ]
    assert actual == list(enumerate(ids_newest_first, start=1))


@pytest.mark.parametrize("arguments", [{"limit": 0}, {"limit": 501}, {"offset": -1}])
def test_rejects_invalid_pagination_arguments(spark, tiny_dir, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        history_page(spark, tiny_dir, **arguments)


def test_patient_history_pushes_down_patient_id_filter(spark, tiny_dir):
    result = patient_history(spark, tiny_dir, "walk-in-kiosk")
    assert "EqualTo(patient_id,walk-in-kiosk)" in get_query_plan(result)
    visits = collect_by_key(result, "visit_no")
    assert sorted(visits) == list(range(1, visits[1]["total_records"] + 1))


def test_label_upsert_applies_newer_feedback_and_ignores_stale_feedback(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        assessment_history=[make_assessment(1), make_assessment(2)],
        ground_truth_labels=[],
        label_feedback=[make_feedback(1, 2, 1, at(days=5))],
    )
    label_upsert(spark, data_dir, output_dir)
    second_batch = [
        make_feedback(2, 2, 0, at(days=6)),
        make_feedback(3, 2, 1, at(days=4)),
        make_feedback(4, 1, 1, at()),
    ]
    write_tables(tmp_path, label_feedback=second_batch)
    merged_df = label_upsert(spark, data_dir, output_dir)
    labels_df = merged_df.select("assessment_id", "label_id", "verified_diabetes_label")
    assert sorted(map(tuple, labels_df.collect())) == [(1, 2, 1), (2, 1, 0)]


def test_production_performance_accepts_model_version_and_threshold(spark, tmp_path):
    predictions = [("1", 0.85, 1), ("1", 0.75, 1), ("1", 0.25, 0), ("2", 0.9, 0)]
    data_dir = write_tables(
        tmp_path,
        assessment_history=[
            make_assessment(i, model_version=version, risk_probability=risk)
            for i, (version, risk, _) in enumerate(predictions)
        ],
        ground_truth_labels=[
            label(i, outcome) for i, (_, _, outcome) in enumerate(predictions)
        ],
    )
    rows = production_performance(spark, data_dir, "1", threshold=0.8).collect()
    assert {
        (row["model_version"], row["precision"], row["recall"]) for row in rows
    } == {
        ("1", 1, 0.5),
        ("all", 1, 0.5),
    }
    unknown_version_rows = production_performance(spark, data_dir, "99").collect()
    assert [(row["status"], row["recall"]) for row in unknown_version_rows] == [
        ("insufficient_data", None)
    ] * 2
    with pytest.raises(ValueError, match="threshold"):
        production_performance(spark, data_dir, threshold=1.1)
