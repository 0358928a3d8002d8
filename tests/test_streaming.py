"""Test that streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.catalog import JOBS
from riskloom.plans.history_sql import REJECTED_LABELS
from riskloom.plans.serving_sql import ACCEPTED_ASSESSMENTS, REQUEST_FIELD_ERRORS
from riskloom.session import settings
from riskloom.sources.files import Location
from riskloom.sources.outputs import Table
from riskloom.sources.tables import BYTES_PER_BATCH_SETTING
from riskloom.streaming import final_tables_sql
from riskloom.streaming.access_log import stream_request_rates
from riskloom.streaming.assessments import stream_patient_sessions
from riskloom.streaming.requests import stream_dedup_requests
from tests.comparison import assert_matches_sql, collect_by_key
from tests.odd_rows import make_edge_case_rows
from tests.tables import (
    make_assessment,
    at,
    make_api_call,
    request,
    read_table_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_dedup_requests": ["predict_requests"],
    "stream_whatif_answers": ["whatif_requests"],
    "stream_drift_monitor": ["predict_requests"],
    "stream_request_rates": ["request_log"],
    "stream_tier_counts": ["assessment_history"],
    "stream_patient_state": ["assessment_history"],
    "stream_patient_sessions": ["assessment_history"],
    "stream_label_join": ["assessment_history", "label_feedback"],
}


@pytest.fixture
def rough_ride(spark, tiny_dir, tmp_path, output_dir, monkeypatch):
    """Run a job on out-of-order rows in two loads, inject a failure after a write in the second, then restart it."""
    original_rename = Location.rename_to

    def rename_then_fail(staging: Location, target: Location) -> None:
        original_rename(staging, target)
        raise ConnectionError("made-up outage")

    def run(job: str, stream_sources: list[str]):
        tables = {
            name: [*rows, *read_table_rows(tiny_dir, name)]
            for name, rows in make_edge_case_rows().items()
        }
        for name in stream_sources:
            random.Random(name).shuffle(tables[name])
        data_dir = write_tables(
            tmp_path,
            **{**tables, **{name: tables[name][::2] for name in stream_sources}}
        )
        JOBS[job](spark, data_dir, output_dir)
        write_tables(tmp_path, **{name: tables[name][1::2] for name in stream_sources})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up outage"
        ):
            patch.setattr(Location, "rename_to", rename_then_fail)
            JOBS[job](spark, data_dir, output_dir)
        return JOBS[job](spark, data_dir, output_dir), data_dir

    return run


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_final_table_matches_reference_sql(rough_ride, job):
    result, data_dir = rough_ride(job, STREAMED_TABLES[job])
    assert_matches_sql(result, data_dir, getattr(final_tables_sql, job.upper()))


def test_requests_are_scored_or_quarantined_exactly_once(spark, rough_ride, output_dir):
    result, data_dir = rough_ride("stream_score_requests", ["predict_requests"])
    assert_matches_sql(result.drop("patient_id"), data_dir, ACCEPTED_ASSESSMENTS)
    assert collect_by_key(result.filter("given_patient_id IS NULL"), "patient_id")
    quarantine_df = Table(Location(spark, output_dir) / "quarantine").read()
    assert_matches_sql(
        quarantine_df.selectExpr("request_id", "inline(errors)"),
        data_dir,
        REQUEST_FIELD_ERRORS,
    )


def test_label_feedback_is_upserted_or_rejected_exactly_once(
    spark, rough_ride, output_dir
):
    result, data_dir = rough_ride("stream_label_upsert", ["label_feedback"])
    assert_matches_sql(result, data_dir, final_tables_sql.STREAM_LABEL_UPSERT)
    rejected_df = Table(Location(spark, output_dir) / "refused_labels").read()
    assert_matches_sql(rejected_df.drop("notes"), data_dir, REJECTED_LABELS)


def test_live_service_maintains_patient_records(rough_ride):
    result, data_dir = rough_ride(
        "stream_serve_and_label", ["predict_requests", "label_feedback"]
    )
    assert_matches_sql(
        result.drop("assessment_id", "patient_id"),
        data_dir,
        final_tables_sql.PATIENT_RECORDS,
    )
    new_ids = {
        key
        for key, row in collect_by_key(result, "assessment_id").items()
        if row["origin"] == "request"
    }
    assert new_ids and new_ids.isdisjoint(
        row["assessment_id"] for row in read_table_rows(data_dir, "label_feedback")
    )


def test_late_assessment_merges_two_sessions(spark, tmp_path, output_dir):
    for i, minute in enumerate([60, 0, 30]):
        assessment = make_assessment(i, "p", at(minutes=minute), risk_score=i)
        data_dir = write_tables(tmp_path, assessment_history=[assessment])
    with settings(spark, {BYTES_PER_BATCH_SETTING: "1"}):
        (session,) = stream_patient_sessions(spark, data_dir, output_dir).collect()
    assert (session["assessments"], session["first_score"], session["last_score"]) == (
        3,
        1,
        0,
    )
    assert Table(Location(spark, output_dir) / "sessions").commits() == [1, 2, 3]


def test_batch_does_not_modify_sessions_beyond_session_gap(spark, tmp_path, output_dir):
    for i, minute in enumerate([0, 60, 30, 90, 121, 500, 151]):
        assessment = make_assessment(i, "p", at(minutes=minute), risk_score=i)
        data_dir = write_tables(tmp_path, assessment_history=[assessment])
    with settings(spark, {BYTES_PER_BATCH_SETTING: "1"}):
        sessions_df = stream_patient_sessions(spark, data_dir, output_dir)
    assert_matches_sql(sessions_df, data_dir, final_tables_sql.STREAM_PATIENT_SESSIONS)


def test_late_and_duplicate_api_calls_are_counted_once(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, request_log=[make_api_call(1, at(days=10), 0.1)])
    stream_request_rates(spark, data_dir, output_dir)
    write_tables(
        tmp_path,
        request_log=[
            make_api_call(i, at(days=day), 0.1) for i, day in [(1, 10), (2, 9), (3, 0)]
        ],
    )
    rates = collect_by_key(
        stream_request_rates(spark, data_dir, output_dir), "minute_start"
    )
    assert {minute: row["requests"] for minute, row in rates.items()} == {
        at(days=day): 1 for day in (0, 9, 10)
    }


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output_dir):
    (tmp_path / "predict_requests.parquet").mkdir()
    assert stream_dedup_requests(spark, str(tmp_path), output_dir).isEmpty()
    data_dir = write_tables(tmp_path, predict_requests=[request(1, None)] * 2)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_dedup_requests, spark, data_dir, output_dir, interval="1 second"
        )
        while not spark.streams.active and not future.done():
            sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        still_running = not future.done()
        query.stop()
    assert still_running
    assert future.result().count() == 1
