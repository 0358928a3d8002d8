"""Tests for in-flight requests: shuffle volume and counts under low and high traffic. All API calls are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.operators import access_log
from riskloom.operators.running import with_blocks
from riskloom.plans.service import requests_in_flight
from riskloom.plans.service_sql import REQUESTS_IN_FLIGHT
from riskloom.session import settings
from riskloom.sources.tables import create_small_dataframe
from riskloom.staging import ROWS_PER_TASK_SETTING
from tests.comparison import assert_matches_sql, assert_table, count_shuffled_rows
from tests.tables import INF, NAN, at, make_api_call, write_tables

COLUMNS = "minute_start started in_flight_at_start peak_in_flight"


def test_each_request_is_shuffled_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        request_log=[make_api_call(i, at(seconds=i / 4), 0.1) for i in range(2000)],
    )
    assert 2000 <= count_shuffled_rows(requests_in_flight, spark, data_dir) < 2200


def test_redeliveries_are_deduplicated_before_shuffle(spark, tmp_path, small_tasks):
    data_dir = write_tables(tmp_path, request_log=[make_api_call(1, at(), 90.0)] * 5000)
    assert count_shuffled_rows(requests_in_flight, spark, data_dir) < 20


def test_requests_with_same_timestamp_are_split_into_blocks(
    spark, tmp_path, small_tasks, monkeypatch
):
    max_block_sizes = []

    def with_blocks_spy(*args):
        blocks_df = with_blocks(*args)
        max_block_sizes.append(
            blocks_df.groupBy("block").count().agg(F.max("count")).first()[0]
        )
        return blocks_df

    monkeypatch.setattr(access_log, "with_blocks", with_blocks_spy)
    log = [
        *(make_api_call(i, at(), 60.0) for i in range(2000)),
        make_api_call(-1, at(minutes=1), 1.0),
    ]
    result = requests_in_flight(spark, write_tables(tmp_path, request_log=log))
    assert_table(result, COLUMNS, (at(), 2000, 2000, 2000), (at(minutes=1), 1, 1, 1))
    assert max(max_block_sizes) < 200


@pytest.mark.parametrize("rows_per_task", ["10", "160", "500000"])
def test_requests_spanning_low_and_high_traffic_minutes_match_sql(
    spark, tmp_path, rows_per_task
):
    rng = random.Random(0)
    minutes = [rng.choice([3, 4, 20, rng.randrange(40)]) for _ in range(400)]
    log = [
        make_api_call(
            i,
            at(minutes=minute, seconds=rng.choice([0, 0, 15, 45])),
            rng.choice([0, 0.5, 15, 60, 615]),
        )
        for i, minute in enumerate(minutes)
    ]
    data_dir = write_tables(tmp_path, request_log=log + log[::7])
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        assert_matches_sql(
            requests_in_flight(spark, data_dir), data_dir, REQUESTS_IN_FLIGHT
        )


@pytest.mark.parametrize("rows_per_task", ["2", "500000"])
def test_handles_nulls_duplicate_ids_and_extreme_latencies(
    spark, tmp_path, rows_per_task
):
    before_epoch = at(days=-30_000)
    log = [
        *[make_api_call(None, at(seconds=1), 5.0)] * 2,
        make_api_call(1, at(seconds=2), 5.0),
        make_api_call(1, at(seconds=2), 5.0000001),
        make_api_call(2, None, 1.0),
        make_api_call(3, None, 1.0),
        make_api_call(4, at(), 1.0, endpoint=None),
        make_api_call(5, at(), 1.0, endpoint="/metrics"),
        make_api_call(6, before_epoch + timedelta(seconds=30), 1e300),
        *(make_api_call(7, at(), latency) for latency in (None, -1.0, NAN, INF)),
    ]
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        result = requests_in_flight(spark, write_tables(tmp_path, request_log=log))
        assert_table(
            result,
            COLUMNS,
            (None, 2, None, 0),
            (before_epoch, 1, 0, 1),
            (at(), 3, 1, 4),
        )


def test_identical_intervals_are_all_counted_without_deduplication(spark):
    intervals_df = create_small_dataframe(
        spark,
        [make_api_call(1, at(), 1.0)] * 3,
        "started_at timestamp, latency_seconds double",
    )
    assert_table(
        access_log.concurrency_by_minute(intervals_df), COLUMNS, (at(), 3, 3, 3)
    )
