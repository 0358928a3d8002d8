import json
from pathlib import Path

import numpy as np
import pytest

from riskloom.operators.access_log import PERCENTILES
from riskloom.plans import service
from riskloom.plans.service_sql import RESTORE_PREDICTION_COUNTERS, TELEMETRY_EVENTS
from riskloom.sources.outputs import Table
from tests.comparison import assert_matches_sql, run_sql
from tests.tables import (
    INF,
    at,
    make_api_call,
    write_tables,
)


def test_latency_percentiles_are_within_rank_error_bound(spark, tmp_path):
    latencies = np.random.default_rng(0).lognormal(-3, 1, 60_000).round(4)
    calls = [
        make_api_call(i, at(seconds=i), latency)
        for i, latency in enumerate([*latencies, INF, -1, None])
    ]
    data_dir = write_tables(tmp_path, request_log=calls + calls[:1] * 20_000)
    (row,) = service.approx_latency_quantiles(spark, data_dir).collect()
    assert (row["requests"], row["max_latency"]) == (len(latencies), latencies.max())
    for name, quantile in PERCENTILES.items():
        assert row[name] in latencies
        assert (
            np.mean(latencies < row[name]) - 0.002
            <= quantile
            <= np.mean(latencies <= row[name]) + 0.002
        )


def test_restore_prediction_counters_is_idempotent(spark, tiny_dir, output_dir):
    service.restore_prediction_counters(spark, tiny_dir, output_dir)
    rerun_df = service.restore_prediction_counters(spark, tiny_dir, output_dir)
    assert_matches_sql(rerun_df, tiny_dir, RESTORE_PREDICTION_COUNTERS)


def test_telemetry_is_written_once_as_json_lines(spark, tiny_dir, output_dir):
    service.telemetry_events(spark, tiny_dir, output_dir)
    service.telemetry_events(spark, tiny_dir, output_dir)
    files = Path(output_dir).glob("telemetry/commit=*/part-*.json")
    events = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(events) == len(run_sql(tiny_dir, TELEMETRY_EVENTS))
    assert all(
        event.keys() >= {"timestamp", "risk_score", "latency", "payload"}
        for event in events
    )
