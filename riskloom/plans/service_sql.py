"""DuckDB reference queries for the service metrics jobs."""

from riskloom.plans.shared_sql import CHAMPION

COUNTED_REQUESTS = """(
    SELECT DISTINCT *, date_trunc('minute', started_at) AS minute_start,
        coalesce(status_code, 500) AS final_status
    FROM request_log WHERE endpoint NOT IN ('/metrics', '/api/metrics'))"""
TIMED_REQUESTS = f"(FROM {COUNTED_REQUESTS} WHERE isfinite(latency_seconds) AND latency_seconds >= 0)"

_LATENCY_BOUNDS = """(
    SELECT unnest(range(1, 11))::INT AS bucket_no,
        unnest([0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 1, 2.5, NULL])::DOUBLE AS upper_bound)"""


def _percentile(percent: int) -> str:
    rank = f"({percent} * n / 100)"
    interpolated = f"coalesce(low + (upper_bound - low) * ({rank} - below) / nullif(reached - below, 0), 2.5)"
    return f"coalesce(arg_min({interpolated}, bucket_no) FILTER (reached >= {rank}), 0) AS p{percent}"


SERVICE_DASHBOARD = f"""
WITH buckets AS (
    SELECT minute_start, bucket_no, upper_bound, count(*) AS n,
        count(*) FILTER (upper_bound IS NULL OR latency_seconds <= upper_bound) AS reached,
        lag(reached, 1, 0) OVER rising AS below, lag(upper_bound, 1, 0) OVER rising AS low
    FROM {TIMED_REQUESTS}, {_LATENCY_BOUNDS} GROUP BY 1, 2, 3
    WINDOW rising AS (PARTITION BY minute_start ORDER BY bucket_no)),
minutes AS (
    SELECT minute_start, count(*) AS requests, requests / 60 AS request_rate,
        100 * avg((final_status BETWEEN 400 AND 599)::INT) AS error_pct
    FROM {COUNTED_REQUESTS} GROUP BY minute_start)
SELECT minutes.*, {", ".join(map(_percentile, (50, 90, 95, 99)))}
FROM minutes LEFT JOIN buckets USING (minute_start) GROUP BY ALL
"""

REQUESTS_BY_STATUS = f"""
SELECT http_method, endpoint, final_status AS status_code, count(*) AS requests
FROM {COUNTED_REQUESTS} GROUP BY 1, 2, 3
"""

ERRORS_BY_TYPE = f"""
SELECT endpoint, error_type, count(*) AS errors, min(started_at) AS first_seen,
    max(started_at) AS last_seen, 100 * errors / any_value(calls) AS error_pct
FROM (SELECT *, count(*) OVER (PARTITION BY endpoint) AS calls FROM {COUNTED_REQUESTS})
WHERE error_type IS NOT NULL GROUP BY 1, 2
"""

LATENCY_BUCKETS = f"""
SELECT to_timestamp(epoch_us(started_at) // 3600000000 * 3600) AS hour_start, bucket_no, upper_bound,
    count(*) FILTER (upper_bound IS NULL OR latency_seconds <= upper_bound) AS cumulative_requests,
    sum(latency_seconds) AS latency_sum
FROM {TIMED_REQUESTS}, {_LATENCY_BOUNDS} GROUP BY 1, 2, 3
"""

REQUESTS_IN_FLIGHT = f"""
WITH spans AS MATERIALIZED (
    SELECT minute_start, epoch_us(started_at) AS opened,
        opened + round(latency_seconds * 1e6)::BIGINT AS closed
    FROM {TIMED_REQUESTS}),
moments AS (
    SELECT minute_start, opened AS moment FROM spans
    UNION SELECT minute_start, epoch_us(minute_start) FROM spans),
levels AS (
    SELECT m.minute_start, moment, count(*) AS level
    FROM moments m JOIN spans ON opened <= moment AND moment < closed GROUP BY ALL)
SELECT minute_start, started,
    coalesce(max(level) FILTER (moment = epoch_us(minute_start)), 0) AS in_flight_at_start,
    coalesce(max(level), 0) AS peak_in_flight
FROM (SELECT minute_start, count(*) AS started FROM spans GROUP BY ALL)
LEFT JOIN levels USING (minute_start) GROUP BY ALL
"""

SCORE_BUCKETS = """
SELECT model_version, n::INT AS bucket_no, nullif(10 * n, 110)::INT AS upper_bound,
    count(*) FILTER (n = 11 OR risk_score <= 10 * n) AS cumulative_assessments,
    cumulative_assessments / count(*) AS cumulative_share
FROM assessment_history, range(1, 12) buckets (n) GROUP BY model_version, n
"""

RESTORE_PREDICTION_COUNTERS = f"""
WITH counted AS (
    SELECT coalesce(nullif(h.model_version, ''), c.model_version) AS model_version, risk_category,
        1 AS n
    FROM assessment_history h, {CHAMPION} c
    UNION ALL
    SELECT model_version, unnest(['Low', 'Moderate', 'High']), 0 FROM {CHAMPION})
SELECT model_version, risk_category, sum(n)::BIGINT AS predictions,
    (sum(sum(n)) OVER (PARTITION BY risk_category))::BIGINT AS tier_total,
    (SELECT count(*) FROM assessment_history) AS total_stored
FROM counted GROUP BY 1, 2
"""

TELEMETRY_EVENTS = f"""
SELECT request_id, created_at AS event_time, risk_score::DOUBLE AS risk_score,
    latency_seconds * 1000 AS latency,
    CASE WHEN latency > 1 THEN 'Milliseconds' ELSE 'Seconds' END AS unit, patient_id,
    input_features AS payload
FROM {TIMED_REQUESTS} JOIN assessment_history USING (assessment_id)
"""
