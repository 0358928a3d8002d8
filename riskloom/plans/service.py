"""Dashboards, counters and telemetry computed from the scoring service's logs.

Requests are deduplicated, and scrapes of the metrics endpoint are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    when,
)

from riskloom.functions.periods import HOUR, MINUTE, period_start, utc_day
from riskloom.functions.risk import TIERS
from riskloom.functions.scalars import percent
from riskloom.models.registry import load_champion
from riskloom.operators.access_log import (
    LATENCY_BOUNDS,
    PERCENTILES,
    SCORE_BOUNDS,
    bucket_rows,
    concurrency_by_minute,
    counted_requests,
    cumulative_counts,
    final_status,
    histogram_quantile,
    is_error,
    has_valid_latency,
)
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import Table
from riskloom.sources.tables import read_table, create_small_dataframe

_ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring service's request rate, error rate and latency percentiles per minute.

    Returns one row per minute with traffic. Percentiles are interpolated within the histogram buckets
    used by `latency_buckets`.
    """
    requests = counted_requests(
        _read_request_log(spark, data_dir),
        period_start("started_at", MINUTE).alias("minute_start"),
        is_error().alias("failed"),
        when(has_valid_latency(), col("latency_seconds")).alias("latency"),
    )
    minute_stats = requests.groupBy("minute_start").agg(
        count("*").alias("requests"),
        (count("*") / 60).alias("request_rate"),
        percent(count_if("failed"), count("*")).alias("error_pct"),
        cumulative_counts(col("latency"), LATENCY_BOUNDS).alias("counts"),
    )
    percentiles = {
        name: histogram_quantile(col("counts"), LATENCY_BOUNDS, quantile)
        for name, quantile in PERCENTILES.items()
    }
    return minute_stats.withColumns(percentiles).drop("counts")


def requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by HTTP method, endpoint and status code.

    Returns one row per combination. A request without a response is counted as status 500.
    """
    status = final_status().alias("status_code")
    requests = counted_requests(
        _read_request_log(spark, data_dir), "http_method", "endpoint", status
    )
    return requests.groupBy("http_method", "endpoint", "status_code").agg(
        count("*").alias("requests")
    )


def errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by endpoint and type, with their first and last occurrence.

    Returns one row per endpoint and error type. ``error_pct`` is relative to all requests to that
    endpoint.
    """
    requests = counted_requests(
        _read_request_log(spark, data_dir), "endpoint", "error_type", "started_at"
    )
    outcome_counts = requests.groupBy("endpoint", "error_type").agg(
        count("*").alias("errors"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    endpoint_total = F.sum("errors").over(Window.partitionBy("endpoint"))
    outcome_rates = outcome_counts.withColumn(
        "error_pct", percent(col("errors"), endpoint_total)
    )
    return outcome_rates.filter(isnotnull("error_type"))


def latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of request latency for each hour.

    Returns ten buckets per hour, the last unbounded. Unlike percentiles, bucket counts can be summed
    over any period.
    """
    hour = period_start("started_at", HOUR).alias("hour_start")
    requests = counted_requests(
        _read_request_log(spark, data_dir).filter(has_valid_latency()),
        hour,
        "latency_seconds",
    )
    hourly_stats = requests.groupBy("hour_start").agg(
        cumulative_counts(col("latency_seconds"), LATENCY_BOUNDS).alias("counts"),
        F.sum("latency_seconds").alias("latency_sum"),
    )
    buckets = bucket_rows(col("counts"), LATENCY_BOUNDS, "cumulative_requests")
    return hourly_stats.select("hour_start", buckets, "latency_sum")


def approx_latency_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate daily latency percentiles that are not capped at the last histogram bound.

    Returns one row per day and HTTP method. Each percentile is an observed latency, with a relative
    rank error of at most 1 / ``accuracy``.
    """
    day = utc_day("started_at").alias("day_start")
    requests = counted_requests(
        _read_request_log(spark, data_dir).filter(has_valid_latency()),
        day,
        "http_method",
        "latency_seconds",
    )
    percentiles = percentile_approx(
        "latency_seconds", list(PERCENTILES.values()), accuracy
    )
    return requests.groupBy("day_start", "http_method").agg(
        count("*").alias("requests"),
        F.max("latency_seconds").alias("max_latency"),
        *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request concurrency per minute for capacity planning.

    Returns one row per minute in which a request started, with the initial and peak number of
    in-flight requests. Both include requests still running from earlier minutes.
    """
    request_log = _read_request_log(spark, data_dir).filter(has_valid_latency())
    requests = request_log.select(
        "request_id", "endpoint", "started_at", "latency_seconds"
    )
    return concurrency_by_minute(requests, select=counted_requests)


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of served risk scores for each model version.

    Returns eleven buckets per version: one for every ten points, plus an unbounded bucket.
    """
    version_counts = (
        read_table(spark, data_dir, "assessment_history")
        .groupBy("model_version")
        .agg(
            cumulative_counts(col("risk_score"), SCORE_BOUNDS).alias("counts"),
            count("*").alias("total"),
        )
    )
    buckets = bucket_rows(col("counts"), SCORE_BOUNDS, "cumulative_assessments")
    histogram = version_counts.select("model_version", buckets, "total")
    share = col("cumulative_assessments") / col("total")
    return histogram.withColumn("cumulative_share", share).drop("total")


def restore_prediction_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the prediction counters from the assessment history, since a restart resets them.

    Overwrites ``prediction_counters`` with one row per model version and risk tier, so the job is
    idempotent. The champion gets a counter for every tier, and rows without a model version are
    attributed to it.
    """
    champion_version = load_champion(spark, data_dir).model_version
    predictions = read_table(spark, data_dir, "assessment_history").select(
        coalesce(nullif("model_version", lit("")), lit(champion_version)).alias(
            "model_version"
        ),
        "risk_category",
        lit(1).alias("predictions"),
    )
    zero_counts = create_small_dataframe(
        spark,
        (
            {"model_version": champion_version, "risk_category": tier, "predictions": 0}
            for tier in TIERS
        ),
        "model_version string, risk_category string, predictions int",
    )
    prediction_sum = F.sum("predictions")
    grouped = predictions.unionByName(zero_counts).groupBy(
        "model_version", "risk_category"
    )
    total_columns = {
        "tier_total": prediction_sum.over(Window.partitionBy("risk_category")),
        "total_stored": prediction_sum.over(Window.partitionBy()),
    }
    counters_table = Table(
        resolve_output_dir(spark, output_dir) / "prediction_counters"
    )
    counters_table.replace(
        grouped.agg(prediction_sum.alias("predictions")).withColumns(total_columns)
    )
    return counters_table.read()


def telemetry_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export served predictions as JSON Lines events for external monitoring.

    Joins each request that has a valid latency to its stored assessment, appends new events to
    ``telemetry``, and returns the full table. Latency is always in milliseconds, although the sink
    labels values up to 1 as seconds.
    """
    request_log = _read_request_log(spark, data_dir).filter(
        has_valid_latency() & isnotnull("assessment_id")
    )
    requests = counted_requests(
        request_log, "assessment_id", (col("latency_seconds") * 1000).alias("latency")
    )
    events = requests.join(
        read_table(spark, data_dir, "assessment_history"), "assessment_id"
    ).select(
        "request_id",
        date_format("created_at", _ISO_INSTANT).alias("timestamp"),
        col("risk_score").cast("double"),
        "latency",
        when(col("latency") > 1, "Milliseconds").otherwise("Seconds").alias("unit"),
        "patient_id",
        col("input_features").alias("payload"),
    )
    sink = Table(resolve_output_dir(spark, output_dir) / "telemetry", "json")
    sink.append_unseen(events, "request_id")
    exported_events = sink.read().withColumn(
        "timestamp", col("timestamp").cast("timestamp")
    )
    return exported_events.withColumnRenamed("timestamp", "event_time")


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")
