"""Streaming jobs for the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from riskloom.functions.periods import month_number, utc_day
from riskloom.functions.scalars import percent
from riskloom.operators.access_log import is_traffic_request, is_error
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import KeyedTable
from riskloom.sources.tables import read_stream
from riskloom.streaming.runner import upsert_stream


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate request and error rates per route for a live dashboard.

    ``request_rates`` has one row per minute, method and endpoint. Requests are deduplicated by ID
    and windowed by start time.
    """
    output = resolve_output_dir(spark, output_dir)
    route_columns = ["http_method", "endpoint"]
    log_df = read_stream(spark, data_dir, "request_log").filter(is_traffic_request())
    requests_df = log_df.select(
        "request_id", "started_at", *route_columns, is_error().alias("failed")
    )
    deduplicated_df = requests_df.dropDuplicates(["request_id"])
    request_count = count("*")
    error_count = count_if("failed")
    windowed_df = deduplicated_df.groupBy(
        window("started_at", "1 minute"), *route_columns
    ).agg(
        request_count.alias("requests"),
        (request_count / 60).alias("request_rate"),
        error_count.alias("errors"),
        percent(error_count, request_count).alias("error_pct"),
    )
    rates_df = windowed_df.select(col("window.start").alias("minute_start"), "*").drop(
        "window"
    )
    table = KeyedTable(
        output / "request_rates",
        ["minute_start", *route_columns],
        month_number(utc_day("minute_start")),
    )
    return upsert_stream(
        rates_df, table, output / "checkpoints/request_rates", interval
    )
