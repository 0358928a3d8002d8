"""Service metrics from the access log: counts, histograms and concurrency."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from riskloom.functions.periods import MINUTE, SECOND, floor_micros
from riskloom.functions.scalars import first_match, struct_of
from riskloom.operators.running import running_sum, with_blocks, with_running_aggregates
from riskloom.staging import split_by_group_size, rows_per_task, checkpoint_and_count

SCRAPE_ENDPOINTS = ("/metrics", "/api/metrics")

# Inclusive upper bounds of the histogram buckets: latency in seconds, and risk score.
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 1.0, 2.5)
SCORE_BOUNDS = tuple(range(10, 101, 10))
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}

# Latency cap: longer than any timestamp range, but small enough to add to a timestamp without overflow.
_ENDLESS_MICROS = 1e18

# A task holds each request twice during deduplication, then sorts its start and end events.
_ROWS_PER_CALL = 4

# Minutes are hash-partitioned, so a minute is left unsplit only if this many of its size fit in one task.
_MINUTES_PER_TASK = 4


def is_traffic_request() -> Column:
    """Return a predicate that excludes scrapes of the service's own metrics endpoints."""
    return ~col("endpoint").isin(*SCRAPE_ENDPOINTS)


def has_valid_latency() -> Column:
    """Check whether the request latency is finite and non-negative."""
    latency = col("latency_seconds")
    return (latency >= 0) & (latency < float("inf"))


def final_status() -> Column:
    """Return the status code, defaulting to 500 for requests that ended without a response."""
    return coalesce("status_code", lit(500))


def is_error() -> Column:
    """Check whether the request ended in a client (4xx) or server (5xx) error."""
    return final_status().between(400, 599)


def counted_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop metrics scrapes and deduplicate on ``request_id`` and ``columns``, shuffling only those columns."""
    return log.filter(is_traffic_request()).select("request_id", *columns).distinct()


def cumulative_counts(value: Column, bounds: Sequence[float]) -> Column:
    """Aggregate values into a cumulative histogram: the count at or below each bound, then the total count."""
    return array(*(count_if(value <= bound) for bound in bounds), F.count(value))


def bucket_rows(counts: Column, bounds: Sequence[float], count_col: str) -> Column:
    """Explode `cumulative_counts` into one row per bucket. The last bucket has a null upper bound."""
    buckets = (
        struct_of(bucket_no=index + 1, upper_bound=bound, **{count_col: counts[index]})
        for index, bound in enumerate([*bounds, None])
    )
    return inline(array(*buckets))


def histogram_quantile(
    counts: Column, bounds: Sequence[float], quantile: float
) -> Column:
    """Estimate a quantile from `cumulative_counts` by linear interpolation within its bucket.

    The result is capped at the last bound, and is 0 for an empty histogram.
    """
    rank = quantile * counts[len(bounds)]
    bucket = size(F.filter(counts, lambda count: count < rank))
    edges = lit([0.0, *bounds, bounds[-1]])
    count_below = coalesce(get(counts, bucket - 1), lit(0))
    fraction = try_divide(rank - count_below, counts[bucket] - count_below)
    return coalesce(
        edges[bucket] + (edges[bucket + 1] - edges[bucket]) * fraction, lit(0.0)
    )


def concurrency_by_minute(
    requests_df: DataFrame, select: Callable[..., DataFrame] = DataFrame.select
) -> DataFrame:
    """Compute the initial and peak number of in-flight requests for each minute in which a request started.

    Uses a sweep line: each request emits a +1 event at its start and a -1 event at its end. The running
    sum is the concurrency, so a request needs two rows however many minutes it spans. Each minute is
    summed independently, with skewed minutes split into blocks, and only the totals are carried forward.

    ``select`` projects the named columns after requests are partitioned by minute. Pass
    `counted_requests` to deduplicate redelivered requests at that point without an extra shuffle.
    """
    start = unix_micros("started_at")
    end = start + floor(
        least(col("latency_seconds") * SECOND + 0.5, lit(_ENDLESS_MICROS))
    )
    events = array(
        struct_of(instant=start, change=1), struct_of(instant=end, change=-1)
    )

    def explode_minute_events(df: DataFrame) -> DataFrame:
        events_df = select(df, "minute", "started_at", "latency_seconds").select(
            "minute", inline(events)
        )
        return events_df.filter(
            col("minute").eqNullSafe(floor_micros(col("instant"), MINUTE))
        )

    # A request that ends in a later minute is replicated to both minutes, and each keeps only its own event.
    event_minutes = array_distinct(
        array(floor_micros(start, MINUTE), floor_micros(end, MINUTE))
    )
    exploded_df = requests_df.withColumn("minute", explode(event_minutes))
    skew_threshold = rows_per_task(requests_df.sparkSession) // (
        _ROWS_PER_CALL * _MINUTES_PER_TASK
    )
    regular_df, skewed_df = split_by_group_size(
        exploded_df, ["minute"], skew_threshold, growth=_ROWS_PER_CALL
    )
    unsplit_df = explode_minute_events(regular_df).withColumn("block", lit(0))
    # Events with the same timestamp may span blocks. End events sort first, so no partial sum exceeds the true peak.
    skewed_events = checkpoint_and_count(
        explode_minute_events(skewed_df).withColumn(
            "edge_no", monotonically_increasing_id()
        )
    )
    split_df = with_blocks(skewed_events, ["instant", "change", "edge_no"]).drop(
        "edge_no"
    )
    running_total = F.sum("change").over(
        Window.partitionBy("minute", "block").orderBy("instant")
    )
    running_totals_df = unsplit_df.withColumn("so_far", running_total).unionByName(
        split_df.withColumn("so_far", running_total)
    )
    return _accumulate_concurrency(_block_totals(running_totals_df)).filter(
        "started > 0"
    )


def _block_totals(running_totals_df: DataFrame) -> DataFrame:
    """Aggregate concurrency deltas per block: the net change, the change at the minute's start and the later peak."""
    change = col("change")
    is_after_start = col("instant") > col("minute")
    # Consecutive keys suit Spark's fast aggregation hash map, so the sorting tasks avoid a full hash table.
    minute_no = call_function("div", col("minute"), lit(MINUTE))
    return running_totals_df.groupBy(minute_no.alias("minute_no"), "block").agg(
        count_if(change > 0).alias("started"),
        F.sum(change).alias("change"),
        F.sum(first_match([(is_after_start, 0), (~is_after_start, change)])).alias(
            "change_at_start"
        ),
        F.max(when(is_after_start, col("so_far"))).alias("rise"),
    )


def _accumulate_concurrency(blocks_df: DataFrame) -> DataFrame:
    """Roll up `_block_totals` by minute, offsetting each block by the requests already in flight."""
    in_flight_before = col("level") - col("change")
    in_flight_at_start = min_by(in_flight_before, "block") + F.sum("change_at_start")
    concurrency_df = with_running_aggregates(
        blocks_df, [], ["minute_no", "block"], level=running_sum(col("change"))
    )
    return concurrency_df.groupBy(
        timestamp_micros(col("minute_no") * MINUTE).alias("minute_start")
    ).agg(
        F.sum("started").alias("started"),
        in_flight_at_start.alias("in_flight_at_start"),
        # Requests without a start time are never in flight.
        coalesce(
            greatest(in_flight_at_start, F.max(in_flight_before + col("rise"))), lit(0)
        ).alias("peak_in_flight"),
    )
