"""Exact quantiles, computed without collecting a group's values on a single node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, sqrt, struct, when

from riskloom.operators.running import group_sum, running_sum, with_running_aggregates
from riskloom.staging import Counted

QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}


def exact_median(source: Counted, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` of a column per group, averaging the two middle values for an even count."""
    counts = source.derive(source.rows.groupBy(*keys, value_col).count())
    count = col("count")
    cumulative_count = col("so_far")
    midpoint = col("total") / 2
    ranked = with_running_aggregates(
        counts, keys, [value_col], so_far=running_sum(count), total=group_sum(count)
    )
    middle_values = ranked.filter(
        (cumulative_count >= midpoint) & (cumulative_count - count <= midpoint)
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))


def describe_values(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's range, quartiles, moments and mode from distinct values and their ``records`` counts.

    A quartile is the smallest value whose cumulative share of records reaches the quartile's
    fraction. Ties for the mode are resolved in favour of the smallest value.
    """
    value = col("value")
    records = col("records")
    total = col("total")
    ranked = with_running_aggregates(
        value_counts,
        keys,
        [value],
        so_far=running_sum(records),
        total=group_sum(records),
        value_sum=group_sum(records * value),
    )
    mean = col("value_sum") / total
    quartiles = (
        F.min(when(col("so_far") >= fraction * total, value)).alias(name)
        for name, fraction in QUARTILES.items()
    )
    return ranked.groupBy(*keys).agg(
        F.sum(records).alias("records"),
        F.count("*").alias("distinct_values"),
        F.min(value).alias("minimum"),
        *quartiles,
        F.max(value).alias("maximum"),
        F.max(mean).alias("mean"),
        sqrt(F.sum(records / total * (value - mean) ** 2)).alias("standard_deviation"),
        max_by(value, struct(records, -value)).alias("mode"),
        F.max(records / total).alias("mode_share"),
    )
