"""Utilities for controlling when and how often Spark computes intermediate results."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnotnull, shiftright

from riskloom.functions.scalars import all_of
from riskloom.session import SHUFFLE_PARTITIONS
from riskloom.sources.files import ensure_shared_dir

ROWS_PER_TASK_SETTING = "spark.riskloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MAX_ID_RANGES = 32


class Counted(NamedTuple):
    """A DataFrame that is cheap to re-read, with an upper bound on its row count."""

    rows: DataFrame
    size: int

    def fits_one_task(self) -> bool:
        """Return whether the DataFrame is small enough to broadcast or sort in a single task."""
        return self.size <= rows_per_task(self.rows.sparkSession)

    def derive(self, df: DataFrame, growth: int = 1) -> "Counted":
        """Wrap a derived DataFrame with at most ``growth`` rows per input row, checkpointing it if large."""
        derived = Counted(df, self.size * growth)
        return derived if derived.fits_one_task() else checkpoint_and_count(df)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should sort."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> Counted:
    """Checkpoint the DataFrame with `checkpoint_rows` and count its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_rows(df.observe(observation, count("*").alias("size")))
    return Counted(checkpointed_df, observation.get["size"])


def count_table(df: DataFrame) -> Counted:
    """Count a DataFrame that is read directly from files and therefore needs no checkpoint."""
    return Counted(df, df.count())


def broadcast_if_small(counted: Counted) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; larger ones use a shuffle join."""
    return broadcast(counted.rows) if counted.fits_one_task() else counted.rows


def semi_join(df: DataFrame, lookup_keys: Counted, *key_columns: str) -> DataFrame:
    """Left semi join with ``lookup_keys``, broadcasting it when small to avoid a shuffle."""
    return df.join(broadcast_if_small(lookup_keys), list(key_columns), "left_semi")


def key_range_filter(lookup_keys: Counted, key: str) -> Column:
    """Build a min/max range predicate from numeric or date lookup keys.

    Tables are appended in key order, so predicate pushdown skips most of what `semi_join` would read.
    """
    min_key, max_key = lookup_keys.rows.agg(F.min(key), F.max(key)).first()
    return col(key).between(min_key, max_key)


def compute_id_ranges(lookup_keys: Counted, key: str) -> list[tuple[int, int]]:
    """Return up to `MAX_ID_RANGES` inclusive ranges covering all lookup IDs, split at the largest gaps."""
    ids_df = lookup_keys.rows.filter(isnotnull(key))
    min_id, max_id = ids_df.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return []
    bucket = shiftright(key, ((max_id - min_id) // (16 * MAX_ID_RANGES)).bit_length())
    starts, ends = zip(
        *sorted(
            row[1:]
            for row in ids_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        )
    )
    gaps = sorted(
        (start - end, i)
        for i, (start, end) in enumerate(zip(starts[1:], ends), 1)
        if start > end + 1
    )
    split_indices = sorted(i for _, i in gaps[1 - MAX_ID_RANGES :])
    return [
        (starts[start_idx], ends[end_idx - 1])
        for start_idx, end_idx in pairwise([0, *split_indices, len(starts)])
    ]


def in_ranges(key: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a range predicate that can be pushed down to skip Parquet row groups."""
    return expr(
        " OR ".join(f"{key} >= {start} AND {key} <= {end}" for start, end in ranges)
        or "false"
    )


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. With an expression as large as a model, query planning alone may never finish.
    A single-row generator acts as a barrier to predicate pushdown on these columns.
    """
    projected_df = df.withColumns(
        {f"_once_{name}": value for name, value in columns.items()}
    )
    fields = ", ".join(f"_once_{name} AS {name}" for name in columns)
    return projected_df.select(df["*"], expr(f"inline(array(struct({fields})))"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def repartition_for_fan_out(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition by a unique key across all cores before a fan-out transformation.

    The partition count is explicit because AQE would coalesce partitions based on the small input
    size. Later aggregations on the key then avoid shuffling the expanded rows.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *key_columns)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int, growth: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split the DataFrame into small groups (at most ``max_rows`` rows) and large groups.

    Only the small groups are repartitioned by ``keys``, so grouping and sorting within them need no
    further shuffle. The partition count allows for ``growth`` output rows per input row.
    """
    spark = df.sparkSession
    counted = checkpoint_and_count(df)
    group_sizes_df = counted.rows.groupBy(
        *(col(key).alias(f"_large_{key}") for key in keys)
    ).count()
    hot_keys_df = broadcast_if_small(
        checkpoint_and_count(group_sizes_df.filter(col("count") > max_rows))
    )
    join_condition = all_of(col(key).eqNullSafe(col(f"_large_{key}")) for key in keys)
    num_partitions = max(
        get_shuffle_parallelism(spark),
        counted.size * growth // rows_per_task(spark) + 1,
    )
    small_groups_df = counted.rows.join(
        hot_keys_df, join_condition, "left_anti"
    ).repartition(num_partitions, *keys)
    return small_groups_df, counted.rows.join(hot_keys_df, join_condition, "left_semi")
