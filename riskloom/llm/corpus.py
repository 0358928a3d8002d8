"""Column expressions and transformations shared by the corpus operators.

A document is a row with ``doc_id`` and ``text``. Either value may be null or duplicated: each row
is treated as a separate document.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from riskloom.functions.scalars import struct_of
from riskloom.operators.running import row_number, with_running_aggregates
from riskloom.session import settings
from riskloom.staging import (
    Counted,
    broadcast_if_small,
    semi_join,
    checkpoint_rows,
    get_shuffle_parallelism,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<rank: bigint, variant: bigint>"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_NULL_ID_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The JVM and each Python worker hold several off-heap copies of a batch and do not release that memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce("text", lit(""))


def byte_count() -> Column:
    return octet_length(text_or_empty()).cast("long")


def word_count() -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def document_key(tiebreaker: Column | None = None) -> Column:
    """Build a non-null sort key that orders documents by ID, with null IDs last.

    ``tiebreaker`` distinguishes rows with the same ID and defaults to a hash of the text.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))
    return struct_of(
        rank=rank,
        variant=xxhash64("text") if tiebreaker is None else tiebreaker.cast("long"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it per array element."""
    return transform(array(value), func)[0]


def checkpoint_and_count(df: DataFrame, weight: Column | None = None) -> Counted:
    """Checkpoint ``df`` and clean up its upstream shuffle files, which can be much larger than the result.

    The returned size is the row count, or the sum of ``weight`` if given (for rows containing arrays).
    """
    observation = Observation()
    size = count("*") if weight is None else coalesce(F.sum(weight), lit(0))
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF):
        checkpointed = checkpoint_rows(df.observe(observation, size.alias("size")))
    return Counted(checkpointed, observation.get["size"])


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: Counted) -> DataFrame:
    """Anti-join ``docs`` against the ``key`` column of ``excluded_keys``, preserving all input columns."""
    keys = broadcast_if_small(excluded_keys).select(col("key").alias("unwanted"))
    return docs.join(keys, key == keys["unwanted"], "left_anti")


def stash_input_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and give the input columns temporary names to avoid collisions."""
    stashed_names = [f"carried_{i}" for i in range(len(docs.columns))]
    return docs.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_input_columns(
    df: DataFrame, docs: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo `stash_input_columns`, keeping ``result_cols``, which replace input columns of the same name."""
    indexed_names = enumerate(docs.columns)
    input_cols = [
        col(f"carried_{i}").alias(name)
        for i, name in indexed_names
        if name.lower() not in result_cols
    ]
    return df.select(*input_cols, *result_cols)


def number_hot_key_rows(df: DataFrame, hot_keys: Counted, key: str) -> DataFrame:
    """Add ``repeat``, a 1-based row number within each hot key that is null for all other keys.

    These rows may be exact duplicates, so they are materialized to give them a stable order.
    """
    hot_rows = semi_join(df, hot_keys, key).withColumn(
        "arrival", monotonically_increasing_id()
    )
    numbered = with_running_aggregates(
        hot_rows, [key], ["arrival"], repeat=row_number()
    ).drop("arrival")
    return df.join(broadcast_if_small(hot_keys), key, "left_anti").unionByName(
        numbered, allowMissingColumns=True
    )


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each ``key``'s overlapping or adjacent (``start``, ``end``) intervals into a ``spans`` array.

    Starts and ends are sorted separately; a new span begins wherever a start exceeds the previous end.
    Spans are deduplicated before the shuffle, so duplicate rows do not grow a key's array.
    """
    packed = collect_set(shiftleft(col("start").cast("long"), 32) + col("end"))
    grouped = spans.groupBy("key").agg(packed.alias("packed"), *aggregates)
    boundary_cols = {
        "starts": sort_array(
            transform("packed", lambda span: shiftright(span, 32).cast("int"))
        ),
        "ends": sort_array(
            transform("packed", lambda span: (span % 2**32).cast("int"))
        ),
    }
    starts, ends = map(col, boundary_cols)
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    merged_spans = zip_with(
        merged_starts, merged_ends, lambda start, end: struct_of(start=start, end=end)
    )
    return (
        grouped.withColumns(boundary_cols)
        .withColumn("spans", merged_spans)
        .drop("packed", *boundary_cols)
    )


def block_count(docs: DataFrame, total_size: int, max_block_size: int) -> int:
    """Return a multiple of the shuffle parallelism that keeps blocks within ``max_block_size``."""
    num_partitions = get_shuffle_parallelism(docs.sparkSession)
    return num_partitions * (total_size // (num_partitions * max_block_size) + 1)


def apply_by_block(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Distribute blocks evenly across partitions by ``block`` ID and apply ``func`` to each block."""
    partitioned = df.repartitionById(get_shuffle_parallelism(df.sparkSession), "block")
    return partitioned.groupBy("block").applyInArrow(func, schema)
