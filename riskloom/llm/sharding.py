"""Split a corpus into shards of nearly equal byte size by sample-based range partitioning.

Documents are ordered by a hash of their text, which randomizes them and keeps duplicates adjacent.
Quantiles from a size-weighted sample split the key space into many small ranges. Exact range sizes
are then computed, oversized ranges are resampled and subdivided, and consecutive ranges are packed
into shards. A task sorts one range, never a whole shard.
"""

import json
from bisect import bisect
from collections import Counter
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from riskloom.functions.scalars import null_to_false
from riskloom.llm.corpus import (
    byte_count,
    number_hot_key_rows,
    restore_input_columns,
    stash_input_columns,
    checkpoint_and_count,
    text_or_empty,
)
from riskloom.staging import get_shuffle_parallelism

RANGES_PER_SHARD = 128
RANGE_BYTES = 256 << 20
# Bounds the size of the sample and the range list, both of which are collected to the driver.
MAX_RANGES = 1 << 16

_SAMPLES_PER_RANGE = 8
_SAMPLING_ROUNDS = 3
_OVERFULL = 2
# Up to this many duplicates of a row, e.g. from upsampling in a mixture, always stay together.
_FEW_REPEATS = 8
# Fraction of a shard above which an item would cause skew if it were simply assigned in key order.
_BULKY = 1 / 16
# A splitter ending in this sentinel falls between groups of identical texts; any other splits a group.
_LEAST = -(2**63)

Key = tuple[int, int]


class _Range(NamedTuple):
    size: int = 0
    rows: int = 0
    divisible: bool = False


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Also adds ``size``: the text's UTF-8 byte length plus one for a separator. All three overwrite
    input columns of the same names. Identical texts share a shard unless that causes skew, in which
    case large groups are split by id. A null text is treated as empty and a null id as an ordinary
    id. Rows with the same text and id get their slots in undefined order, and are also split if
    there are many. With too few rows, some shards are empty.
    """
    if not 1 <= shards <= MAX_RANGES // _SAMPLES_PER_RANGE:
        raise ValueError(
            f"shards must be between 1 and {MAX_RANGES // _SAMPLES_PER_RANGE}"
        )
    key = array(xxhash64(text_or_empty(), lit(seed)), xxhash64("doc_id", lit(seed)))
    df = stash_input_columns(docs, key=key, size=byte_count() + 1)
    keys, total_bytes = _aggregate_key_sizes(df)
    target_num_ranges = max(
        RANGES_PER_SHARD * shards,
        total_bytes // RANGE_BYTES,
        4 * get_shuffle_parallelism(docs.sparkSession),
    )
    range_size = max(1.0, total_bytes / min(target_num_ranges, MAX_RANGES))

    hot_keys = checkpoint_and_count(
        keys.filter((col("rows") > _FEW_REPEATS) & (col("size") > range_size)).select(
            "key"
        )
    )
    if hot_keys.size:
        salted_key = when(
            isnotnull("repeat"), array(col("key")[0], xxhash64("key", "repeat"))
        )
        df = number_hot_key_rows(df, hot_keys, "key").withColumn(
            "key", coalesce(salted_key, "key")
        )
        keys, _ = _aggregate_key_sizes(df)

    splitters, ranges = _split_key_ranges(keys, range_size)
    shard_ids = _assign_ranges_to_shards(splitters, ranges, shards)
    slot_offsets = _compute_slot_offsets(ranges, shard_ids)

    range_id = col("range")
    row_number = F.row_number().over(Window.partitionBy(range_id).orderBy("key"))
    sharded_df = df.withColumn("range", _range_number(splitters)).withColumns(
        {
            "shard": _constant(shard_ids, "int")[range_id],
            "slot": _constant(slot_offsets, "long")[range_id] + row_number - 1,
        }
    )
    return restore_input_columns(sharded_df, docs, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard, with each file sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _aggregate_key_sizes(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``size`` and number of ``rows`` per key, along with the total size."""
    key_stats = df.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    return checkpoint_and_count(key_stats, weight=col("size"))


def _split_key_ranges(
    keys: DataFrame, range_size: float
) -> tuple[list[Key], list[_Range]]:
    """Iteratively subdivide the key space, starting from a single range; return the splitters and ranges."""
    splitters: list[Key] = []
    ranges, is_oversized = [_Range()], [True]
    for attempt in range(_SAMPLING_ROUNDS):
        keys_to_split = keys.filter(
            _constant(is_oversized, "boolean")[_range_number(splitters)]
        )
        sample = _weighted_sample(
            keys_to_split, range_size / _SAMPLES_PER_RANGE, attempt
        )
        if new_splitters := set(_choose_splitters(sample, range_size)).difference(
            splitters
        ):
            splitters = sorted([*splitters, *new_splitters])
            ranges = _compute_range_stats(keys, splitters)
            is_oversized = [
                key_range.divisible and key_range.size > _OVERFULL * range_size
                for key_range in ranges
            ]
        if not new_splitters or not any(is_oversized):
            break
    return splitters, ranges


def _weighted_sample(
    keys: DataFrame, step: float, salt: int
) -> list[tuple[Key, float]]:
    """Sample about one key per ``step`` bytes and return sorted (key, weight in bytes) pairs."""
    uniform = pmod(xxhash64("key", lit(salt)), lit(2**40)) / 2**40
    sample_df = keys.filter(uniform * step < col("size")).select(
        "key", greatest("size", lit(step))
    )
    return sorted((tuple(key), weight) for key, weight in sample_df.collect())


def _choose_splitters(sample: list[tuple[Key, float]], range_size: float) -> list[Key]:
    """Choose a splitter wherever the sample fills a range, and after each text group that spans several."""
    splitters = []
    current_size = 0.0
    prev_text_hash = None
    for (text_hash, id_hash), weight in sample:
        follows_split_group = (
            text_hash != prev_text_hash and splitters and splitters[-1][1] != _LEAST
        )
        if follows_split_group or current_size and current_size + weight > range_size:
            splitters.append(
                (text_hash, id_hash if text_hash == prev_text_hash else _LEAST)
            )
            current_size = 0.0
        current_size = current_size + weight
        prev_text_hash = text_hash
    return splitters


def _compute_range_stats(keys: DataFrame, splitters: list[Key]) -> list[_Range]:
    stats_df = keys.groupBy(_range_number(splitters)).agg(
        F.sum("size"), F.sum("rows"), F.count("*") > 1
    )
    ranges_by_id = {range_id: _Range(*stats) for range_id, *stats in stats_df.collect()}
    return [
        ranges_by_id.get(range_id, _Range()) for range_id in range(len(splitters) + 1)
    ]


def _assign_ranges_to_shards(
    splitters: list[Key], ranges: list[_Range], shards: int
) -> list[int]:
    """Return each range's shard id, keeping a text group's ranges together unless they are too large."""
    range_groups = [[ranges[0].size]]
    for (_, id_hash), key_range in zip(splitters, ranges[1:]):
        if id_hash == _LEAST:
            range_groups.append([])
        range_groups[-1].append(key_range.size)
    target_size = sum(map(sum, range_groups)) / shards
    for limit in (target_size, _BULKY * target_size):
        items = []
        for group in range_groups:
            items += [group] if sum(group) <= limit else [[size] for size in group]
        shard_ids, loads = _bin_pack(list(map(sum, items)), shards)
        if max(loads) <= (1 + _BULKY) * target_size:
            break
    return [shard for shard, item in zip(shard_ids, items) for _ in item]


def _bin_pack(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """Return the shard id of each item and the total bytes of each shard.

    The few large items are assigned first, each to the least-loaded shard. The rest then fill the
    shards to a common level in input order, each assigned by the position of its midpoint.
    """
    total_bytes = sum(sizes)
    shard_by_item = {}
    loads = [0] * shards
    for size, i in sorted(
        (
            (size, i)
            for i, size in enumerate(sizes)
            if size > _BULKY * total_bytes / shards
        )
    )[::-1]:
        shard_by_item[i] = loads.index(min(loads))
        loads[shard_by_item[i]] += size

    remaining_bytes = total_bytes - sum(loads)
    fill_level = min(
        (remaining_bytes + assigned_bytes) / count
        for count, assigned_bytes in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(0, fill_level - load) for load in loads[:-1]))
    offset = 0
    for i, size in enumerate(sizes):
        if i not in shard_by_item:
            shard_by_item[i] = bisect(boundaries, offset + size / 2)
            loads[shard_by_item[i]] += size
            offset += size
    return [shard_by_item[i] for i in range(len(sizes))], loads


def _compute_slot_offsets(ranges: list[_Range], shard_ids: list[int]) -> list[int]:
    slot_offsets, row_counts = [], Counter()
    for shard, key_range in zip(shard_ids, ranges):
        slot_offsets.append(row_counts[shard])
        row_counts[shard] += key_range.rows
    return slot_offsets


def _range_number(splitters: list[Key]) -> Column:
    """Find the row's range id, the number of splitters at or below its key, by binary search."""
    sorted_splitters = _constant(splitters, "array<bigint>")

    def advance(position: Column, step: Column) -> Column:
        return when(
            null_to_false(get(sorted_splitters, position + step - 1) <= col("key")),
            position + step,
        ).otherwise(position)

    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return aggregate(_constant(steps, "int"), lit(0), advance).alias("range")


def _constant(values: list[Any], element_type: str) -> Column:
    """Build an array column from one JSON literal, which is much faster than one literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
