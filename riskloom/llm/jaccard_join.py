"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

The matrix has a row for each distinct set and a column for each shingle. Multiplying it by its transpose
gives all intersection sizes. Only blocks that can contain a link (a matching pair) are computed:

1. Prefix filtering: only the *prefix* of each set is transposed, i.e. the fraction q = 2 * (1 - t) of its
   columns with the smallest hashes, at threshold t. In a linked pair, the set whose prefix ends first has
   at least (q + t - 1) * n of them in the other's prefix, where n is its size. Sets that share that many
   prefix columns with any other sets are the *candidates*.
2. The candidates are fully transposed to get each column's frequency and *pivot* (its minimum set id).
3. A linked set of size n shares at least t * n columns with its match, so the rarest shared column
   is not among its t * n - 1 most frequent ones. The set is assigned to the pivot's *block* for each of
   its remaining columns. If no other set has those columns, it is assigned to no block.
4. Each block is multiplied, with large blocks split into tiles. Pairs whose overlap is below the minimum
   for their sizes are discarded. A pair found in several blocks counts in the one with the smallest pivot.

Each tile emits a spanning forest and link counts, so the output never grows with the number of pairs.
Counting links requires all tiles of a block. Finding components does not: a large block is multiplied by
one of its partitions, and then only by the sets still outside its largest component.

Shingles and sets are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from riskloom.functions.scalars import struct_of
from riskloom.llm.components import find_connected_components
from riskloom.llm.corpus import (
    KEY_TYPE,
    apply_by_block,
    block_count,
    document_key,
    restore_input_columns,
    stash_input_columns,
    checkpoint_and_count,
    text_or_empty,
    exclude_by_key,
)
from riskloom.llm.kernels import incidence
from riskloom.llm.kernels.arrays import group_indices_by_block, split_batches, ranges
from riskloom.staging import (
    Counted,
    broadcast_if_small,
    repartition_for_fan_out,
    rows_per_task,
)

MAX_FREQUENT_SHINGLES = 1 << 20

_PARCELS = "block int, entries binary"
_SAMPLED_OCCURRENCES = 16
_PIECE_BYTES = 1 << 20
# Sorting or packing entries makes several copies, so each task splits its entries into this many buckets.
_SHARES = 16
# Number of hashes that take as much space as one typical row in a broadcast.
_HASHES_PER_ROW = 4
# Offset added to sampled frequencies so that they rank above all exact counts.
_VERY_FREQUENT = 1 << 48


class BlockingConfig(NamedTuple):
    """Limits on how much of the matrix a task holds in memory. They do not affect the result."""

    column_entries: int = 2_000_000
    tile_rows: int = 512
    tile_entries: int = 500_000


class _FrequentShingles(NamedTuple):
    """Shingles that are too frequent to transpose, sorted by hash."""

    shingles: np.ndarray
    frequencies: np.ndarray
    pivots: np.ndarray

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the frequent shingles in the input, and their indices in this lookup."""
        lookup_indices = np.searchsorted(self.shingles, shingles)
        in_bounds = np.flatnonzero(lookup_indices < len(self.shingles))
        match_indices = in_bounds[
            self.shingles[lookup_indices[in_bounds]] == shingles[in_bounds]
        ]
        return match_indices, lookup_indices[match_indices]


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    blocking: BlockingConfig = BlockingConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle. A null or blank text has no shingles and is never linked.

    Returns, for every row, ``doc_id``, ``key``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component, null only if all are), ``first_key`` (the component's minimum key) and
    ``component_size``. ``count_links`` adds ``n_links``, the number of other rows directly linked to it.
    Duplicate rows are linked to each other, while rows that share only an id are treated as separate
    documents. Other input columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )

    frequent = _find_frequent_shingles(texts, shingle_words, blocking)
    summaries = checkpoint_and_count(
        _summarise_shingle_sets(texts, shingle_words, frequent),
        weight=col("n_shingles"),
    )
    sets = checkpoint_and_count(
        summaries.rows.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("frequent").alias("frequent"),
        )
    ).rows

    prefix = min(Fraction(1), 2 * (1 - min_similarity))
    num_prefix_blocks = block_count(
        docs, int(summaries.size * prefix), blocking.column_entries
    )
    prefixes = _partition_prefix_columns(
        texts, shingle_words, frequent, prefix, num_prefix_blocks, blocking
    )
    candidates = _find_candidate_sets(
        sets, prefixes, num_prefix_blocks, prefix + min_similarity - 1
    )
    texts = _get_representative_texts(texts, candidates.rows)

    num_blocks = block_count(docs, candidates.size, blocking.column_entries)
    columns = _transpose(
        _partition_prefix_columns(
            texts, shingle_words, frequent, Fraction(1), num_blocks, blocking
        ),
        num_blocks,
    )
    columns = columns.union(candidates.rows.select("set_id", inline("frequent")))
    memberships = _memberships(columns, candidates.rows, min_similarity, blocking)

    def find_links(block_members: DataFrame, is_probe: Column) -> DataFrame:
        members = _into_tiles(block_members.withColumn("is_probe", is_probe), blocking)
        return checkpoint_and_count(
            _find_links_by_tile(
                _with_shingles(texts, members, shingle_words),
                min_similarity,
                count_links,
            )
        ).rows

    links = find_links(
        memberships, lit(count_links) | (pmod(xxhash64("set_id"), "parts") == 0)
    )
    roots = find_connected_components(links.select("set_id", "root"))
    if (
        not count_links
        and not (large_block_members := memberships.filter("parts > 1")).isEmpty()
    ):
        extra_links = find_links(
            _with_main_root(large_block_members, roots), col("root") != col("main_root")
        )
        roots = find_connected_components(
            roots.rows.union(extra_links.select("set_id", "root"))
        )

    classes = summaries.rows.join(
        broadcast_if_small(_build_classes(sets, links, roots)), "set_id", "left"
    )
    return classes.select(
        "doc_id",
        "key",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("first_key", "key").alias("first_key"),
        coalesce("component_size", lit(1)).alias("component_size"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate each `jaccard_classes` cluster, keeping the row with the smallest id (nulls last).

    The schema is unchanged. Texts without words belong to no cluster and are always kept.
    """
    linked = jaccard_classes(docs, shingle_words, threshold, count_links=False).filter(
        "component_size > 1"
    )
    key_counts = linked.groupBy(
        "key", (col("key") == col("first_key")).alias("is_first")
    ).count()
    duplicate_keys = checkpoint_and_count(
        key_counts.filter("NOT is_first OR count > 1")
    )
    deduplicated = exclude_by_key(docs, document_key(), duplicate_keys)

    duplicate_first_keys = Counted(
        duplicate_keys.rows.filter("is_first"), duplicate_keys.size
    )
    if duplicate_first_keys.rows.isEmpty():
        return deduplicated
    exact_duplicates = stash_input_columns(docs, key=document_key()).join(
        broadcast_if_small(duplicate_first_keys), "key", "left_semi"
    )
    return deduplicated.union(
        restore_input_columns(exact_duplicates.dropDuplicates(["key"]), docs)
    )


def _find_frequent_shingles(
    texts: DataFrame, shingle_words: int, blocking: BlockingConfig
) -> _FrequentShingles:
    """Find shingles frequent enough to fill an eighth of a column block.

    Sampling is sufficient: the join is exact for any column order and any choice of pivots.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PIECE_BYTES):
            sets = incidence.shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "shingle": sets.shingles,
                    "set_id": np.repeat(sets.ids(), sets.sizes()),
                }
            )

    frequency_threshold = blocking.column_entries / 8
    fraction = min(1.0, _SAMPLED_OCCURRENCES / frequency_threshold)
    sampled = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "shingle long, set_id long")
    )
    columns = sampled.groupBy("shingle").agg(count("*").alias("count"), F.min("set_id"))
    most_frequent = columns.filter(
        col("count") >= frequency_threshold * fraction
    ).orderBy(desc("count"), "shingle")
    table = most_frequent.limit(MAX_FREQUENT_SHINGLES).toArrow().sort_by("shingle")
    shingles, counts, pivots = (column.to_numpy() for column in table.columns)
    return _FrequentShingles(shingles, counts + _VERY_FREQUENT, pivots)


def _summarise_shingle_sets(
    texts: DataFrame, shingle_words: int, frequent: _FrequentShingles
) -> DataFrame:
    """Return each document's set id, set size, and ``frequent`` column counts by frequency and pivot."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PIECE_BYTES):
            sets = incidence.shingle_sets(batch["text"], shingle_words)
            match_indices, lookup_indices = frequent.find(sets.shingles)
            row_indices = np.searchsorted(sets.bounds, match_indices, "right") - 1
            column_counts = incidence.count_columns(
                row_indices,
                frequent.frequencies[lookup_indices],
                frequent.pivots[lookup_indices],
            )
            row_indices, *fields = (
                column.to_numpy() for column in column_counts.sort_by("set_id").columns
            )
            counts_by_doc = pa.ListArray.from_arrays(
                np.searchsorted(row_indices, np.arange(len(batch) + 1)),
                pa.StructArray.from_arrays(fields, column_counts.column_names[1:]),
            )
            summary = {
                "set_id": sets.ids(),
                "n_shingles": sets.sizes(),
                "frequent": counts_by_doc,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "key": batch["key"], **summary}
            )

    return texts.withColumn("doc_id", col("doc_id").cast("long")).mapInArrow(
        summarise,
        f"doc_id long, key {KEY_TYPE}, set_id long, n_shingles long, "
        "frequent array<struct<frequency: bigint, pivot: bigint, columns: bigint>>",
    )


def _pack_entries(entries: np.ndarray, num_blocks: int) -> pa.Table:
    """Partition entries (one array row per field) by their first field and serialise one payload per block."""
    payloads = {
        block: entries.take(indices, axis=1).tobytes()
        for block, indices in group_indices_by_block(entries[0] % num_blocks)
    }
    return pa.table(
        {
            "block": pa.array(list(payloads), pa.int32()),
            "entries": pa.array(payloads.values(), pa.binary()),
        }
    )


def _unpack_entries(payloads: pa.Table, num_fields: int) -> list[np.ndarray]:
    return [
        np.frombuffer(payload.as_buffer(), np.int64).reshape(num_fields, -1)
        for payload in payloads["entries"]
    ]


def _iter_buckets(
    chunks: Sequence[np.ndarray], key: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the entries of all chunks one bucket at a time, bucketed by ``key`` of their first field."""
    bucket_ids = [(key(chunk[0]) % _SHARES).astype(np.uint8) for chunk in chunks]
    for bucket_id in range(_SHARES):
        yield np.hstack(
            [
                chunk.compress(ids == bucket_id, axis=1)
                for chunk, ids in zip(chunks, bucket_ids)
            ]
        )


def _apply_by_bucket(
    payloads: pa.Table, num_fields: int, func: Callable[..., Sequence[np.ndarray]]
) -> np.ndarray:
    """Apply ``func`` to a block's fields per bucket. Entries with the same hash in the first field share a bucket."""
    buckets = _iter_buckets(
        _unpack_entries(payloads, num_fields), lambda hashes: hashes >> 32
    )
    return np.hstack([np.stack(func(*bucket)) for bucket in buckets])


def _partition_prefix_columns(
    texts: DataFrame,
    shingle_words: int,
    frequent: _FrequentShingles,
    prefix: Fraction,
    num_blocks: int,
    blocking: BlockingConfig,
) -> DataFrame:
    """Pack the (shingle, set id) entries of each set's prefix by block, excluding frequent shingles."""

    def flush(pending: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for bucket in _iter_buckets(pending, lambda shingles: shingles % num_blocks):
            yield from _pack_entries(bucket, num_blocks).to_batches()

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches(batches, _PIECE_BYTES):
            sets = incidence.shingle_sets(batch["text"], shingle_words)
            prefix_lengths = -(-sets.sizes() * prefix.numerator // prefix.denominator)
            entries = np.stack(
                (
                    sets.shingles[ranges(sets.bounds[:-1], prefix_lengths)],
                    np.repeat(sets.ids(), prefix_lengths),
                )
            )
            if len(frequent_indices := frequent.find(entries[0])[0]):
                entries = np.delete(entries, frequent_indices, axis=1)
            pending.append(entries)
            if sum(chunk.shape[1] for chunk in pending) >= blocking.column_entries:
                yield from flush(pending)
                pending = []
        if pending:
            yield from flush(pending)

    return texts.select("text").mapInArrow(partition_entries, _PARCELS)


def _find_candidate_sets(
    sets: DataFrame, prefixes: DataFrame, num_blocks: int, min_overlap_ratio: Fraction
) -> Counted:
    """Return sets whose shared prefix columns make up at least ``min_overlap_ratio`` of their size.

    All frequent columns count as shared.
    """

    def pack_overlapping_set_ids(payloads: pa.Table) -> pa.Table:
        return _pack_entries(
            _apply_by_bucket(
                payloads, 2, lambda *entries: incidence.shared_entries(*entries)[1:]
            ),
            num_blocks,
        )

    def count_by_set(payloads: pa.Table) -> pa.Table:
        return pa.table(
            [*_apply_by_bucket(payloads, 1, np.unique_counts)], ["set_id", "shared"]
        )

    counts = apply_by_block(
        apply_by_block(prefixes, pack_overlapping_set_ids, _PARCELS),
        count_by_set,
        "set_id long, shared long",
    )
    shared_count = aggregate(
        "frequent.columns",
        coalesce("shared", lit(0)),
        lambda acc, columns: acc + columns,
    )
    has_min_overlap = (
        shared_count * min_overlap_ratio.denominator
        >= col("n_shingles") * min_overlap_ratio.numerator
    )
    return checkpoint_and_count(
        sets.join(counts, "set_id", "left").filter(
            has_min_overlap & (shared_count > 0)
        ),
        weight=col("n_shingles"),
    )


def _get_representative_texts(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Filter texts to the representative documents of the given sets."""
    key_hashes = sets.select(xxhash64("key").alias("wanted"))
    if sets.count() <= _HASHES_PER_ROW * rows_per_task(sets.sparkSession):
        key_hashes = broadcast(key_hashes)
    return texts.join(key_hashes, xxhash64("key") == col("wanted"), "left_semi")


def _transpose(columns: DataFrame, num_blocks: int) -> DataFrame:
    """Count each set's shared columns by frequency and pivot, across all blocks of the partitioned input."""
    keys = ["set_id", "frequency", "pivot"]

    def sum_counts(*counts: np.ndarray) -> list[np.ndarray]:
        grouped = pa.table([*counts], [*keys, "columns"]).group_by(
            keys, use_threads=False
        )
        return [
            field.to_numpy()
            for field in grouped.aggregate([("columns", "sum")]).columns
        ]

    def count_shared_columns(*entries: np.ndarray) -> list[np.ndarray]:
        return [
            field.to_numpy() for field in incidence.shared_columns(*entries).columns
        ]

    def compute_partial_counts(payloads: pa.Table) -> pa.Table:
        buckets = _iter_buckets(
            [_apply_by_bucket(payloads, 2, count_shared_columns)],
            lambda set_ids: set_ids % num_blocks,
        )
        return pa.concat_tables(
            _pack_entries(np.stack(sum_counts(*bucket)), num_blocks)
            for bucket in buckets
        )

    def merge_counts(payloads: pa.Table) -> pa.Table:
        return pa.table(
            [*_apply_by_bucket(payloads, 4, sum_counts)], [*keys, "columns"]
        )

    partial_counts = apply_by_block(columns, compute_partial_counts, _PARCELS)
    return apply_by_block(
        partial_counts,
        merge_counts,
        "set_id long, frequency long, pivot long, columns long",
    )


def _memberships(
    columns: DataFrame, sets: DataFrame, least: Fraction, blocking: BlockingConfig
) -> DataFrame:
    """Return one row per set and block, with the block's ``pivot`` and ``parts``. Single-set blocks are dropped."""
    frequency_window = Window.partitionBy("set_id").orderBy(desc("frequency"), "pivot")
    running_total = F.sum("columns").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = columns.withColumn("passed", running_total).join(
        sets.select("set_id", "key", "n_shingles", "copies"), "set_id"
    )
    rare_columns = ranked.filter(
        col("passed") * least.denominator >= col("n_shingles") * least.numerator
    )
    memberships = checkpoint_and_count(
        rare_columns.select("set_id", "key", "n_shingles", "copies", "pivot").distinct()
    ).rows
    blocks = memberships.groupBy("pivot").agg(
        _split_count(lit(True), blocking).alias("parts"), count("*").alias("sets")
    )
    return memberships.join(
        broadcast_if_small(
            checkpoint_and_count(blocks.filter("sets > 1").drop("sets"))
        ),
        "pivot",
    )


def _split_count(condition: Column, blocking: BlockingConfig) -> Column:
    """Build an aggregate for how many partitions a block's matching sets need so that any two fit in a tile."""
    num_sets = count_if(condition)
    num_entries = F.sum(when(condition, col("n_shingles")))
    return F.least(
        num_sets,
        ceil(
            greatest(num_sets / blocking.tile_rows, num_entries / blocking.tile_entries)
        ),
    )


def _with_roots(sets: DataFrame, roots: Counted) -> DataFrame:
    joined = sets.join(
        broadcast_if_small(roots).toDF("set_id", "root"), "set_id", "left"
    )
    return joined.withColumn("root", coalesce("root", "set_id"))


def _with_main_root(memberships: DataFrame, roots: Counted) -> DataFrame:
    """Add each set's current ``root``, and ``main_root``, the most common root in its block."""
    with_roots = checkpoint_and_count(_with_roots(memberships, roots)).rows
    root_counts = with_roots.groupBy("pivot", "root").count()
    main_roots = root_counts.groupBy("pivot").agg(
        max_by("root", "count").alias("main_root")
    )
    return with_roots.join(
        broadcast_if_small(checkpoint_and_count(main_roots)), "pivot"
    )


def _into_tiles(memberships: DataFrame, blocking: BlockingConfig) -> Counted:
    """Plan the tiles that compare each block's probe sets with all of its sets.

    Probes go in a block's first partitions and the other sets in the rest. For each of its ``blocks``, a
    set gets a partition index ``part`` and a ``reach``: it is compared with the partitions below that index.
    """
    is_probe = col("is_probe")
    probe_parts = col("probe_parts")
    other_parts = col("other_parts")
    blocks = memberships.groupBy("pivot").agg(
        _split_count(is_probe, blocking).alias("probe_parts"),
        _split_count(~is_probe, blocking).alias("other_parts"),
    )
    joined = memberships.join(
        broadcast_if_small(checkpoint_and_count(blocks.filter(probe_parts > 0))),
        "pivot",
    )
    assignment = struct_of(
        pivot=col("pivot"),
        part=when(is_probe, pmod("set_id", probe_parts)).otherwise(
            probe_parts + pmod("set_id", other_parts)
        ),
        reach=when(is_probe, probe_parts + other_parts).otherwise(probe_parts),
    )
    members = joined.groupBy("set_id", "key", "copies").agg(
        collect_list(assignment).alias("blocks")
    )
    return checkpoint_and_count(members, weight=size("blocks"))


def _with_shingles(texts: DataFrame, members: Counted, shingle_words: int) -> DataFrame:
    """Add each member's shingles. Recomputing them is cheaper than storing the whole matrix."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PIECE_BYTES):
            shingles = pa.array(
                incidence.shingle_sets(batch["text"], shingle_words).as_bytes(),
                pa.binary(),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    member_texts = texts.join(broadcast_if_small(members), "key").select(
        "set_id", "copies", "blocks", "text"
    )
    member_texts = member_texts.dropDuplicates(["set_id"])
    return member_texts.mapInArrow(
        add_shingles, member_texts.drop("text").schema.add("shingles", "binary")
    )


def _find_links_by_tile(
    members: DataFrame, least: Fraction, deduplicate_pairs: bool
) -> DataFrame:
    """Return one row per linked set and tile, with its local ``root`` and linked document count (``links``)."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        set_ids, copies, part = (
            tile[name].to_numpy() for name in ("set_id", "copies", "part")
        )
        pivot, low, high = tile["tile"][0].as_py().values()
        adjacency = incidence.similar(
            [np.frombuffer(row, np.int64) for row in tile["shingles"].to_pylist()],
            least,
        )
        if low != high:
            adjacency &= part[:, None] != part
        pivots = tile["pivots"].combine_chunks()
        flat_pivots = pivots.flatten().to_numpy()
        row_indices = pivots.value_parent_indices().to_numpy()
        if deduplicate_pairs and (is_smaller_pivot := flat_pivots < pivot).any():
            adjacency &= (
                incidence.overlaps(
                    flat_pivots[is_smaller_pivot],
                    row_indices[is_smaller_pivot],
                    len(tile),
                )
                == 0
            )
        has_link = adjacency.any(axis=1)
        root = set_ids[incidence.roots(adjacency)]
        return pa.table(
            {
                "set_id": set_ids[has_link],
                "root": root[has_link],
                "links": (adjacency @ copies)[has_link],
            }
        )

    assignments = members.select(
        "*", col("blocks.pivot").alias("pivots"), inline("blocks")
    )
    paired = assignments.select(
        "*", explode(sequence(lit(0), col("reach") - 1)).alias("other")
    )
    tile = struct_of(
        pivot=col("pivot"), low=F.least("part", "other"), high=greatest("part", "other")
    )
    tiles = paired.select(
        tile.alias("tile"), "set_id", "copies", "part", "pivots", "shingles"
    )
    return (
        repartition_for_fan_out(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(find_tile_links, "set_id long, root long, links long")
    )


def _build_classes(sets: DataFrame, links: DataFrame, roots: Counted) -> Counted:
    """Return the link count and component of each set that has a duplicate or a link."""
    endpoints = roots.rows.select(explode(array("node", "root")), lit(0))
    totals = (
        links.select("set_id", "links")
        .union(endpoints)
        .groupBy("set_id")
        .agg(F.sum("links").alias("links"))
    )
    matched_sets = (
        sets.drop("frequent")
        .join(totals, "set_id", "left")
        .filter("links IS NOT NULL OR copies > 1")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked = checkpoint_and_count(
        _with_roots(matched_sets, roots).withColumn("n_links", n_links)
    ).rows
    components = linked.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.min("key").alias("first_key"),
        F.sum("copies").alias("component_size"),
    )
    joined = linked.join(broadcast_if_small(checkpoint_and_count(components)), "root")
    return checkpoint_and_count(
        joined.select(
            "set_id", "n_links", "component_id", "first_key", "component_size"
        )
    )
