"""Deduplicate substrings across documents using longest-previous-factor arrays.

A global suffix array would need a dozen shuffles, each many times the size of the corpus. Since only
matches of a minimum length matter, suffixes are instead partitioned into blocks by content (see
`kernels.segments`), and each block builds a local suffix array. This needs a single shuffle of
compressed segments and finds exactly the same matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    length,
    lit,
    make_valid_utf8,
    struct,
    substring,
    transform,
)

from riskloom.functions.scalars import struct_of
from riskloom.llm.corpus import (
    SPANS_TYPE,
    apply_by_block,
    block_count,
    byte_count,
    document_key,
    evaluate_once,
    merge_spans,
    restore_input_columns,
    stash_input_columns,
    checkpoint_and_count,
    text_or_empty,
)
from riskloom.llm.kernels import segments
from riskloom.llm.kernels.arrays import group_indices_by_block, mix64, text_bytes
from riskloom.llm.kernels.segments import RANK, SIZE, START, SegmentLayout, Segments
from riskloom.llm.kernels.suffix_arrays import find_earlier_matches
from riskloom.staging import broadcast_if_small

MAX_FREQUENT_GRAMS = 1 << 20

_SAMPLED_OCCURRENCES = 32
_SEGMENTS_PER_FLUSH = 400_000
_PAYLOAD_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "places": pa.binary(),
        "content": pa.binary(),
        "copies": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are compared as raw UTF-8 bytes. Repeats within a single document are kept. Each block
    holds the suffixes of about ``block_bytes`` of text and needs roughly 40 times that in memory.

    Returns every row with ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes``
    and ``kept_text``, in which partially removed characters are replaced with U+FFFD. These
    overwrite input columns of the same names. A null text is treated as empty, and a null id sorts
    last. Rows with the same id, including duplicate rows, are never deduplicated against each other.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    layout = SegmentLayout(min_bytes)
    total_bytes, has_duplicate_ids = _compute_corpus_stats(docs)
    # Every segment carries its key, which compresses much better without a hash of the text.
    key = document_key(None if has_duplicate_ids else lit(0))
    texts = docs.select(key.alias("key"), text_or_empty().alias("text"))

    frequent_grams = _find_frequent_grams(texts, layout, block_bytes)
    payloads_df = _partition_segments(
        texts, layout, frequent_grams, block_count(docs, total_bytes, block_bytes)
    )
    matches_df = apply_by_block(
        payloads_df,
        lambda block: _match_block(block, layout),
        "rank long, variant long, start int, end int",
    )
    keyed_df = matches_df.withColumn("key", struct("rank", "variant"))
    duplicate_spans = checkpoint_and_count(
        merge_spans(keyed_df), weight=F.size("spans")
    )

    df = stash_input_columns(docs, key=key, text=text_or_empty()).join(
        broadcast_if_small(duplicate_spans), "key", "left"
    )
    df = df.withColumn("removed_spans", coalesce("spans", array().cast(SPANS_TYPE)))
    df = df.withColumn(
        "kept_bytes", _remove_byte_spans(col("text"), col("removed_spans"))
    )
    df = df.withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    return restore_input_columns(df, docs, "removed_spans", "kept_bytes", "kept_text")


def _compute_corpus_stats(docs: DataFrame) -> tuple[int, bool]:
    """Return the total text size in bytes and whether any id is duplicated."""
    id_stats = docs.groupBy(document_key()["rank"]).agg(
        F.sum(byte_count()).alias("size"), count("*").alias("rows")
    )
    total_bytes, max_rows_per_id = id_stats.agg(F.sum("size"), F.max("rows")).first()
    return total_bytes or 0, (max_rows_per_id or 0) > 1


def _find_frequent_grams(
    texts: DataFrame, layout: SegmentLayout, block_bytes: int
) -> np.ndarray:
    """Find the n-grams frequent enough to cause block skew if used as anchors.

    Frequencies are estimated from a sample, since anchor selection only affects load balancing.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = text_bytes(batch["text"])
            for chunk in np.array_split(data, len(data) // block_bytes + 1):
                grams, counts = np.unique(
                    segments.gram_hashes(chunk, layout), return_counts=True
                )
                yield pa.record_batch({"gram": grams.astype(np.int64), "count": counts})

    frequency_threshold = block_bytes / layout.reach
    fraction = min(1.0, _SAMPLED_OCCURRENCES / frequency_threshold)
    partial_counts_df = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_grams, "gram long, count long")
    )
    counts_df = partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))
    frequent_df = counts_df.filter(
        col("count") >= frequency_threshold * fraction
    ).orderBy(desc("count"), "gram")
    return frequent_df.limit(MAX_FREQUENT_GRAMS).toArrow()["gram"].to_numpy()


def _partition_segments(
    texts: DataFrame, layout: SegmentLayout, frequent_grams: np.ndarray, num_blocks: int
) -> DataFrame:
    """Hash-partition segments into blocks by anchor and return them as compressed payloads."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        penalty_table = segments.build_penalty_table(frequent_grams)
        buffer, num_buffered = [], 0
        for batch in batches:
            keys = np.column_stack(
                [field.to_numpy() for field in batch["key"].flatten()]
            )
            for anchors, batch_segments in segments.split_into_segments(
                *text_bytes(batch["text"]), keys, layout, penalty_table
            ):
                buffer.append(
                    (mix64(anchors.astype(np.uint64)) % num_blocks, *batch_segments)
                )
                num_buffered += len(anchors)
                if num_buffered >= _SEGMENTS_PER_FLUSH:
                    yield _flush_payloads(buffer)
                    num_buffered = 0
        if num_buffered:
            yield _flush_payloads(buffer)

    # A segment's block depends on the segments batched with it, so a retried task must see the same order.
    sorted_df = texts.sortWithinPartitions("key")
    return sorted_df.mapInArrow(
        partition_batches, "block int, places binary, content binary, copies binary"
    )


def _flush_payloads(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Drain the buffer into one payload per block.

    If a segment duplicates one from an earlier document, only its location is sent, and that can go
    to any block. A passage therefore adds one segment to its block per flush, however many
    documents contain it.
    """
    block_ids, locations, rows = map(np.concatenate, zip(*buffer))
    buffer.clear()
    buffered_segments = Segments(locations, rows)
    class_ids, _, min_rank = buffered_segments.classes()
    is_duplicate = locations[:, RANK] > min_rank[class_ids]
    block_ids[is_duplicate] = mix64(locations[is_duplicate, RANK].astype(np.uint64)) % (
        block_ids.max() + 1
    )

    compressor = zstandard.ZstdCompressor(level=3)
    payloads = []
    for block, indices in group_indices_by_block(block_ids):
        originals = buffered_segments.take(indices[~is_duplicate[indices]])
        payloads.append(
            {
                "block": block,
                "places": segments.pack_locations(originals.places, compressor),
                "content": compressor.compress(originals.content()),
                "copies": segments.pack_locations(
                    locations[indices[is_duplicate[indices]]], compressor
                ),
            }
        )
    return pa.RecordBatch.from_pylist(payloads, _PAYLOAD_SCHEMA)


def _match_block(payloads: pa.Table, layout: SegmentLayout) -> pa.Table:
    """Find the byte ranges in a block's segments that also occur in an earlier document."""
    locations = segments.unpack_locations(payloads["places"].to_pylist())
    block_segments = segments.unpack_segments(
        locations, payloads["content"].to_pylist(), layout
    )
    class_ids, representatives, min_rank = block_segments.classes()
    block_segments = block_segments.take(representatives)
    starts, ends = find_earlier_matches(
        block_segments.rows, block_segments.places[:, SIZE], min_rank, layout
    )

    is_first = locations[:, RANK] == min_rank[class_ids]
    matches = locations.copy()
    matches[is_first, START] += starts[class_ids[is_first]]
    matches[is_first, SIZE] = (ends - starts)[class_ids[is_first]]
    duplicate_locations = segments.unpack_locations(payloads["copies"].to_pylist())
    rank, variant, start, size = np.vstack(
        (matches[matches[:, SIZE] > 0], duplicate_locations)
    ).T
    return pa.table(
        {
            "rank": rank,
            "variant": variant,
            "start": np.int32(start),
            "end": np.int32(start + size),
        }
    )


def _remove_byte_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        spans_with_sentinel = array_append(
            spans, struct_of(start=length(data), end=length(data))
        )

        def extract_gap_before(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(spans, i - 1)["end"], lit(0))
            return substring(data, prev_end + 1, span["start"] - prev_end).cast(
                "string"
            )

        return transform(spans_with_sentinel, extract_gap_before)

    return concat_ws("", evaluate_once(text.cast("binary"), extract_gaps)).cast(
        "binary"
    )
