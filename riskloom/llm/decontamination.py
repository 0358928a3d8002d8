"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are joined on their fingerprints (see `kernels.winnowing`). Each candidate
match is extended word by word in both directions and kept if it reaches the window length. Winnowing has
no false negatives for shared windows, and extension compares the actual words, so the result is exact.

A bounded-size Bloom filter, with one bit set per benchmark fingerprint, discards nearly all document
fingerprints before the join. Texts are read once and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from riskloom.functions.scalars import null_to_false
from riskloom.llm.corpus import (
    document_key,
    merge_spans,
    checkpoint_and_count,
    text_or_empty,
    exclude_by_key,
)
from riskloom.llm.kernels.arrays import split_batches
from riskloom.llm.kernels.winnowing import fingerprints, winnow
from riskloom.llm.kernels.words import PUNCTUATION_SPLIT_TABLE, Words, split_words
from riskloom.staging import Counted, broadcast_if_small

MAX_BLOOM_FILTER_BITS = 1 << 29

_BLOOM_BITS_PER_FINGERPRINT = 4_096
_MAX_BATCH_BYTES = 1 << 20
_WORDS_TYPE = pa.list_(pa.binary())
_FINGERPRINTS_TYPE = pa.list_(
    pa.struct(
        {
            "window": pa.int32(),
            "hash": pa.int64(),
            "position": pa.int32(),
            "before": _WORDS_TYPE,
            "onward": _WORDS_TYPE,
        }
    )
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find spans of ``window_words`` consecutive words shared with a benchmark item (``item_id``, ``text``).

    Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters. Items
    shorter than the window must match in full; items with null text or no words never match.

    Returns one row per input document with ``doc_id``, ``key``, ``n_words``, ``spans`` (merged ranges of
    matching words, end exclusive), ``n_hit`` (the number of words in those spans) and ``item_ids`` (distinct,
    ascending). Duplicate item IDs are listed once; items with a null ID can match but are not listed. Null
    text has zero words, duplicate rows get identical results, and other input columns are ignored.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    item_fingerprints = checkpoint_and_count(
        _item_fingerprints(benchmark, window_words),
        weight=size("before") + size("onward"),
    )
    fingerprinted_docs = checkpoint_and_count(
        _document_fingerprints(docs, item_fingerprints)
    ).rows

    item_lookup = broadcast_if_small(item_fingerprints).withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    candidates = fingerprinted_docs.select("key", inline("fingerprints")).join(
        item_lookup, ["window", "hash"]
    )
    candidate_spans = candidates.withColumns(
        {
            "start": col("position")
            - _common_prefix_length(col("before"), col("item_before")),
            "end": col("position")
            + _common_prefix_length(col("onward"), col("item_onward")),
        }
    )
    matched_spans = candidate_spans.where(col("end") - col("start") >= col("window"))
    merged_spans = merge_spans(
        matched_spans, sort_array(collect_set("item_id")).alias("item_ids")
    )
    contamination = checkpoint_and_count(
        merged_spans, weight=size("spans") + size("item_ids")
    )

    spans = coalesce("spans", array())
    return fingerprinted_docs.join(
        broadcast_if_small(contamination), "key", "left"
    ).select(
        "doc_id",
        "key",
        "n_words",
        spans.alias("spans"),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents flagged by `find_contamination`, preserving the input schema."""
    contaminated = find_contamination(docs, benchmark, window_words).where("n_hit > 0")
    return exclude_by_key(
        docs,
        document_key(),
        checkpoint_and_count(contaminated.select("key").distinct()),
    )


def _item_fingerprints(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark item fingerprints. Short items use their word count as the window size."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            words = split_words(batch["text"], PUNCTUATION_SPLIT_TABLE)
            word_counts = np.diff(words.bounds)
            window_sizes = np.repeat(np.minimum(word_counts, window_words), word_counts)
            batch_fingerprints = []
            for window_size in np.unique(window_sizes).tolist():
                positions, hashes = winnow(words, window_size)
                mask = window_sizes[positions] == window_size
                batch_fingerprints += fingerprints(
                    words, window_size, positions[mask], hashes[mask]
                )
            yield _with_fingerprints(batch, words, batch_fingerprints)

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    fingerprinted_items = items.mapInArrow(fingerprint_batches, _scanned_schema(items))
    return (
        fingerprinted_items.select("item_id", inline("fingerprints"))
        .drop("position")
        .distinct()
    )


def _document_fingerprints(docs: DataFrame, item_fingerprints: Counted) -> DataFrame:
    """Return each document's word count and the fingerprints that pass the Bloom filter."""
    counts_by_window = dict(item_fingerprints.rows.groupBy("window").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints.rows, sum(counts_by_window.values()))
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitset = bloom_filter.value
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            words = split_words(batch["text"], PUNCTUATION_SPLIT_TABLE)
            batch_fingerprints = []
            for window_size in counts_by_window:
                positions, hashes = winnow(words, window_size)
                mask = bitset[hashes >> 6 & len(bitset) - 1] >> (hashes & 63) & 1 == 1
                batch_fingerprints += fingerprints(
                    words, window_size, positions[mask], hashes[mask]
                )
            yield _with_fingerprints(batch, words, batch_fingerprints)

    texts = docs.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(fingerprint_batches, _scanned_schema(texts))


def _build_bloom_filter(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a Bloom filter as an int64 array of power-of-two length, indexed by each hash's low bits."""
    num_bits = min(
        MAX_BLOOM_FILTER_BITS,
        _BLOOM_BITS_PER_FINGERPRINT << num_fingerprints.bit_length(),
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    array_index = shiftright("hash", 6).bitwiseAND(len(bitset) - 1)
    bitmasks = (
        item_fingerprints.groupBy(array_index)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
    )
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset


def _scanned_schema(texts: DataFrame) -> StructType:
    return (
        texts.drop("text")
        .schema.add("n_words", "long")
        .add("fingerprints", from_arrow_type(_FINGERPRINTS_TYPE))
    )


def _with_fingerprints(
    batch: pa.RecordBatch, words: Words, batch_fingerprints: list[tuple[int, dict]]
) -> pa.RecordBatch:
    fingerprints_by_row = [[] for _ in range(len(batch))]
    for row_index, fingerprint in batch_fingerprints:
        fingerprints_by_row[row_index].append(fingerprint)
    with_word_counts = batch.drop_columns("text").append_column(
        "n_words", pa.array(np.diff(words.bounds))
    )
    return with_word_counts.append_column(
        "fingerprints", pa.array(fingerprints_by_row, _FINGERPRINTS_TYPE)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    matches = zip_with(
        left,
        right,
        lambda left_word, right_word: null_to_false(left_word == right_word),
    )
    return (array_position(array_append(matches, False), False) - 1).cast("int")
