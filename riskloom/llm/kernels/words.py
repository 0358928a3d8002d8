"""Tokenize a batch of texts and hash their words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    uint64_windows,
    mix64,
    ranges,
    text_bytes,
)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class Words(NamedTuple):
    """Flattened words of a batch of texts; text i spans word indices ``[bounds[i], bounds[i + 1])``."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the normalized words with indices in ``[start, end)``."""
        return self.folded[self.starts[start] : self.ends[end - 1]].split()


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into words and compute a 64-bit hash of each word. ``texts`` must not contain nulls."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_bounds = text_bytes(pc.binary_join_element_wise(texts, empty, space))
    normalized = data.tobytes().translate(translation_table)
    byte_values = np.frombuffer(normalized, np.uint8)
    word_boundaries = np.flatnonzero(np.diff(byte_values != ord(" "), prepend=False))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    hashes = _hash_spans(byte_values, starts, ends - starts)
    return Words(normalized, starts, ends, hashes, np.searchsorted(starts, text_bounds))


def gram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte blocks, combining its final, possibly partial block with any full blocks before it."""
    blocks = uint64_windows(data)
    leading_block_counts = (lengths - 1) >> 3
    unused_bits = (-lengths & 7).view(np.uint64) << 3
    hashes = mix64(
        blocks[starts + 8 * leading_block_counts] << unused_bits
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(leading_block_counts)
    counts = leading_block_counts[long_spans]
    block_idx = ranges(np.zeros_like(counts), counts)
    terms = mix64(
        blocks[np.repeat(starts[long_spans], counts) + 8 * block_idx]
        ^ mix64(block_idx.view(np.uint64) + GOLDEN_RATIO_64)
    )
    hashes[long_spans] += np.add.reduceat(terms, counts_to_offsets(counts)[:-1])
    return mix64(hashes)
