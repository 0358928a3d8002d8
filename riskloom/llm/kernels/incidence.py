"""Kernels for building and multiplying the sparse set-by-shingle incidence matrix."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.kernels.arrays import (
    counts_to_offsets,
    ranges,
    duplicate_mask,
    run_starts,
)
from riskloom.llm.kernels.words import WHITESPACE_SPLIT_TABLE, gram_hashes, split_words

# Columns with more than _SPARSE_ENTRIES entries are multiplied in dense panels of _PANEL_COLUMNS columns.
_SPARSE_ENTRIES = 4
_PANEL_COLUMNS = 2_048


class ShingleSets(NamedTuple):
    """Sorted shingle hashes for a batch of texts; text i spans ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def as_bytes(self) -> list[bytes]:
        return [
            self.shingles[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        ]

    def ids(self) -> np.ndarray:
        """Return a content hash of each set, so texts with identical sets map to the same matrix row."""
        return np.array(
            list(map(xxhash.xxh3_64_intdigest, self.as_bytes())), np.uint64
        ).view(np.int64)


def shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's distinct word shingles; a non-empty text shorter than ``shingle_size`` yields one shingle."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = counts_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], word_counts)] = words.hashes
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = gram_hashes(padded, shingle_size)[
        ranges(offsets[:-1], shingle_counts)
    ].view(np.int64)

    bounds = counts_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = run_starts(shingles)
    is_first[bounds[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        shingles[is_first], bounds - np.searchsorted(np.flatnonzero(~is_first), bounds)
    )


def shared_entries(
    shingles: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated entries of shingles that occur in more than one set.

    The input must include every entry of each matrix column it covers.
    """
    order = np.argsort(shingles)
    order = order[duplicate_mask(shingles[order])]
    order = order[np.lexsort((set_ids[order], shingles[order]))]
    order = order[run_starts(shingles[order]) | run_starts(set_ids[order])]
    order = order[duplicate_mask(shingles[order])]
    return shingles[order], set_ids[order]


def shared_columns(shingles: np.ndarray, set_ids: np.ndarray) -> pa.Table:
    """Apply `count_columns` to the shingles that occur in more than one set.

    The input must include every entry of each matrix column it covers.
    """
    shared_shingles, shared_set_ids = shared_entries(shingles, set_ids)
    column_starts = np.flatnonzero(run_starts(shared_shingles))
    counts = np.diff(column_starts, append=len(shared_shingles))
    return count_columns(
        shared_set_ids,
        np.repeat(counts, counts),
        np.repeat(shared_set_ids[column_starts], counts),
    )


def count_columns(
    set_ids: np.ndarray, frequencies: np.ndarray, pivots: np.ndarray
) -> pa.Table:
    """Count matrix ``columns`` grouped by set, frequency and pivot."""
    entries = pa.table({"set_id": set_ids, "frequency": frequencies, "pivot": pivots})
    counts = entries.group_by(entries.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "columns"})


def overlaps(columns: np.ndarray, rows: np.ndarray, num_rows: int) -> np.ndarray:
    """Compute ``A @ A.T`` with a zeroed diagonal for a binary matrix A in coordinate (COO) format."""
    order = np.argsort(columns)
    columns, rows = columns[order], rows[order]
    counts = np.diff(np.flatnonzero(run_starts(columns)), append=len(columns))
    is_dense = np.repeat(counts > _SPARSE_ENTRIES, counts)

    product = np.zeros(num_rows * num_rows, np.int64)
    sparse_columns = columns[~is_dense]
    sparse_rows = rows[~is_dense]
    for lag in range(1, min(_SPARSE_ENTRIES, num_rows)):
        matches = np.flatnonzero(sparse_columns[lag:] == sparse_columns[:-lag])
        np.add.at(
            product, sparse_rows[matches] * num_rows + sparse_rows[matches + lag], 1
        )
    product = product.reshape(num_rows, num_rows)
    product = product + product.T

    dense_columns = np.cumsum(run_starts(columns[is_dense])) - 1
    dense_rows = rows[is_dense]
    panel_starts = np.flatnonzero(run_starts(dense_columns // _PANEL_COLUMNS))
    for start, end in pairwise([*panel_starts, len(dense_columns)]):
        panel_columns = dense_columns[start:end] % _PANEL_COLUMNS
        panel = np.zeros((num_rows, panel_columns[-1] + 1), np.float32)
        panel[dense_rows[start:end], panel_columns] = 1
        product += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(product, 0)
    return product


def similar(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets with Jaccard similarity of at least ``threshold``.

    A pair meets threshold t when its intersection is at least t / (1 + t) of the summed set sizes.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = overlaps(
        np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
    )
    min_ratio = threshold / (1 + threshold)
    return intersection_sizes * min_ratio.denominator >= min_ratio.numerator * (
        sizes[:, None] + sizes
    )


def roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its connected component."""
    src, dst = np.nonzero(adjacency)
    parent = np.arange(len(adjacency))
    while (is_unmerged := parent[src] != parent[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, parent[src], parent[dst])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent
