"""Compute longest previous factors (LPF) from a suffix array (based on Crochemore and Ilie, 2008).

Among the suffixes that occur earlier in the corpus, the one with the longest common prefix (LCP) with
a given suffix is the nearest one on either side of it in suffix array order. Here "earlier" means
a lower document rank.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    duplicate_mask,
    run_starts,
    slices,
)
from riskloom.llm.kernels.segments import SegmentLayout

_SUFFIXES_PER_SORT = 1 << 17


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix of lower rank.

    ``suffixes`` holds one zero-padded row of bytes per suffix.
    """
    width = suffixes.shape[1]
    by_length = np.argsort(lengths)
    order = by_length[
        np.argsort(suffixes[by_length].view(f"S{width}").ravel(), kind="stable")
    ]
    suffixes = suffixes[order]
    lengths = lengths[order]
    ranks = ranks[order]

    is_mismatch = suffixes[1:] != suffixes[:-1]
    first_mismatch = np.where(
        is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), width
    )
    lcp = np.minimum(first_mismatch, np.minimum(lengths[1:], lengths[:-1]))

    factors = np.empty(len(order), np.int64)
    backward = _match_with_previous_smaller(ranks, lcp)
    forward = _match_with_previous_smaller(ranks[::-1], lcp[::-1])[::-1]
    factors[order] = np.maximum(backward, forward)
    return factors


def find_earlier_matches(
    rows: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, layout: SegmentLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's range covered by previous factors at least one window long; start >= end if none.

    All windows of a segment overlap, so the matches always form one contiguous range.
    """
    width = layout.width
    starts = np.full(len(rows), width)
    ends = np.zeros(len(rows), np.int64)
    positions, bounds = _bucket_candidate_suffixes(rows, sizes, layout)
    suffix_view = sliding_window_view(np.append(rows, np.zeros(width, np.uint8)), width)
    for start_bucket, end_bucket in slices(bounds, _SUFFIXES_PER_SORT):
        batch_positions = positions[bounds[start_bucket] : bounds[end_bucket]]
        segment_idx, offset = np.divmod(batch_positions, width)
        lengths = sizes[segment_idx] - offset
        suffixes = suffix_view[batch_positions] * (np.arange(width) < lengths[:, None])
        factors = longest_previous_factors(suffixes, lengths, ranks[segment_idx])
        is_duplicate = factors >= layout.window
        np.minimum.at(starts, segment_idx[is_duplicate], offset[is_duplicate])
        np.maximum.at(ends, segment_idx[is_duplicate], (offset + factors)[is_duplicate])
    return starts, ends


def _match_with_previous_smaller(ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute the range minimum of ``lcp`` back to the nearest preceding lower rank, using pointer jumping."""
    prev = np.arange(len(ranks)) - 1
    min_lcp = np.append(0, lcp)
    active = np.arange(len(ranks))
    while len(
        active := active[(min_lcp[active] > 0) & (ranks[prev[active]] >= ranks[active])]
    ):
        skipped = prev[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        prev[active] = prev[skipped]
    return min_lcp


def _bucket_candidate_suffixes(
    rows: np.ndarray, sizes: np.ndarray, layout: SegmentLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucketed positions in ``rows`` of suffixes that may share a window, and the bucket bounds.

    Suffixes are bucketed by a hash of parts of their first window. Singleton buckets are dropped,
    since their suffix can neither have a window-length previous factor nor be the source of one.
    """
    window = layout.window
    max_windows = layout.reach
    width = layout.width
    uint64_view = uint64_windows(rows).reshape(rows.shape)
    hashes = np.zeros((len(rows), max_windows), np.uint64)
    for offset in (0, (window - 8) // 2, window - 8):
        hashes += uint64_view[:, offset : offset + max_windows]
        hashes *= GOLDEN_RATIO_64
    is_full_window = np.arange(max_windows) <= (sizes - window)[:, None]

    position_mask = np.uint64((1 << hashes.size.bit_length()) - 1)
    hashes = hashes[is_full_window]
    hashes &= ~position_mask
    hashes |= np.flatnonzero(is_full_window).view(np.uint64)
    hashes.sort()
    hashes = hashes[duplicate_mask(hashes & ~position_mask)]
    segment_idx, offset = np.divmod(
        (hashes & position_mask).view(np.int64), max_windows
    )
    bounds = np.append(np.flatnonzero(run_starts(hashes & ~position_mask)), len(hashes))
    return segment_idx * width + offset, bounds
