"""Split texts into overlapping segments so that identical substrings are partitioned into the same block.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is
its n-gram with the lowest hash, so identical windows have the same anchor regardless of position.
Consecutive windows usually share an anchor and are shuffled together as one *segment*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    ranges,
    run_starts,
    sliding_reduce,
)

# Column indices of a locations array: the document key (RANK, VARIANT) and a byte range in its text (START, SIZE).
RANK, VARIANT, START, SIZE = range(4)

_CHUNK_BYTES = 1 << 17
_TABLE_BITS = 24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Segments(NamedTuple):
    """Segment locations and their bytes, stored as fixed-width, zero-padded rows."""

    places: np.ndarray
    rows: np.ndarray

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(
            self.places.take(indices, axis=0), self.rows.take(indices, axis=0)
        )

    def content(self) -> bytes:
        """Concatenate the bytes of all segments, without padding."""
        return self.rows[_content_mask(self.places, self.rows.shape[1])].tobytes()

    def classes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group identical segments into equivalence classes.

        Return each segment's class ID, a representative index per class and the minimum rank per class.
        """
        sizes = self.places[:, SIZE]
        words = self.rows.view(np.uint64)
        multipliers = mix64(
            np.arange(words.shape[1], dtype=np.uint64) + GOLDEN_RATIO_64
        ) | np.uint64(1)
        hashes = words @ multipliers + sizes.astype(np.uint64)
        order = np.argsort(hashes)
        is_class_start = run_starts(hashes[order])
        hash_matches = np.flatnonzero(~is_class_start)
        curr = order[hash_matches]
        prev = order[hash_matches - 1]
        is_class_start[hash_matches] = (sizes[curr] != sizes[prev]) | (
            words[curr] != words[prev]
        ).any(axis=1)
        class_ids = np.empty(len(order), np.int64)
        class_ids[order] = np.cumsum(is_class_start) - 1
        class_starts = np.flatnonzero(is_class_start)
        return (
            class_ids,
            order[class_starts],
            np.minimum.reduceat(self.places[order, RANK], class_starts),
        )


class SegmentLayout(NamedTuple):
    """N-gram and segment sizes derived from the window size."""

    window: int

    @property
    def gram(self) -> int:
        return self.window // 4

    @property
    def reach(self) -> int:
        """The number of n-grams per window, which is also the maximum number of windows per segment."""
        return self.window - self.gram + 1

    @property
    def width(self) -> int:
        """The maximum segment size in bytes, rounded up to whole 64-bit words."""
        return (self.reach + self.window + 6) // 8 * 8


def gram_hashes(data: np.ndarray, layout: SegmentLayout) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _HASH_MULTIPLIER + right
        return combined ^ (combined >> 15)

    return (
        sliding_reduce(data.astype(np.uint32), layout.gram, combine_hashes)
        * _HASH_MULTIPLIER
    )


def build_penalty_table(frequent_ngrams: np.ndarray) -> np.ndarray | None:
    """Build a lookup table, indexed by hash prefix, of n-grams to use as anchors only as a last resort."""
    if not len(frequent_ngrams):
        return None
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[frequent_ngrams >> (32 - _TABLE_BITS)] = True
    return table


def split_into_segments(
    data: np.ndarray,
    bounds: np.ndarray,
    keys: np.ndarray,
    layout: SegmentLayout,
    penalty_table: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, Segments]]:
    """Yield anchors and segments one chunk at a time, covering every window of the texts exactly once."""
    window = layout.window
    ngrams_per_window = layout.reach
    width = layout.width
    for offset in range(0, len(data) - window + 1, _CHUNK_BYTES):
        chunk = data[offset : offset + _CHUNK_BYTES + window - 1]
        hashes = gram_hashes(chunk, layout)
        if penalty_table is not None:
            hashes = (
                hashes >> 1
                | penalty_table[hashes >> (32 - _TABLE_BITS)].astype(np.uint32) << 31
            )
        anchors = sliding_reduce(hashes, ngrams_per_window, np.minimum)

        is_run_start = run_starts(anchors)
        is_run_start[
            bounds[(bounds >= offset) & (bounds < offset + len(anchors))] - offset
        ] = True
        run_offsets = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(bounds, run_offsets + offset, "right") - 1
        run_ends = np.minimum(
            np.append(run_offsets[1:], len(anchors)),
            bounds[text_idx + 1] - offset - window + 1,
        )

        # A repeated n-gram can make a run exceed the maximum segment size, so split long runs.
        segment_counts = np.maximum(0, -((run_offsets - run_ends) // ngrams_per_window))
        run_idx = np.repeat(np.arange(len(run_offsets)), segment_counts)
        starts = run_offsets[run_idx] + ngrams_per_window * ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        sizes = np.minimum(run_ends[run_idx] - starts, ngrams_per_window) + window - 1
        text_idx = text_idx[run_idx]
        locations = np.column_stack(
            (keys[text_idx], starts + offset - bounds[text_idx], sizes)
        )
        rows = sliding_window_view(np.append(chunk, np.zeros(width, np.uint8)), width)[
            starts
        ]
        rows *= _content_mask(locations, width)
        yield anchors[starts], Segments(locations, rows)


def pack_locations(
    locations: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize locations by byte plane so that their mostly identical high bytes compress well."""
    return compressor.compress(locations.view(np.uint8).T.tobytes())


def unpack_locations(payloads: list[bytes]) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(32, -1)
        for payload in payloads
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), np.int64).reshape(-1, 4)


def unpack_segments(
    locations: np.ndarray, payloads: list[bytes], layout: SegmentLayout
) -> Segments:
    rows = np.zeros((len(locations), layout.width), np.uint8)
    content = b"".join(map(zstandard.decompress, payloads))
    rows[_content_mask(locations, layout.width)] = np.frombuffer(content, np.uint8)
    return Segments(locations, rows)


def _content_mask(locations: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, dtype=bool).take(locations[:, SIZE], axis=0)
