"""Vectorised helpers for texts stored contiguously in a single buffer."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_run_start = run_starts(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def group_indices_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct block id with the ascending indices at which it occurs."""
    packed = np.sort(block_ids.astype(np.int64) << 32 | np.arange(len(block_ids)))
    group_starts = np.flatnonzero(run_starts(packed >> 32))
    return zip(
        (packed[group_starts] >> 32).tolist(),
        np.split(packed & 0xFFFFFFFF, group_starts[1:]),
    )


def slices(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of whole segments spanning at most ``max_size``. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The two halves of a window may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        data.size, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    binary_texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of ``text`` each. An oversized row gets its own batch."""
    for batch in batches:
        for start, end in slices(text_bytes(batch["text"])[1], max_bytes):
            yield batch.slice(start, end - start)
