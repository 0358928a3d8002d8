"""Longest common subsequence (LCS) in linear space, based on Hirschberg (1975)."""

import numpy as np


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    common_values = set(left) & set(right)
    if not common_values:
        return []
    positions = [
        position for position, value in enumerate(left) if value in common_values
    ]
    aligned = _align(
        np.array(left)[positions],
        np.array([value for value in right if value in common_values]),
        0,
    )
    return [positions[index] for index in aligned]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    start = offset + prefix_len
    end = offset + len(left) - suffix_len
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        inner_indices = _align(left[:mid], right[:split], start) + _align(
            left[mid:], right[split:], start + mid
        )
    else:
        inner_indices = [start] if len(left) and left[0] in right else []
    return [*range(offset, start), *inner_indices, *range(end, end + suffix_len)]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value)), out=lengths[1:]
        )
    return lengths
