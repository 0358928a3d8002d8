"""Fingerprint word sequences by winnowing (based on Schleimer, Wilkerson and Aiken, 2003).

The n-grams with the minimum hash in each window are selected. Selection depends only on the window's
contents, so two texts that share a window both select the same n-gram from it.
"""

import numpy as np

from riskloom.llm.kernels.arrays import ranges, sliding_reduce
from riskloom.llm.kernels.words import Words, gram_hashes


def choose_ngram_size(window: int) -> int:
    """Choose an n-gram size long enough to be rare in unrelated text, while leaving several n-grams per window."""
    return max(min(window, 5), window * 2 // 3)


def winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and hashes of n-grams with the minimum hash in some window within a single text."""
    if len(words.hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = (gram_hashes(words.hashes, choose_ngram_size(window)) >> 1).view(np.int64)
    num_ngrams = window - choose_ngram_size(window) + 1
    # Hashes are non-negative, so the -1 sentinel makes windows that cross a text boundary select nothing.
    minima = np.pad(
        sliding_reduce(hashes, num_ngrams, np.minimum),
        (num_ngrams - 1, window - 1),
        constant_values=-1,
    )
    tail_lengths = np.minimum(np.diff(words.bounds), window - 1)
    minima[ranges(words.bounds[1:] - tail_lengths + num_ngrams - 1, tail_lengths)] = -1
    positions = np.flatnonzero(
        sliding_reduce(minima, num_ngrams, np.maximum)[: len(hashes)] == hashes
    )
    return positions, hashes[positions]


def fingerprints(
    words: Words, window: int, positions: np.ndarray, hashes: np.ndarray
) -> list[tuple[int, dict]]:
    """Return a (text index, fingerprint) pair for each selected n-gram.

    Each fingerprint includes the context words on both sides that a window containing the n-gram can cover.
    """
    ngram_size = choose_ngram_size(window)
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    results = []
    for start, ngram_hash, text_idx in zip(
        positions.tolist(), hashes.tolist(), text_indices.tolist()
    ):
        text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
        context_start = max(text_start, start + ngram_size - window)
        context = words.spelled(context_start, min(text_end, start + window))
        fingerprint = {
            "window": window,
            "hash": ngram_hash,
            "position": start - text_start,
            "before": context[: start - context_start][::-1],
            "onward": context[start - context_start :],
        }
        results.append((text_idx, fingerprint))
    return results
