"""Vectorised NumPy kernels for scoring and explaining tree ensembles on executors.

This module imports nothing else from the package, so it can be pickled by value with the task.
Input matrices have shape ``(n_inputs, n_records)``.
"""

from collections.abc import Callable
from functools import lru_cache, partial
from math import comb
from typing import NamedTuple

import numpy as np

_ORDERINGS = np.array([[comb(a + b, a) for b in range(32)] for a in range(32)], float)
# Adjacent leaves are grouped so that records equivalent under a group's splits are explained once per group.
_GROUP_SIZES = (24, 6)
# Near the root, comparing whole columns at every node is faster than gathering each record's current node.
# This only holds up to a maximum depth, and while the batch has enough records per node.
_COMPARED_LEVELS = 6
_RECORDS_PER_COMPARED_NODE = 256
_KEPT_COMPARISONS = 512
# Indices are always in range here. "wrap" mode skips the bounds check, which would double the runtime.
_take = partial(np.ndarray.take, mode="wrap")


class Forest(NamedTuple):
    """A tree ensemble stored as parallel arrays indexed by node. Both children of a leaf point to itself."""

    roots: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    leaf_value: np.ndarray


class Leaves(NamedTuple):
    """Precomputed path data for explaining the non-zero leaves, in depth-first order.

    An input's *rank* is its bin index: the number of its thresholds at or below its value. A leaf has one
    slot per input on its decision path, and a record *misses* a slot if its rank is outside ``[low, high]``.
    The background dataset is deduplicated into ``patterns`` (bitmasks of missed slots), each weighted by
    its relative frequency times the leaf value.
    """

    width: np.ndarray
    input_no: np.ndarray
    low: np.ndarray
    high: np.ndarray
    patterns: np.ndarray | None = None
    weight: np.ndarray | None = None


def sum_leaf_values(forest: Forest, inputs: np.ndarray) -> np.ndarray:
    """Return each record's sum of leaf values across all trees."""
    n_records = inputs.shape[1]
    record_indices = np.arange(n_records)
    input_offsets = forest.input_no * n_records
    children = np.column_stack((forest.above, forest.below))
    totals = np.zeros(n_records)
    is_split = forest.below != np.arange(len(forest.below))
    max_depth = min(
        _COMPARED_LEVELS, (n_records // _RECORDS_PER_COMPARED_NODE).bit_length()
    )
    compare = lru_cache(_KEPT_COMPARISONS)(
        lambda input_no, threshold: (inputs[input_no] < threshold).view(np.uint8)
    )
    for root in forest.roots:
        frontier = []
        frontier_indices = _traverse_subtree(forest, compare, root, max_depth, frontier)
        candidates = np.array(frontier)
        nodes = _take(candidates, np.broadcast_to(frontier_indices, n_records))
        while len(candidates := children[candidates[is_split[candidates]]].ravel()):
            is_below = _take(
                inputs, _take(input_offsets, nodes) + record_indices
            ) < _take(forest.threshold, nodes)
            nodes = _take(children, nodes + nodes + is_below)
        totals += _take(forest.leaf_value, nodes)
    return totals


def _traverse_subtree(
    forest: Forest,
    compare: Callable[[int, float], np.ndarray],
    node: int,
    max_depth: int,
    ends: list[int],
) -> np.ndarray:
    """Descend up to ``max_depth`` levels, append the frontier to ``ends`` and return each record's index into it."""
    if not max_depth or forest.below[node] == node:
        ends.append(node)
        return np.uint8(len(ends) - 1)
    above = _traverse_subtree(forest, compare, forest.above[node], max_depth - 1, ends)
    below = _traverse_subtree(forest, compare, forest.below[node], max_depth - 1, ends)
    return (
        compare(forest.input_no[node], forest.threshold[node]) * (below - above) + above
    )


def describe_leaves(
    forest: Forest, background: np.ndarray
) -> tuple[list[np.ndarray], Leaves]:
    """Precompute each input's sorted thresholds and the leaf path data, once per model."""
    is_split = forest.below != np.arange(len(forest.below))
    thresholds = [
        np.unique(forest.threshold[is_split & (forest.input_no == input_no)])
        for input_no in range(len(background))
    ]
    max_rank = max(map(len, thresholds))
    paths = []
    leaf_values = []
    stack = [(root, {}) for root in forest.roots]
    while stack:
        node, path = stack.pop()
        if is_split[node]:
            input_no = int(forest.input_no[node])
            rank, (low, high) = int(
                thresholds[input_no].searchsorted(forest.threshold[node])
            ), path.get(input_no, (0, max_rank))
            branches = (forest.below, low, min(high, rank)), (
                forest.above,
                max(low, rank + 1),
                high,
            )
            stack += [
                (child[node], path | {input_no: bounds}) for child, *bounds in branches
            ]
        elif forest.leaf_value[node] or not paths:
            paths.append(
                [(input_no, *bounds) for input_no, bounds in path.items()]
                or [(0, 0, max_rank)]
            )
            leaf_values.append(forest.leaf_value[node])
    widths = np.array(list(map(len, paths)))
    padding = [(0, 0, max_rank)] * widths.max()
    slots = np.array(
        [path + padding[len(path) :] for path in paths],
        np.min_scalar_type(max_rank + len(background)),
    )
    leaves = Leaves(widths, *slots.transpose(2, 0, 1).copy())
    patterns, pattern_indices = _deduplicate_miss_patterns(
        leaves, _compute_ranks(thresholds, background).astype(slots.dtype)
    )
    frequencies = (
        np.bincount(pattern_indices.ravel(), minlength=patterns.size).reshape(
            patterns.shape
        )
        / background.shape[1]
    )
    return thresholds, leaves._replace(
        patterns=patterns, weight=frequencies * np.array(leaf_values)[:, None]
    )


def shapley_values(
    thresholds: list[np.ndarray], leaves: Leaves, inputs: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values per input and record, treating each leaf as a separate cooperative game."""
    ranks = _compute_ranks(thresholds, inputs).astype(leaves.low.dtype)
    chunk_size = 2_048 // inputs.shape[1]
    if chunk_size > _GROUP_SIZES[-1]:
        return sum(
            _compute_leaf_contributions(group, ranks)
            for group in _chunk_leaves(leaves, chunk_size)
        )
    return _compute_shapley_per_cell(leaves, ranks, *_GROUP_SIZES)


def _compute_ranks(thresholds: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    return np.array(
        [
            edges.searchsorted(values, "right")
            for edges, values in zip(thresholds, inputs)
        ]
    )


def _chunk_leaves(leaves: Leaves, size: int) -> list[Leaves]:
    return [
        Leaves(*(field[start : start + size] for field in leaves))
        for start in range(0, len(leaves.width), size)
    ]


def _compute_shapley_per_cell(
    leaves: Leaves, ranks: np.ndarray, size: int, *subgroup_sizes: int
) -> np.ndarray:
    values = np.zeros(ranks.shape)
    max_rank = int(max(ranks.max(), leaves.low.max(), leaves.high.max()))
    for group in _chunk_leaves(leaves, size):
        is_edge = np.zeros((len(ranks), max_rank + 2), bool)
        is_edge[group.input_no, group.low] = is_edge[group.input_no, group.high + 1] = (
            True
        )
        used_inputs = np.flatnonzero(is_edge.any(axis=1))
        cell_ids = np.zeros(ranks.shape[1], np.int64)
        n_cells = 1
        for input_no in used_inputs:
            if n_cells * len(cell_ids) > 1 << 44:
                cell_ids, n_cells = _factorize(cell_ids)[1], len(cell_ids)
            if edges := is_edge[input_no, 1:-1].nonzero()[0].tolist():
                n_cells *= len(edges) + 1
                cell_ids *= len(edges) + 1
                cell_ids += sum(
                    (ranks[input_no] > edge for edge in edges), ranks.dtype.type(0)
                )
        unique_indices, inverse = _factorize(cell_ids)
        cell_ranks = _take(ranks, unique_indices, axis=1)
        cell_values = (
            _compute_shapley_per_cell(group, cell_ranks, *subgroup_sizes)
            if subgroup_sizes
            else _compute_leaf_contributions(group, cell_ranks)
        )
        for input_no in used_inputs:
            values[input_no] += _take(cell_values[input_no], inverse)
    return values


def _factorize(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence indices of the sorted unique codes and the inverse indices, like ``np.unique``."""
    index_bits = len(codes).bit_length()
    sorted_keys = np.sort(codes << index_bits | np.arange(len(codes)))
    order = sorted_keys & (1 << index_bits) - 1
    is_first = np.ones(len(codes), bool)
    is_first[1:] = sorted_keys[1:] ^ sorted_keys[:-1] >= 1 << index_bits
    inverse = np.empty_like(order)
    inverse[order] = is_first.astype(np.intp).cumsum() - 1
    return order.compress(is_first), inverse


def _deduplicate_miss_patterns(
    leaves: Leaves, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's distinct miss bitmasks (zero-padded) and each record's flat index into them."""
    max_width = leaves.width.max()
    leaf_indices = np.arange(len(leaves.width))[:, None]
    slot_ranks = ranks.take(leaves.input_no[:, :max_width], axis=0)
    is_miss = (slot_ranks < leaves.low[:, :max_width, None]) | (
        slot_ranks > leaves.high[:, :max_width, None]
    )
    miss_masks = np.einsum(
        "lsr,s->lr",
        is_miss,
        1 << np.arange(max_width, dtype=np.min_scalar_type(1 << max_width)),
    )
    pattern_ids = _factorize((leaf_indices << max_width | miss_masks).ravel())[
        1
    ].reshape(miss_masks.shape)
    pattern_ids -= pattern_ids.min(axis=1, keepdims=True)
    patterns = np.zeros((len(miss_masks), pattern_ids.max() + 1), miss_masks.dtype)
    pattern_indices = pattern_ids + leaf_indices * patterns.shape[1]
    patterns.ravel()[pattern_indices] = miss_masks
    return patterns, pattern_indices


def _compute_leaf_contributions(leaves: Leaves, ranks: np.ndarray) -> np.ndarray:
    """Compute each input's Shapley contribution from the given leaves.

    A hybrid of a record and a background row reaches a leaf if the record supplies all ``a`` inputs that
    the background row misses and none of the ``b`` inputs that the record misses. Each of the former
    contributes +1 / (a * C(a + b, a)), and each of the latter contributes -1 / (b * C(a + b, a)).
    """
    record_patterns, pattern_indices = _deduplicate_miss_patterns(leaves, ranks)
    n_patterns = np.count_nonzero(leaves.weight.any(axis=0))
    background_patterns = leaves.patterns[:, :n_patterns]
    slots = np.arange(leaves.width.max(), dtype=record_patterns.dtype)
    a = np.bitwise_count(background_patterns)
    b = np.bitwise_count(record_patterns)
    weights_by_miss_count = leaves.weight[:, :n_patterns] / _ORDERINGS[
        : b.max() + 1
    ].take(a, axis=1)
    weights = weights_by_miss_count[b, np.arange(len(b))[:, None]]
    weights *= record_patterns[:, :, None] & background_patterns[:, None, :] == 0
    positive_terms = weights @ (
        (background_patterns[:, :, None] >> slots & 1) / np.maximum(a, 1)[:, :, None]
    )
    negative_terms = (record_patterns[:, :, None] >> slots & 1) * (
        weights @ np.ones(n_patterns) / np.maximum(b, 1)
    )[:, :, None]
    contributions = (positive_terms - negative_terms) @ np.eye(len(ranks))[
        leaves.input_no[:, : len(slots)]
    ]
    return sum(
        contributions.reshape(-1, len(ranks)).take(indices, axis=0)
        for indices in pattern_indices
    ).T.copy()
