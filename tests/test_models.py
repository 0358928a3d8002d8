"""Test scoring and explanation of stored models against naive reference implementations."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pytest

from riskloom.errors import ModelUnavailableError
from riskloom.models.artifact import ModelInput, RiskModel, TreeNode
from riskloom.models.registry import Registry, load_champion
from riskloom.sources.files import Location
from tests.tables import at, make_hba1c_model, write_tables

NUM_FEATURES = 5


def make_random_model(rng: random.Random) -> RiskModel:
    """Build a quadratic model plus deep, unbalanced trees with repeated split features; feature 4 is unused."""
    nodes = []

    def build_subtree(tree_no: int, node_no: int, depth: int) -> None:
        if not depth or rng.random() < 0.15:
            nodes.append(TreeNode(tree_no, node_no, leaf_value=rng.uniform(-1, 1)))
            return
        children = 2 * node_no + 1, 2 * node_no + 2
        nodes.append(
            TreeNode(tree_no, node_no, rng.randrange(4), rng.randrange(1, 4), *children)
        )
        for child in children:
            build_subtree(tree_no, child, depth - 1)

    for tree_no, depth in enumerate([0, 2, 6, 6]):
        build_subtree(tree_no, 0, depth)
    rng.shuffle(nodes)
    inputs = [ModelInput(f"x{i}", f"x{i}") for i in range(NUM_FEATURES)]
    inputs[0] = inputs[0]._replace(weight=-0.7, square_weight=0.3)
    return RiskModel("made_up", inputs, 0.25, nodes, make_random_points(rng, 7))


def make_random_points(rng: random.Random, count: int) -> list[list[float]]:
    return [
        [float(rng.randrange(4)) for _ in range(NUM_FEATURES)] for _ in range(count)
    ]


def margin(model: RiskModel, point: list[float]) -> float:
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    total = model.intercept + sum(
        i.weight * x + i.square_weight * x * x for i, x in zip(model.inputs, point)
    )
    for node in (node for node in model.nodes if node.node_no == 0):
        while node.leaf_value is None:
            node = nodes[
                node.tree_no,
                node.below if point[node.input_no] < node.threshold else node.above,
            ]
        total += node.leaf_value
    return total


def compute_shapley_brute_force(model: RiskModel, point: list[float]) -> list[float]:
    def mask_features(coalition: frozenset, background_row: list[float]) -> list[float]:
        return [
            point[i] if i in coalition else background_row[i]
            for i in range(NUM_FEATURES)
        ]

    coalitions = [
        frozenset(c)
        for size in range(NUM_FEATURES + 1)
        for c in combinations(range(NUM_FEATURES), size)
    ]
    payoffs = {
        c: np.mean([margin(model, mask_features(c, row)) for row in model.background])
        for c in coalitions
    }
    return [
        sum(
            (payoffs[c | {i}] - payoffs[c]) / comb(NUM_FEATURES - 1, len(c))
            for c in coalitions
            if i not in c
        )
        / NUM_FEATURES
        for i in range(NUM_FEATURES)
    ]


def test_champion_is_latest_promoted_version(spark, tmp_path, output_dir):
    versions = [
        make_hba1c_model(v, 1.0, promoted_at=at(days=9000)) for v in ("9", "10")
    ]
    versions.append(make_hba1c_model("11", 1.0))
    registry = Registry.load(spark, write_tables(tmp_path, model_versions=versions))
    assert registry.champion().model_version == "9"

    registry = registry.register(registry.version("11"), {"note": "copy"})
    assert registry.champion().model_version == "9"
    promoted = registry.promote("12")
    promoted.save(Location(spark, output_dir))
    assert load_champion(spark, output_dir) == promoted.version("12")


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ({"inputs": []}, "preprocessor is missing"),
        ({"inputs": [ModelInput("x", "shoe_size")._asdict()]}, "unknown field"),
        ({"nodes": [TreeNode(0, 0, 0, 1.0, 1, 2)._asdict()]}, "tree 0 is broken"),
        ({"promoted_at": None}, "no champion"),
    ],
)
def test_load_champion_raises_on_corrupt_or_missing_model(
    spark, tmp_path, damage, complaint
):
    with pytest.raises(ModelUnavailableError, match=complaint):
        load_champion(
            spark,
            write_tables(
                tmp_path, model_versions=[make_hba1c_model("1", 1.0, **damage)]
            ),
        )
