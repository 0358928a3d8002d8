import random

import numpy as np
import pytest

from riskloom.models import scoring
from riskloom.models.artifact import ModelInput, RiskModel, TreeNode
from riskloom.models.tree_kernels import sum_leaf_values
from tests.comparison import get_query_plan


def make_ensemble(seed: int, *features: str) -> RiskModel:
    """Build a synthetic ensemble of trees of varying depth. The first tree is a single leaf."""
    rng = random.Random(seed)

    def build_subtree(tree_no: int, node_no: int, max_depth: int) -> list[TreeNode]:
        if not max_depth or node_no > 2 and rng.random() < 0.1:
            return [TreeNode(tree_no, node_no, leaf_value=rng.random())]
        split = TreeNode(
            tree_no,
            node_no,
            rng.randrange(len(features)),
            rng.randrange(9),
            2 * node_no + 1,
            2 * node_no + 2,
        )
        return [
            split,
            *build_subtree(tree_no, split.below, max_depth - 1),
            *build_subtree(tree_no, split.above, max_depth - 1),
        ]

    nodes = [
        node for tree_no in range(4) for node in build_subtree(tree_no, 0, 3 * tree_no)
    ]
    return RiskModel(
        "trees", [ModelInput(feature, feature) for feature in features], nodes=nodes
    )


def score_by_tree_traversal(model: RiskModel, records: list) -> list[float]:
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    leaf_sums = []
    for values in records:
        leaf_sums.append(0.0)
        for node in (nodes[tree_no, 0] for tree_no in range(4)):
            while not node.is_leaf:
                node = nodes[
                    node.tree_no,
                    (
                        node.below
                        if values[node.input_no] < node.threshold
                        else node.above
                    ),
                ]
            leaf_sums[-1] += node.leaf_value
    return leaf_sums


@pytest.mark.parametrize("count", [1, 600, 9_000])
def test_batch_scoring_matches_tree_traversal(count):
    model = make_ensemble(1, "a", "b", "c")
    inputs = np.random.default_rng(2).choice([*range(9), np.nan], (3, count))
    assert sum_leaf_values(model.forest(), inputs).tolist() == score_by_tree_traversal(
        model, inputs.T.tolist()
    )


def test_large_ensembles_share_one_python_udf_evaluation(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_COMPILED_NODES", 0)
    models = {"first": make_ensemble(1, "a", "b"), "second": make_ensemble(2, "c", "a")}
    features_df = spark.range(200, numPartitions=2).selectExpr(
        "id % 9 AS a", "id % 7 AS b", "id % 8 AS c"
    )
    multi_model_df = scoring.with_margins(features_df, **models)
    single_model_df = scoring.with_margins(features_df, first=models["first"])
    assert (
        get_query_plan(multi_model_df).count("ArrowEvalPython")
        == get_query_plan(single_model_df).count("ArrowEvalPython")
        > 0
    )
    scored_rows = multi_model_df.collect()
    for name, model in models.items():
        records = [
            [row[model_input.feature] for model_input in model.inputs]
            for row in scored_rows
        ]
        assert [row[name] for row in scored_rows] == score_by_tree_traversal(
            model, records
        )
