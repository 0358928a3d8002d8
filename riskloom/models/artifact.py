"""Estimator-agnostic artifact format for risk models.

A model's *margin* is the sum of its intercept, one term per input and one leaf value per tree. The link
function maps the margin to a probability. Scoring, explanation and gating depend only on this format.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any, NamedTuple

import numpy as np

from riskloom.domain import PROFILE_FIELDS
from riskloom.functions.features import DERIVED_FIELDS
from riskloom.functions.sql_text import double_sql, string_sql
from riskloom.models.tree_kernels import Forest

LOGIT, IDENTITY = "logit", "identity"


class ModelInput(NamedTuple):
    """A standardised numeric feature, or a one-hot indicator for one ``category`` of a field.

    Contributes ``weight * value + square_weight * value**2`` to the margin.
    """

    feature: str
    source_field: str
    category: str | None = None
    mean: float = 0.0
    scale: float = 1.0
    weight: float = 0.0
    square_weight: float = 0.0

    @property
    def sql(self) -> str:
        """SQL expression that computes this input from the profile and derived feature columns."""
        if self.category is not None:
            return f"double(`{self.source_field}` <=> {string_sql(self.category)})"
        return f"((`{self.source_field}` - {double_sql(self.mean)}) / {double_sql(self.scale)})"


class TreeNode(NamedTuple):
    """A leaf or split node. A split routes to ``below`` when the input is less than the threshold."""

    tree_no: int
    node_no: int
    input_no: int | None = None
    threshold: float | None = None
    below: int | None = None
    above: int | None = None
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.leaf_value is not None


@dataclass(frozen=True)
class RiskModel:
    """A preprocessor and predictor, plus the ``background`` dataset used as the baseline for explanations."""

    model_name: str
    inputs: list[ModelInput]
    intercept: float = 0.0
    nodes: list[TreeNode] = field(default_factory=list)
    background: list[list[float]] = field(default_factory=list)
    link: str = LOGIT
    model_version: str | None = None
    registered_at: datetime | None = None
    promoted_at: datetime | None = None
    tags: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "RiskModel":
        """Deserialise a model from a registry row or saved document, using defaults for null fields."""
        kwargs = _drop_none_values(data)
        kwargs["inputs"] = [
            ModelInput(**_drop_none_values(entry)) for entry in kwargs.get("inputs", [])
        ]
        kwargs["nodes"] = [TreeNode(**node) for node in kwargs.get("nodes", [])]
        kwargs["tags"] = dict(kwargs.get("tags", {}))
        return cls(**kwargs)

    def to_dict(self) -> dict[str, Any]:
        return {
            **vars(self),
            "inputs": [model_input._asdict() for model_input in self.inputs],
            "nodes": [node._asdict() for node in self.nodes],
        }

    def defects(self) -> list[str]:
        """Return the validation errors that prevent scoring, or an empty list if the model is valid."""
        if not self.inputs:
            return ["the preprocessor is missing"]
        errors = []
        for model_input in self.inputs:
            if model_input.source_field not in (*PROFILE_FIELDS, *DERIVED_FIELDS):
                errors.append(f"{model_input.feature} reads an unknown field")
            if not model_input.scale > 0:
                errors.append(f"{model_input.feature} has no positive scale")
        node_keys = {(node.tree_no, node.node_no) for node in self.nodes}
        for node in self.nodes:
            required_nodes = (0,) if node.is_leaf else (0, node.below, node.above)
            is_valid_split = node.threshold is not None and node.input_no in range(
                len(self.inputs)
            )
            if not (node.is_leaf or is_valid_split) or any(
                (node.tree_no, node_no) not in node_keys for node_no in required_nodes
            ):
                errors.append(f"tree {node.tree_no} is broken at node {node.node_no}")
        return errors

    @property
    def is_intact(self) -> bool:
        return not self.defects()

    def reading(self, source_field: str, replacement_field: str) -> "RiskModel":
        """Return a copy of the model that reads ``replacement_field`` instead of ``source_field``."""
        inputs = [
            (
                model_input._replace(source_field=replacement_field)
                if model_input.source_field == source_field
                else model_input
            )
            for model_input in self.inputs
        ]
        return replace(self, inputs=inputs)

    def forest(self) -> Forest:
        """Flatten the trees into parallel arrays for the NumPy kernels."""
        index_by_key = {
            (node.tree_no, node.node_no): index for index, node in enumerate(self.nodes)
        }

        def flatten_node(index: int, node: TreeNode) -> tuple:
            if node.is_leaf:
                return 0, 0.0, index, index, node.leaf_value
            below = index_by_key[node.tree_no, node.below]
            above = index_by_key[node.tree_no, node.above]
            return node.input_no, node.threshold, below, above, 0.0

        roots = [
            index
            for (_, node_no), index in sorted(index_by_key.items())
            if node_no == 0
        ]
        columns = zip(
            *(flatten_node(index, node) for index, node in enumerate(self.nodes))
        )
        return Forest(np.array(roots), *map(np.array, columns))


def _drop_none_values(data: Mapping[str, Any]) -> dict[str, Any]:
    return {name: value for name, value in data.items() if value is not None}
