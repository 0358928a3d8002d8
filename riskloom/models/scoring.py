"""Shuffle-free batch and streaming scoring of profiles with stored models.

Models are compiled to SQL expressions that run in the JVM. Only ensembles too large to compile
fall back to evaluation on Arrow batches.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, lit

from riskloom.functions.features import DERIVED_FIELDS, derived_fields
from riskloom.functions.risk import served_risk
from riskloom.functions.scalars import clip, sigmoid, struct_of
from riskloom.functions.sql_text import double_sql, sum_sql
from riskloom.models import tree_kernels
from riskloom.models.artifact import LOGIT, RiskModel, TreeNode
from riskloom.staging import with_computed_once

MAX_COMPILED_NODES = 2_000
# Large enough to amortise the per-node overhead, and small enough to fit in the CPU cache.
_RECORDS_PER_BATCH = 30_000

# Whole-stage codegen would inline all trees into one Java method, too large for the JIT compiler
# and about ten times slower. This expression evaluates to zero, but its higher-order function
# excludes the projection from whole-stage codegen, so it is compiled into many small methods.
_SPLIT_METHODS = "aggregate(array(0D), 0D, (total, term) -> total + term)"

cloudpickle.register_pickle_by_value(tree_kernels)


def with_features(profiles_df: DataFrame) -> DataFrame:
    """Add the derived feature columns that models require."""
    return profiles_df.withColumns(derived_fields())


def with_margins(features_df: DataFrame, **models: RiskModel) -> DataFrame:
    """Add one margin column per model, named after its keyword. Requires the derived feature columns.

    Inputs shared between models are computed once, and sent to Python once for all large ensembles.
    """
    distinct_exprs = dict.fromkeys(
        model_input.sql for model in models.values() for model_input in model.inputs
    )
    columns_by_sql = {
        sql: f"_input_{index}" for index, sql in enumerate(distinct_exprs)
    }
    margins = {
        name: _margin(
            model, [columns_by_sql[model_input.sql] for model_input in model.inputs]
        )
        for name, model in models.items()
    }
    encoded_df = features_df.selectExpr(
        "*", *(f"{sql} AS {name}" for sql, name in columns_by_sql.items())
    )
    if large_models := {
        name: model
        for name, model in models.items()
        if len(model.nodes) > MAX_COMPILED_NODES
    }:
        encoded_df = encoded_df.withColumn(
            "_leaf_sums", _leaf_sums(list(large_models.values()), columns_by_sql)
        )
        margins |= {
            name: margins[name] + col("_leaf_sums")[index]
            for index, name in enumerate(large_models)
        }
    return with_computed_once(encoded_df, **margins).select(features_df["*"], *margins)


def margin_to_probability(margin: Column, model: RiskModel) -> Column:
    """Convert a margin to a raw probability according to the model's link function."""
    return sigmoid(margin) if model.link == LOGIT else clip(margin, 0.0, 1.0)


def with_probability(features_df: DataFrame, model: RiskModel) -> DataFrame:
    """Add the model's ``margin`` and raw ``probability`` columns. Requires the derived feature columns."""
    scored_df = with_margins(features_df, margin=model)
    return scored_df.withColumn(
        "probability", margin_to_probability(col("margin"), model)
    )


def with_served_risk(
    profiles_df: DataFrame, model: RiskModel, output_col: str = "served_risk"
) -> DataFrame:
    """Score each patient profile and add the risk that would be returned at serving time."""
    scored_df = with_probability(with_features(profiles_df), model)
    return scored_df.withColumn(output_col, served_risk()).drop(
        "margin", "probability", *DERIVED_FIELDS
    )


def score_with_models(
    features_df: DataFrame,
    models: Mapping[str, RiskModel],
    model_col: str,
    **variants: Mapping[str, RiskModel],
) -> DataFrame:
    """Score all models in a single scan, returning one row per input row and model.

    Each row has the model's key in ``model_col`` and its ``probability``. Each entry in ``variants``
    adds another probability column, scored with the variant model that has the same key.
    """
    variants = {"probability": models, **variants}
    if not models:
        null_columns = {column: lit(None).cast("double") for column in variants}
        return features_df.withColumns(
            {model_col: lit(None).cast("string"), **null_columns}
        ).limit(0)
    margin_models, scores = {}, []
    for name in models:
        probabilities = {}
        for column, variant_models in variants.items():
            margin_col = f"_margin_{len(margin_models)}"
            margin_models[margin_col] = variant_models[name]
            probabilities[column] = margin_to_probability(
                col(margin_col), variant_models[name]
            )
        scores.append(struct_of(**{model_col: name}, **probabilities))
    return with_margins(features_df, **margin_models).select(
        features_df["*"], inline(array(*scores))
    )


def apply_batch_kernel(
    kernel: Callable[[np.ndarray], pa.Array],
    result_type: str,
    inputs: Sequence[str],
    records: int = 1,
) -> Column:
    """Apply a NumPy kernel to the SQL expressions in ``inputs`` using an Arrow UDF.

    Batches are buffered into matrices of at least ``records`` records; a task's last one may be smaller.
    """

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        buffer = []
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else [batch]
            buffer.append(
                np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
            )
            if sum(matrix.shape[1] for matrix in buffer) >= records:
                yield kernel(np.hstack(buffer))
                buffer = []
        if buffer:
            yield kernel(np.hstack(buffer))

    return arrow_udf(apply_kernel, result_type)(*map(expr, inputs))


def _margin(model: RiskModel, inputs: Sequence[str]) -> Column:
    """Build the margin expression, omitting the trees if the ensemble is too large to compile."""
    terms = [double_sql(model.intercept), *_input_terms(model, inputs)]
    if 0 < len(model.nodes) <= MAX_COMPILED_NODES:
        return expr(sum_sql([_SPLIT_METHODS, *terms, *_tree_terms(model, inputs)]))
    return expr(sum_sql(terms))


def _leaf_sums(models: Sequence[RiskModel], inputs: Mapping[str, str]) -> Column:
    """Return an array column of each model's summed leaf values. ``inputs`` maps input SQL to column names."""
    input_exprs = list(
        dict.fromkeys(
            model_input.sql for model in models for model_input in model.inputs
        )
    )
    forests = [
        (
            model.forest(),
            [input_exprs.index(model_input.sql) for model_input in model.inputs],
        )
        for model in models
    ]

    def compute_leaf_sums(batch: np.ndarray) -> pa.Array:
        sums = np.column_stack(
            [
                tree_kernels.sum_leaf_values(forest, batch[input_indices])
                for forest, input_indices in forests
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, len(forests), dtype=np.int32), sums.ravel()
        )

    return apply_batch_kernel(
        compute_leaf_sums,
        "array<double>",
        [inputs[sql] for sql in input_exprs],
        _RECORDS_PER_BATCH,
    )


def _input_terms(model: RiskModel, inputs: Sequence[str]) -> Iterator[str]:
    for model_input, column in zip(model.inputs, inputs):
        weight = double_sql(model_input.weight)
        if model_input.square_weight:
            yield f"({weight} + {double_sql(model_input.square_weight)} * {column}) * {column}"
        elif model_input.weight:
            yield f"{weight} * {column}"


def _tree_terms(model: RiskModel, inputs: Sequence[str]) -> Iterator[str]:
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}

    def compile_node(node: TreeNode) -> str:
        if node.is_leaf:
            return double_sql(node.leaf_value)
        below_sql, above_sql = (
            compile_node(nodes[node.tree_no, child])
            for child in (node.below, node.above)
        )
        return f"if({inputs[node.input_no]} < {double_sql(node.threshold)}, {below_sql}, {above_sql})"

    return (
        compile_node(node)
        for (_, node_no), node in sorted(nodes.items())
        if node_no == 0
    )
