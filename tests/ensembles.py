"""Test helpers for inspecting tree ensembles fitted on synthetic training data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from riskloom.models.artifact import RiskModel
from riskloom.models.tree_kernels import sum_leaf_values


def predict_margins(model: RiskModel, features: list[list[float]]) -> np.ndarray:
    return sum_leaf_values(model.forest(), np.array(features).T.copy())


def get_cached_rdd_sizes(spark: SparkSession) -> dict[int, int]:
    """Return the size in bytes (memory plus disk) of each cached RDD, keyed by RDD id."""
    return {
        rdd.id(): rdd.memSize() + rdd.diskSize()
        for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }
