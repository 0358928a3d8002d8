"""End-to-end release job: promote a model, score requests, merge labels and evaluate performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    when,
)

from riskloom.functions.scalars import struct_of
from riskloom.models.registry import Registry, load_champion
from riskloom.operators.gate import FAILED, PASSED, Thresholds
from riskloom.plans.evaluation import gate_and_promote
from riskloom.plans.production import production_performance
from riskloom.sources.tables import read_table, spread
from riskloom.store import ServiceStore


def release_serve_and_measure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidate_version: str | None = "8",
    dry_run: bool = False,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run the quality gate, score pending requests, merge labels and compute metrics from one store.

    ``candidate_version`` is promoted to champion only if it passes the gate and ``dry_run`` is false.
    An empty version evaluates the current champion, and an unknown version fails. Requests are then
    scored by the champion in the store's registry.

    Returns one row per model version in the updated history plus an overall row, with the gate
    decision, total and new assessment counts, and metrics against the ground truth labels. Reruns
    write no duplicates, even after an interrupted run.
    """
    store = ServiceStore(spark, data_dir, output_dir)
    candidate = candidate_version or Registry.load(spark, store.path).champion_version()
    _, passed = gate_and_promote(store, data_dir, candidate, thresholds, dry_run)
    champion = load_champion(spark, store.path)
    store.serve(
        spread(read_table(spark, data_dir, "predict_requests")),
        champion,
        store.unmentioned_ids(data_dir),
    )
    store.merge_feedback(read_table(spark, data_dir, "label_feedback"))

    join_keys = ["is_total", "model_version"]
    performance = production_performance(spark, store.path).drop(
        "negative_cases", "calibration_status"
    )
    return performance.join(
        _count_assessments_by_version(store.history.read()), join_keys, "left"
    ).select(
        *join_keys,
        lit(PASSED if passed else FAILED).alias("decision"),
        lit(champion.model_version).alias("serving_version"),
        *(
            coalesce(column, lit(0)).alias(column)
            for column in ("assessments", "patients", "new_assessments")
        ),
        "mean_new_score",
        *performance.drop(*join_keys).columns,
    )


def _count_assessments_by_version(history: DataFrame) -> DataFrame:
    """Count assessments, patients and new assessments (those with a request ID) per version and overall."""
    version_group = struct_of(is_total=False, model_version=col("model_version"))
    groups = inline(array(version_group, struct_of(is_total=True, model_version="all")))
    new_score = when(isnotnull("request_id"), col("risk_score")).alias("new_score")
    return (
        history.select(groups, "patient_id", new_score)
        .groupBy("is_total", "model_version")
        .agg(
            count("*").alias("assessments"),
            count_distinct("patient_id").alias("patients"),
            count("new_score").alias("new_assessments"),
            avg("new_score").alias("mean_new_score"),
        )
    )
