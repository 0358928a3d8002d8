"""Batch serving jobs for JSON scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from riskloom.domain import PROFILE_FIELDS
from riskloom.functions.display import display_label, display_value
from riskloom.functions.risk import predicted_class, risk_tier, rule_points
from riskloom.functions.scalars import struct_of
from riskloom.models.registry import load_champion
from riskloom.operators.requests import (
    validate_requests,
    get_distinct_valid_requests,
    get_rejected_requests,
)
from riskloom.sources.tables import read_table, spread
from riskloom.store import ServiceStore


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a batch of requests with the champion model and store the assessments.

    Returns one row per distinct request: either rejected, or accepted with its risk probability,
    score, tier and IDs.

    The output directory is a `ServiceStore`, whose champion is used for scoring. Assessments are
    appended to its ``assessment_history``, and rejected requests to ``quarantine`` with their field
    errors. A previously stored request returns its stored result and is not written again.
    """
    store = ServiceStore(spark, data_dir, output_dir)
    validated_batch = store.serve(
        _read_requests(spark, data_dir), load_champion(spark, store.path)
    )
    accepted = store.history.with_ids(validated_batch, "request_id")
    rejected = get_rejected_requests(validated_batch.rows).select(
        "request_id", lit("rejected").alias("status")
    )
    responses = accepted.withColumn("status", lit("accepted"))
    return responses.unionByName(rejected, allowMissingColumns=True).select(
        "request_id",
        "status",
        "created_at",
        "given_patient_id",
        "patient_id",
        "assessment_id",
        "prediction",
        "risk_probability",
        "risk_score",
        "risk_category",
        "model_version",
    )


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for rejected requests, so callers can fix them in a single retry.

    Returns one row per request and invalid field, with the error type. A body that is not a JSON
    object produces a single row.
    """
    rejected = get_rejected_requests(validate_requests(_read_requests(spark, data_dir)))
    return rejected.select("request_id", inline("errors")).distinct()


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based risk score from clinical thresholds, as a fallback when no model is available.

    Returns one row per distinct valid request, with its total points and the resulting predicted
    class and risk tier.
    """
    score = col("risk_score")
    valid_requests = get_distinct_valid_requests(_read_requests(spark, data_dir))
    return valid_requests.select(
        "request_id", rule_points().alias("risk_score")
    ).withColumns(
        {
            "probability": score / 100,
            "prediction": predicted_class(score / 100),
            "risk_category": risk_tier(score),
        }
    )


def feature_display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's profile with patient-facing labels and units.

    Returns one row per distinct valid request and profile field.
    """
    display_structs = (
        struct_of(
            feature=field,
            display_label=display_label(field),
            display_value=display_value(field),
        )
        for field in PROFILE_FIELDS
    )
    valid_requests = get_distinct_valid_requests(_read_requests(spark, data_dir))
    return valid_requests.select("request_id", inline(array(*display_structs)))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "predict_requests"))
