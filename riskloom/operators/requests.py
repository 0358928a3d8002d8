"""Conversion of JSON scoring requests into assessments, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, substring, when

from riskloom.domain import PROFILE_FIELDS
from riskloom.functions.risk import risk_outputs
from riskloom.functions.scalars import null_to_false, round_half_even
from riskloom.functions.validity import valid_profile
from riskloom.models.artifact import RiskModel
from riskloom.models.scoring import with_served_risk
from riskloom.sources.json_documents import (
    validated_profile_columns,
    profile_errors,
    profile_json,
    with_json_profile,
    with_valid_profile,
)


def get_distinct_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the id and profile of each distinct valid request. Bodies are parsed first to avoid shuffling them."""
    return (
        with_valid_profile(requests, "body")
        .select("request_id", *PROFILE_FIELDS)
        .distinct()
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the parsed profile; ``body`` and ``errors`` are set only for invalid requests."""
    parsed = with_json_profile(requests, "body").withColumn(
        "is_valid", null_to_false(valid_profile())
    )
    is_invalid = ~col("is_valid")
    return parsed.withColumns(
        {
            "errors": when(is_invalid, profile_errors()),
            "body": when(is_invalid, col("body")),
            **validated_profile_columns(),
        }
    ).drop("well_formed")


def get_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the invalid requests to quarantine."""
    return validated_requests.filter(~col("is_valid")).select(
        "request_id", "received_at", "body", "errors"
    )


def assessments(validated_requests: DataFrame, model: RiskModel) -> DataFrame:
    """Score the valid requests and return history rows with no ``assessment_id`` assigned yet."""
    risk = col("served_risk")
    return with_served_risk(validated_requests.filter("is_valid"), model).select(
        "request_id",
        col("received_at").alias("created_at"),
        "given_patient_id",
        coalesce("given_patient_id", _derive_patient_id()).alias("patient_id"),
        profile_json().alias("input_features"),
        round_half_even(risk, 4).alias("risk_probability"),
        *(value.alias(name) for name, value in risk_outputs(risk).items()),
        lit(model.model_version).alias("model_version"),
    )


def _derive_patient_id() -> Column:
    """Derive a deterministic patient id from the request id, so it is stable across retries and reruns."""
    request_id = col("request_id").cast("string")
    return concat_ws(
        "-", lit("anon"), substring(sha2(request_id, 256), 1, 8), request_id
    )
