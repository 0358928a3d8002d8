"""Schemas and readers for the screening service's input tables.

A data directory contains either plain Parquet or a *store*: an output directory that holds the
tables modified by jobs and falls back to its origin directory for all others.
"""

import re
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from riskloom.domain import OUTCOME
from riskloom.errors import SchemaError
from riskloom.functions.validity import valid_profile, valid_record
from riskloom.sources.files import Location
from riskloom.sources.outputs import Document, Table, read_committed

BYTES_PER_BATCH_SETTING = "spark.riskloom.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 4 << 30

PROFILE_SCHEMA = (
    "gender string, age double, hypertension int, heart_disease int, smoking_history string, "
    "bmi double, hba1c_level double, blood_glucose_level double"
)

SCHEMAS = {
    "cohort_files": (
        "file_id bigint, file_name string, received_at timestamp, expected_rows bigint, "
        "csv_text string"
    ),
    "cohort": f"record_id bigint, {PROFILE_SCHEMA}, diabetes int",
    "scored_rows": "record_id bigint, model_name string, split string, y_true int, y_prob double",
    "run_reports": (
        "run_id bigint, finished_at timestamp, comparison_report string, gate_report string"
    ),
    "predict_requests": "request_id bigint, received_at timestamp, body string",
    "whatif_requests": (
        f"request_id bigint, received_at timestamp, patient struct<{PROFILE_SCHEMA}>, "
        f"target_risk_threshold double, overrides struct<{PROFILE_SCHEMA}>, "
        f"modifiable_overrides struct<{PROFILE_SCHEMA}>"
    ),
    "assessment_history": (
        "assessment_id bigint, patient_id string, created_at timestamp, input_features string, "
        "risk_probability double, risk_score int, risk_category string, model_version string"
    ),
    "ground_truth_labels": (
        "assessment_id bigint, label_id bigint, patient_id string, verified_diabetes_label int, "
        "verified_at timestamp, notes string"
    ),
    "label_feedback": (
        "feedback_id bigint, assessment_id bigint, verified_diabetes_label int, "
        "verified_at timestamp, notes string"
    ),
    "request_log": (
        "request_id bigint, started_at timestamp, http_method string, endpoint string, "
        "status_code int, latency_seconds double, error_type string, assessment_id bigint"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def origin_metadata(store_dir: Location) -> Document:
    """Return the metadata document that records a store's origin ``data_dir``."""
    return Document(store_dir / "origin")


def locate_table(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    """Resolve a table's location, falling back to the origin if ``data_dir`` is a store without it."""
    location = Location(spark, table_path(data_dir, table_name))
    if (
        location.holds_data()
        or not (origin := origin_metadata(Location(spark, data_dir))).exists()
    ):
        return location
    return locate_table(spark, origin.read()["data_dir"], table_name)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return read_location(locate_table(spark, data_dir, table_name), SCHEMAS[table_name])


def read_location(location: Location, schema: str) -> DataFrame:
    """Read the schema's columns from plain Parquet files or a committed table."""
    if Table(location).exists():
        return read_committed(location).select(*StructType.fromDDL(schema).names)
    return location.spark.read.schema(schema).parquet(location.path)


def read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cohort records with a valid profile and outcome, including duplicates."""
    return read_table(spark, data_dir, "cohort").where(valid_record())


def read_valid_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid cohort profiles, regardless of outcome."""
    return read_table(spark, data_dir, "cohort").where(valid_profile()).drop(OUTCOME)


def read_validated_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table after validating its stored schema against the declared one."""
    df = spark.read.parquet(locate_table(spark, data_dir, table_name).path)
    expected_schema = StructType.fromDDL(SCHEMAS[table_name])
    validate_schema(df.schema, expected_schema)
    return df.to(expected_schema)


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a Parquet file stream.

    Backlogs are processed in size-limited micro-batches, which also bounds how much data a hot key
    can send to a single task.
    """
    location = locate_table(spark, data_dir, table_name)
    path = (location / "commit=*").path if Table(location).exists() else location.path
    if location.is_file():
        # File streams accept only directories and globs, so express a single file as a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    batch_bytes = spark.conf.get(BYTES_PER_BATCH_SETTING, str(DEFAULT_BYTES_PER_BATCH))
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` if column names, order or types differ. Numeric types are interchangeable."""
    if actual.names != expected.names:
        missing = sorted(set(expected.names) - set(actual.names))
        unexpected = sorted(set(actual.names) - set(expected.names))
        raise SchemaError(
            f"Expected the columns {expected.names} in this order, found {actual.names}; "
            f"missing: {missing}, unexpected: {unexpected}"
        )
    type_mismatches = [
        f"{actual_field.name} is {actual_field.dataType.simpleString()}, not {expected_field.dataType.simpleString()}"
        for actual_field, expected_field in zip(actual, expected)
        if actual_field.dataType != expected_field.dataType
        and not all(
            isinstance(field.dataType, NumericType)
            for field in (actual_field, expected_field)
        )
    ]
    if type_mismatches:
        raise SchemaError(f"Wrong column types: {'; '.join(type_mismatches)}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark can read it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def collect_as_dicts(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts for a report. Use only for results whose size is independent of the data."""
    return summary_df.toArrow().to_pylist()
