"""Helpers for building small input tables. All patients, IDs and documents are synthetic test data."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.domain import get_serialized_name
from riskloom.models.artifact import ModelInput, RiskModel
from riskloom.models.registry import REGISTRY_SCHEMA
from riskloom.sources.tables import SCHEMAS

Row = dict[str, Any]

ALL_SCHEMAS = {**SCHEMAS, "model_versions": REGISTRY_SCHEMA}
CSV_HEADER = "gender,age,hypertension,heart_disease,smoking_history,bmi,HbA1c_level,blood_glucose_level,diabetes"
VALID_CSV_LINE = "Female,44,0,0,never,27.3,5.6,100,0"
NAN, INF = float("nan"), float("inf")


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from Monday, 6 July 2026, 00:00 UTC."""
    return datetime(2026, 7, 6, tzinfo=timezone.utc) + timedelta(**offset)


def make_profile(**overrides: Any) -> Row:
    defaults = {
        "gender": "Female",
        "age": 44.0,
        "hypertension": 0,
        "heart_disease": 0,
        "smoking_history": "never",
        "bmi": 24.0,
        "hba1c_level": 5.0,
        "blood_glucose_level": 90.0,
    }
    return {**defaults, **overrides}


def make_record(record_id: int, diabetes: int | None = 0, **overrides: Any) -> Row:
    return {"record_id": record_id, **make_profile(**overrides), "diabetes": diabetes}


def body(**overrides: Any) -> str:
    return json.dumps(
        {
            get_serialized_name(field): value
            for field, value in make_profile(**overrides).items()
        }
    )


def request(request_id: int, text: str | None, received_at: datetime = at()) -> Row:
    return {"request_id": request_id, "received_at": received_at, "body": text}


def make_whatif_request(
    request_id: int, patient: Row | None, target: float | None = None, **overrides: Row
) -> Row:
    base_fields = {"request_id": request_id, "received_at": at(), "patient": patient}
    return {**base_fields, "target_risk_threshold": target, **overrides}


def make_cohort_file(
    file_id: int, text: str | None, expected_rows: int | None = None
) -> Row:
    base_fields = {"file_id": file_id, "file_name": "extract.csv", "received_at": at()}
    return {**base_fields, "expected_rows": expected_rows, "csv_text": text}


def csv(*lines: str) -> str:
    return "\n".join([CSV_HEADER, *lines])


def make_assessment(
    assessment_id: int,
    patient_id: str = "p",
    created_at: datetime = at(),
    **overrides: Any,
) -> Row:
    return {
        "assessment_id": assessment_id,
        "patient_id": patient_id,
        "created_at": created_at,
        "input_features": body(),
        "risk_probability": 0.2,
        "risk_score": 20,
        "risk_category": "Low",
        "model_version": "1",
        **overrides,
    }


def label(assessment_id: int, outcome: int, verified_at: datetime = at(days=1)) -> Row:
    base_fields = {
        "assessment_id": assessment_id,
        "label_id": assessment_id,
        "patient_id": "as labelled",
    }
    return {
        **base_fields,
        "verified_diabetes_label": outcome,
        "verified_at": verified_at,
        "notes": "stored",
    }


def make_feedback(
    feedback_id: int,
    assessment_id: int | None,
    outcome: int | None,
    verified_at: datetime,
) -> Row:
    base_fields = {"feedback_id": feedback_id, "assessment_id": assessment_id}
    return {
        **base_fields,
        "verified_diabetes_label": outcome,
        "verified_at": verified_at,
    }


def make_api_call(
    request_id: int, started_at: datetime, latency: float | None, **overrides: Any
) -> Row:
    base_fields = {
        "request_id": request_id,
        "started_at": started_at,
        "latency_seconds": latency,
    }
    return {
        **base_fields,
        "http_method": "POST",
        "endpoint": "/predict",
        "status_code": 200,
        **overrides,
    }


def scores(model_name: str, split: str, label_score_pairs: list[tuple]) -> list[Row]:
    return [
        {
            "record_id": record_id,
            "model_name": model_name,
            "split": split,
            "y_true": outcome,
            "y_prob": score,
        }
        for record_id, (outcome, score) in enumerate(
            label_score_pairs, start=1 if split == "test" else 1_000_000
        )
    ]


def make_hba1c_model(
    version: str, weight: float, intercept: float = 0.0, **overrides: Any
) -> Row:
    """Build a registry row for a model whose only feature is HbA1c, centered at 6.5."""
    inputs = [ModelInput("num__hba1c_level", "hba1c_level", mean=6.5, weight=weight)]
    timestamps = {
        "registered_at": at(hours=int(version)),
        "promoted_at": at(hours=int(version)),
    }
    model = RiskModel(
        "made_up",
        inputs,
        intercept,
        background=[[-1.0]],
        model_version=version,
        **timestamps,
    )
    return {**model.to_dict(), **overrides}


def read_table_rows(data_dir: str, table_name: str) -> list[Row]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_tables(data_dir: Path, **tables: list[Row]) -> str:
    """Append one Parquet file to each named table under `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)
