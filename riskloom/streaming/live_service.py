"""Streaming service that writes prediction requests and label feedback to a single store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from riskloom.models.registry import load_champion
from riskloom.operators.history import number_visits
from riskloom.sources.tables import read_stream, spread
from riskloom.staging import count_table
from riskloom.store import ServiceStore
from riskloom.streaming.runner import for_each_batch


def stream_serve_and_label(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score streaming requests and merge label feedback into the store that the batch jobs read.

    The two streams are unioned, and each micro-batch scores its requests before merging its feedback.
    Feedback can therefore reference any assessment issued so far, and the store has a single writer.

    Returns one row per assessment with the patient's risk, any verified label and the visit number.
    ``origin`` and ``source_id`` identify the historical record or request that the row came from.
    """
    store = ServiceStore(spark, data_dir, output_dir)
    champion = load_champion(spark, store.path)
    ids_above = store.unmentioned_ids(data_dir)
    requests, feedback = (
        read_stream(spark, data_dir, name)
        for name in ("predict_requests", "label_feedback")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        store.serve(
            spread(batch_df.filter(isnotnull("request_id")).select(*requests.columns)),
            champion,
            ids_above,
        )
        store.merge_feedback(
            batch_df.filter(isnotnull("feedback_id")).select(*feedback.columns)
        )

    events = requests.unionByName(feedback, allowMissingColumns=True)
    for_each_batch(
        events, write_batch, store.folder / "checkpoints/live_service", interval
    )
    return _build_patient_records(store)


def _build_patient_records(store: ServiceStore) -> DataFrame:
    """Number each patient's visits and join the verified labels.

    Timestamp ties are broken by source, because generated assessment ids depend on arrival order.
    """
    origin = when(isnull("request_id"), "history").otherwise("request")
    source_columns = {
        "origin": origin,
        "source_id": coalesce("request_id", "assessment_id"),
    }
    visits = number_visits(
        count_table(store.history.read().withColumns(source_columns)),
        ties=list(source_columns),
    )
    labels = store.labels.read().select(
        "assessment_id", "verified_diabetes_label", "verified_at"
    )
    return visits.join(labels, "assessment_id", "left").select(
        *source_columns,
        "assessment_id",
        "patient_id",
        "created_at",
        "risk_probability",
        "risk_score",
        "risk_category",
        "model_version",
        "verified_diabetes_label",
        "verified_at",
        "visit_no",
        "total_records",
    )
