"""Streaming jobs for label feedback."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.label_pairs import (
    union_assessments_and_feedback,
    compute_label_pair_changes,
)
from riskloom.operators.labels import assessment_part
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import KeyedTable, Table
from riskloom.sources.tables import read_stream
from riskloom.store import ServiceStore
from riskloom.streaming.runner import for_each_batch


def stream_label_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert label submissions and corrections as they arrive.

    The output directory is a `ServiceStore`. ``ground_truth_labels`` holds the latest verified label
    per assessment, and ``refused_labels`` holds rejected feedback. The merge is idempotent and
    order-independent, so the stream is stateless.
    """
    store = ServiceStore(spark, data_dir, output_dir)
    feedback_df = read_stream(spark, data_dir, "label_feedback")
    checkpoint_dir = store.folder / "checkpoints/labels"
    for_each_batch(
        feedback_df,
        lambda batch_df, _: store.merge_feedback(batch_df),
        checkpoint_dir,
        interval,
    )
    return store.labels.read().drop("label_id", "outcome")


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    within_days: int = 90,
) -> DataFrame:
    """Left join assessments to labels verified in the next ``within_days`` days, writing ``label_pairs``.

    An unmatched assessment is emitted immediately with a null label, and that row is retracted on the
    first match. Both streams are persisted in ``label_arrivals`` because a state store would be slow
    with months of assessments and would send all feedback for an assessment to a single task.
    """
    output = resolve_output_dir(spark, output_dir)
    arrivals_table = Table(output / "label_arrivals")
    pairs_table = KeyedTable(
        output / "label_pairs", ["assessment_id", "feedback_id"], assessment_part()
    )

    def upsert_batch(batch_df: DataFrame, commit: int) -> None:
        arrivals_table.append(batch_df, commit)
        incoming_df = arrivals_table.read_commit(commit)
        existing_df = arrivals_table.read_before(commit)
        pairs_table.upsert(
            compute_label_pair_changes(incoming_df, existing_df, within_days), commit
        )

    events_df = union_assessments_and_feedback(
        read_stream(spark, data_dir, "assessment_history"),
        read_stream(spark, data_dir, "label_feedback"),
    )
    for_each_batch(
        events_df, upsert_batch, output / "checkpoints/label_pairs", interval
    )
    return pairs_table.read()
