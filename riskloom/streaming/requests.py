"""Streaming jobs for scoring and what-if requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from riskloom.domain import PROFILE_FIELDS
from riskloom.functions.periods import month_number, utc_day
from riskloom.models.registry import load_champion
from riskloom.operators import drift, whatif
from riskloom.operators.distributions import Comparison, value_counts
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.json_documents import with_valid_profile
from riskloom.sources.outputs import KeyedTable, Table
from riskloom.sources.tables import read_stream, read_valid_records, spread
from riskloom.staging import key_range_filter, checkpoint_rows, checkpoint_and_count
from riskloom.store import ServiceStore
from riskloom.streaming.runner import for_each_batch


def stream_dedup_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate requests for downstream jobs, no matter how late the queue redelivers them.

    Writes one unmodified row per request id to ``requests``, including invalid requests.
    """
    output = resolve_output_dir(spark, output_dir)
    table = Table(output / "requests")
    requests = _read_deduplicated_requests(spark, data_dir)
    for_each_batch(requests, table.append, output / "checkpoints/requests", interval)
    return table.read()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score requests as they arrive, using the champion model loaded at stream start.

    The output directory is a service store. Each request is written exactly once, either to
    ``assessment_history`` with a stable assessment id or to ``quarantine`` with its field errors.
    The store deduplicates redelivered requests. Returns the assessments created from requests.
    """
    store = ServiceStore(spark, data_dir, output_dir)
    champion = load_champion(spark, store.path)
    requests = read_stream(spark, data_dir, "predict_requests")
    checkpoint = store.folder / "checkpoints/assessments"
    for_each_batch(
        requests,
        lambda batch_df, _: store.serve(spread(batch_df), champion),
        checkpoint,
        interval,
    )
    return (
        store.history.read()
        .filter(isnotnull("request_id"))
        .select(
            "request_id",
            "created_at",
            "given_patient_id",
            "patient_id",
            "prediction",
            "risk_probability",
            "risk_score",
            "risk_category",
            "model_version",
        )
    )


def stream_whatif_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Answer what-if requests as they arrive, using the champion model loaded at stream start.

    Writes one row per request to ``live_whatif_answers``. The rows match the output of
    `answer_whatif_requests`, so patients do not have to wait for the batch job.
    """
    champion = load_champion(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    answers_table = Table(output / "live_whatif_answers")

    def write_batch(batch_df: DataFrame, commit: int) -> None:
        answers_table.append(
            whatif.build_responses(checkpoint_rows(batch_df), champion), commit
        )

    requests = _read_deduplicated_requests(spark, data_dir, "whatif_requests")
    for_each_batch(
        requests, write_batch, output / "checkpoints/live_whatif_answers", interval
    )
    return answers_table.read().drop(*whatif.RESPONSE_DETAIL_COLUMNS)


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise a same-day alert when incoming requests drift from the baseline cohort.

    ``daily_drift`` holds one row per day and profile field. Each micro-batch adds its value counts to
    ``daily_value_counts``, and drift scores are recomputed only for the affected days.
    """
    output = resolve_output_dir(spark, output_dir)
    day_key = ["day_start"]
    baseline = checkpoint_rows(
        value_counts(read_valid_records(spark, data_dir), PROFILE_FIELDS)
    )
    count_keys = [*day_key, "feature", "value"]
    month = month_number(col("day_start"))
    counts_table = KeyedTable(output / "daily_value_counts", count_keys, month)
    drift_table = KeyedTable(output / "daily_drift", [*day_key, "feature"], month)

    def write_batch(batch_df: DataFrame, commit: int) -> None:
        partial_counts = value_counts(batch_df, PROFILE_FIELDS, day_key)
        if counts_table.exists():
            updates = checkpoint_and_count(partial_counts)
            partial_counts = updates.rows.unionByName(
                counts_table.lookup(
                    updates, *day_key, within=key_range_filter(updates, *day_key)
                )
            )
        counts_table.upsert(
            partial_counts.groupBy(*count_keys).agg(F.sum("records").alias("records")),
            commit,
        )
        drift_scores = drift.by_field_kind(
            Comparison(baseline, counts_table.read_commit(commit), day_key)
        )
        alerts = drift.with_drift_share(drift_scores, day_key).withColumnRenamed(
            "dataset_drift", "alert"
        )
        drift_table.upsert(
            alerts.select(
                *day_key, "feature", "current_rows", "score", "drifted", "alert"
            ),
            commit,
        )

    valid_requests = with_valid_profile(
        _read_deduplicated_requests(spark, data_dir), "body"
    )
    daily_profiles = valid_requests.select(
        utc_day("received_at").alias("day_start"), *PROFILE_FIELDS
    )
    for_each_batch(
        daily_profiles, write_batch, output / "checkpoints/daily_drift", interval
    )
    return drift_table.read()


def _read_deduplicated_requests(
    spark: SparkSession, data_dir: str, table: str = "predict_requests"
) -> DataFrame:
    return read_stream(spark, data_dir, table).dropDuplicates(["request_id"])
