"""Streaming jobs for the assessment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, window

from riskloom.functions.periods import month_number, utc_day
from riskloom.functions.risk import TIERS
from riskloom.operators.sessions import (
    SESSION_KEY,
    compute_session_changes,
    build_partial_sessions,
    visit_aggregates,
    extendable_session_filter,
)
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import KeyedTable
from riskloom.sources.tables import read_stream
from riskloom.staging import checkpoint_and_count
from riskloom.streaming.runner import for_each_batch, upsert_stream


def stream_tier_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count assessments by risk tier and model version for a live dashboard.

    ``tier_counts`` has one row per minute and model version. Late-arriving assessments are counted
    in their event-time window.
    """
    output = resolve_output_dir(spark, output_dir)
    assessments_df = read_stream(spark, data_dir, "assessment_history")
    tier_conditions = {
        f"{tier.lower()}_count": col("risk_category") == tier for tier in TIERS
    }
    windowed_df = assessments_df.groupBy(
        window("created_at", "1 minute"), "model_version"
    ).agg(
        count("*").alias("predictions"),
        (count("*") / 60).alias("prediction_rate"),
        *(
            count_if(condition).alias(name)
            for name, condition in tier_conditions.items()
        ),
        avg("risk_score").alias("mean_score"),
    )
    counts_df = windowed_df.select(col("window.start").alias("minute_start"), "*").drop(
        "window"
    )
    table = KeyedTable(
        output / "tier_counts",
        ["minute_start", "model_version"],
        month_number(utc_day("minute_start")),
    )
    return upsert_stream(counts_df, table, output / "checkpoints/tier_counts", interval)


def stream_patient_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a per-patient summary so that consumers do not need to scan the full history.

    ``patient_state`` has one row per patient with the visit count, maximum score, and first and last
    assessment by event time. The state is a plain aggregate, so rows with the same ID are partially
    aggregated in each task before the shuffle.
    """
    output = resolve_output_dir(spark, output_dir)
    assessments_df = read_stream(spark, data_dir, "assessment_history")
    patient_state_df = (
        assessments_df.groupBy("patient_id")
        .agg(*visit_aggregates())
        .select(
            "patient_id",
            "visits",
            "max_score",
            col("first.created_at").alias("first_seen"),
            col("first.risk_score").alias("first_score"),
            col("last.created_at").alias("last_seen"),
            col("last.risk_score").alias("last_score"),
            col("last.risk_category").alias("last_category"),
            col("last.assessment_id").alias("last_assessment_id"),
        )
    )
    table = KeyedTable(output / "patient_state", ["patient_id"])
    return upsert_stream(
        patient_state_df, table, output / "checkpoints/patient_state", interval
    )


def stream_patient_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each patient's assessments so that a session represents one real visit.

    ``sessions`` has one row per session; a gap of over 30 minutes starts a new one. State is kept in
    the output table because Spark's session windows are finalized at the watermark. This lets
    arbitrarily late assessments extend a session or merge two.
    """
    output = resolve_output_dir(spark, output_dir)
    sessions_table = KeyedTable(output / "sessions", SESSION_KEY)

    def upsert_batch(batch_df: DataFrame, commit: int) -> None:
        partial_sessions_df = build_partial_sessions(batch_df)
        if sessions_table.exists():
            incoming = checkpoint_and_count(partial_sessions_df)
            partial_sessions_df = incoming.rows.unionByName(
                sessions_table.lookup(
                    incoming,
                    "patient_id",
                    within=extendable_session_filter(incoming.rows),
                )
            )
        sessions_table.upsert(compute_session_changes(partial_sessions_df), commit)

    assessments_df = read_stream(spark, data_dir, "assessment_history")
    events_df = assessments_df.select(
        "patient_id", "created_at", "assessment_id", "risk_score", "risk_category"
    )
    for_each_batch(events_df, upsert_batch, output / "checkpoints/sessions", interval)
    return sessions_table.read().select(
        *SESSION_KEY,
        col("last.created_at").alias("session_end"),
        col("visits").alias("assessments"),
        col("first.risk_score").alias("first_score"),
        col("last.risk_score").alias("last_score"),
        "max_score",
    )
