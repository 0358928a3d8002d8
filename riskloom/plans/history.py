"""Jobs for the assessment history and its ground truth labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct

from riskloom.functions.risk import risk_score, risk_tier
from riskloom.functions.scalars import null_to_false
from riskloom.functions.validity import valid_profile
from riskloom.models.registry import load_champion
from riskloom.models.scoring import with_served_risk
from riskloom.operators.history import with_risk_trend, paginate_history, number_visits
from riskloom.operators.labels import refused_submissions
from riskloom.sources.json_documents import (
    validated_profile_columns,
    with_json_profile,
    with_valid_profile,
)
from riskloom.sources.tables import read_table, spread
from riskloom.staging import count_table
from riskloom.store import ServiceStore


def patient_history(
    spark: SparkSession, data_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return each patient's assessments, numbered chronologically and joined to any verified labels.

    Returns one row per assessment with its visit number and the patient's assessment count. If
    ``patient_id`` is set, only that patient's rows are read.
    """
    history = _read_history(spark, data_dir)
    if patient_id is not None:
        history = history.filter(col("patient_id") == patient_id)
    labels = read_table(spark, data_dir, "ground_truth_labels").drop(
        "label_id", "patient_id"
    )
    return number_visits(count_table(history)).join(labels, "assessment_id", "left")


def history_page(
    spark: SparkSession, data_dir: str, offset: int = 0, limit: int = 100
) -> DataFrame:
    """Return one page of the assessment history for display, paginated newest first.

    Skips ``offset`` rows and returns up to ``limit`` rows, each with its row number, any verified label
    and the total row count. Pages never overlap or leave gaps.
    """
    page = paginate_history(
        _read_history(spark, data_dir).drop("input_features"), offset, limit
    )
    labels = read_table(spark, data_dir, "ground_truth_labels").drop("patient_id")
    # A page has at most 500 rows, so broadcast it to avoid shuffling the labels.
    page_labels = labels.join(broadcast(page), "assessment_id", "left_semi")
    return page.join(broadcast(page_labels), "assessment_id", "left").select(
        "assessment_id",
        "row_no",
        "patient_id",
        "created_at",
        "risk_probability",
        "risk_score",
        "risk_category",
        "model_version",
        "verified_diabetes_label",
        "verified_at",
        "total_records",
    )


def risk_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's risk trend across visits.

    Returns one row per assessment with the score change from the previous and first visits, the
    running maximum and whether the tier changed.
    """
    return with_risk_trend(count_table(_read_history(spark, data_dir))).select(
        "assessment_id",
        "patient_id",
        "visit_no",
        "risk_score",
        "change_from_previous",
        "previous_category",
        "change_from_first",
        "peak_score",
        "tier_changed",
    )


def assessment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored JSON inputs into typed columns.

    Returns one row per assessment. Missing or invalid fields are set to null without affecting the
    other fields.
    """
    return with_json_profile(
        spread(_read_history(spark, data_dir)), "input_features"
    ).select(
        "assessment_id",
        *(column.alias(field) for field, column in validated_profile_columns().items()),
        null_to_false(valid_profile()).alias("is_valid"),
    )


def rescore_history_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore past assessments with the champion model and summarize risk tier migration.

    Returns assessment and patient counts per stored model version, old tier and new tier. The history
    table is not modified.
    """
    profiles = with_valid_profile(
        spread(_read_history(spark, data_dir)), "input_features"
    )
    scored = with_served_risk(profiles, load_champion(spark, data_dir))
    transitions = scored.withColumn(
        "new_score", risk_score(col("served_risk"))
    ).groupBy(
        "model_version",
        col("risk_category").alias("old_category"),
        risk_tier(col("new_score")).alias("new_category"),
    )
    transition_stats = transitions.agg(
        count("*").alias("assessments"),
        count_distinct("patient_id").alias("patients"),
        avg("risk_score").alias("mean_old_score"),
        avg("new_score").alias("mean_new_score"),
    )
    old_tier_total = F.sum("assessments").over(
        Window.partitionBy("model_version", "old_category")
    )
    return transition_stats.withColumn("share", col("assessments") / old_tier_total)


def label_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert label submissions and corrections into the ground truth labels.

    Returns the latest label for each labelled assessment and whether it was kept, updated or inserted.
    The output directory is a service store: merged labels are written to ``ground_truth_labels`` and
    rejected submissions to ``refused_labels``. The merge is idempotent.
    """
    store = ServiceStore(spark, data_dir, output_dir)
    store.merge_feedback(read_table(spark, data_dir, "label_feedback"))
    return store.labels.read().drop("feedback_id")


def rejected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected label submissions with the rejection reason, so clinics can resubmit them.

    Returns one row per distinct submission with a missing assessment ID, a label that is not 0 or 1,
    or an unknown assessment ID.
    """
    feedback = read_table(spark, data_dir, "label_feedback").drop("notes")
    return refused_submissions(feedback, _read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessment_history")
