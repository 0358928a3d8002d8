"""Incremental join of assessments to later outcome submissions, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from riskloom.functions.periods import DAY, at_micros
from riskloom.operators.labels import is_well_formed
from riskloom.sources.outputs import TOMBSTONE_COLUMN

_ASSESSMENT_COLUMNS = ("patient_id", "created_at", "risk_probability")
_LABEL_COLUMNS = ("verified_diabetes_label", "verified_at")


def union_assessments_and_feedback(
    history: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Union assessments with well-formed submissions; only submissions have a ``feedback_id``."""
    submissions = feedback.filter(is_well_formed()).select(
        "assessment_id", "feedback_id", *_LABEL_COLUMNS
    )
    return history.select("assessment_id", *_ASSESSMENT_COLUMNS).unionByName(
        submissions, allowMissingColumns=True
    )


def compute_label_pair_changes(
    batch: DataFrame, existing: DataFrame, within_days: int
) -> DataFrame:
    """Return the pairs added by ``batch``, plus tombstones for the unlabelled rows they replace.

    Only ``existing`` rows within ``within_days`` of the batch's time range are read, using a
    predicate that can be pushed down to Parquet.
    """
    max_delay = within_days * DAY
    created = unix_micros("created_at")
    verified = unix_micros("verified_at")
    bounds = batch.agg(
        F.min(verified) - max_delay,
        F.max(verified),
        F.min(created),
        F.max(created) + max_delay,
    )
    created_from, created_to, verified_from, verified_to = map(
        at_micros, bounds.first()
    )

    def join_labels(assessments: DataFrame, submissions: DataFrame) -> DataFrame:
        joined = assessments.select("assessment_id", *_ASSESSMENT_COLUMNS).join(
            submissions.select("assessment_id", "feedback_id", *_LABEL_COLUMNS),
            "assessment_id",
        )
        return joined.filter((verified - created).between(0, max_delay))

    assessments = batch.filter(isnull("feedback_id"))
    submissions = batch.filter(isnotnull("feedback_id"))
    existing_submissions = existing.filter(
        col("verified_at").between(verified_from, verified_to)
    )
    new_assessment_pairs = join_labels(
        assessments, submissions.unionByName(existing_submissions)
    )
    late_label_pairs = join_labels(
        existing.filter(col("created_at").between(created_from, created_to)),
        submissions,
    )

    # Each match emits the labelled pair and a tombstone for the assessment's unlabelled row.
    masked_cols = {
        name: when(~col(TOMBSTONE_COLUMN), col(name))
        for name in ("feedback_id", *_LABEL_COLUMNS)
    }
    matches = new_assessment_pairs.unionByName(late_label_pairs).withColumn(
        TOMBSTONE_COLUMN, explode(lit([False, True]))
    )
    changes = matches.withColumns(masked_cols).unionByName(
        assessments.withColumn(TOMBSTONE_COLUMN, lit(False))
    )
    return changes.groupBy(
        "assessment_id", "feedback_id", *_ASSESSMENT_COLUMNS, *_LABEL_COLUMNS
    ).agg(F.max(TOMBSTONE_COLUMN).alias(TOMBSTONE_COLUMN))
