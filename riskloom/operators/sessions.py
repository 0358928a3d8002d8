"""Sessionisation of patient visits, using partial aggregates that can be merged in any order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    unix_micros,
)

from riskloom.functions.periods import MINUTE, at_micros, period_start
from riskloom.functions.scalars import null_to_false
from riskloom.sources.outputs import TOMBSTONE_COLUMN

SESSION_GAP = 30 * MINUTE
SESSION_KEY = ("patient_id", "session_start")


def visit_aggregates() -> list[Column]:
    """Return aggregate expressions for ``visits``, ``max_score``, and the ``first`` and ``last`` assessment."""
    visit = struct("created_at", "assessment_id", "risk_score", "risk_category")
    return [
        count("*").alias("visits"),
        F.max("risk_score").alias("max_score"),
        F.min(visit).alias("first"),
        F.max(visit).alias("last"),
    ]


def build_partial_sessions(assessments: DataFrame) -> DataFrame:
    """Aggregate assessments into partial sessions with a null ``session_start``.

    A patient's assessments in one tumbling window of length ``SESSION_GAP`` always share a session,
    so they are pre-aggregated before the shuffle. Even a heavily skewed patient id produces at most
    48 partial sessions per day.
    """
    grouped = assessments.groupBy(
        "patient_id", period_start("created_at", SESSION_GAP).alias("_period")
    )
    partial_sessions = grouped.agg(*visit_aggregates()).drop("_period")
    return partial_sessions.withColumn("session_start", lit(None).cast("timestamp"))


def extendable_session_filter(partial_sessions: DataFrame) -> Column:
    """Return a filter for stored sessions that end late enough for a new partial session to extend them.

    A session's end time never decreases, so the filter also matches its later versions.
    """
    (cutoff_micros,) = partial_sessions.agg(
        F.min(unix_micros("first.created_at")) - SESSION_GAP
    ).first()
    return col("last.created_at") >= at_micros(cutoff_micros)


def compute_session_changes(sessions: DataFrame) -> DataFrame:
    """Merge new partial sessions with the same patients' stored sessions.

    ``sessions`` is the union of the `build_partial_sessions` output and those stored sessions.
    The result contains new or updated sessions, plus tombstones for the sessions merged into them.
    """
    start = unix_micros("first.created_at")
    end = unix_micros("last.created_at")
    patient_window = Window.partitionBy("patient_id").orderBy("first")
    max_previous_end = F.max(end).over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "_opens", null_to_false(start - max_previous_end > SESSION_GAP)
    )
    numbered = flagged.withColumn(
        "_session_no", count_if("_opens").over(patient_window)
    )
    merged = numbered.groupBy("patient_id", "_session_no").agg(
        F.sum("visits").alias("visits"),
        F.max("max_score").alias("max_score"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        collect_list("session_start").alias("_former_starts"),
        bool_or(isnull("session_start")).alias("_changed"),
    )
    session_starts = explode(array_union(array("first.created_at"), "_former_starts"))
    changes = merged.filter("_changed").select(
        "patient_id",
        session_starts.alias("session_start"),
        "visits",
        "max_score",
        "first",
        "last",
    )
    return changes.withColumn(
        TOMBSTONE_COLUMN, col("session_start") != col("first.created_at")
    )
