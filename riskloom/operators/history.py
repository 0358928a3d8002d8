"""Ordered queries over the assessment history, which may be heavily skewed by a shared patient id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, isnull, lit, unix_micros

from riskloom.functions.periods import HOUR, at_micros, floor_micros
from riskloom.functions.scalars import null_to_false
from riskloom.operators.running import (
    earliest,
    group_sum,
    previous,
    row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)
from riskloom.staging import Counted, checkpoint_rows

MAX_PAGE_SIZE = 500


def number_visits(
    history: Counted, ties: Sequence[str] = ("assessment_id",)
) -> DataFrame:
    """Add ``visit_no`` and ``total_records`` per patient; the ``ties`` columns break timestamp ties."""
    measures = {"visit_no": row_number(), "total_records": group_sum(lit(1))}
    return with_running_aggregates(
        history, ["patient_id"], [unix_micros("created_at"), *ties], **measures
    )


def with_risk_trend(history: Counted) -> DataFrame:
    """Add columns comparing each assessment with the patient's earlier assessments."""
    score = col("risk_score")
    tier = col("risk_category")
    visits = with_running_aggregates(
        history,
        ["patient_id"],
        _chronological_order(),
        visit_no=row_number(),
        first_score=earliest(score),
        previous_score=previous(score),
        previous_category=previous(tier),
        peak_score=running_max(score),
    )
    return visits.withColumns(
        {
            "change_from_previous": score - col("previous_score"),
            "change_from_first": score - col("first_score"),
            "tier_changed": null_to_false(tier != col("previous_category")),
        }
    )


def paginate_history(history: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page of the history, newest first, with ``row_no`` and ``total_records``.

    Hourly row counts identify the hours that overlap the page. Only rows in those hours are read
    and numbered, so a page at a large offset costs no more than the first page.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"The limit must lie in 1..{MAX_PAGE_SIZE}, got {limit}")
    if offset < 0:
        raise ValueError(f"The offset must not be negative, got {offset}")
    count = col("count")
    cumulative_count = col("through")
    hourly_counts = history.groupBy(
        floor_micros(unix_micros("created_at"), HOUR).alias("hour")
    ).count()
    hours = with_running_aggregates(
        hourly_counts,
        [],
        [-col("hour")],
        through=running_sum(count),
        total=group_sum(count),
    )
    page_hours = hours.filter(
        (cumulative_count > offset) & (cumulative_count - count < offset + limit)
    )
    start_micros, end_micros, skipped_count, row_count, total_count = page_hours.agg(
        F.min("hour"),
        F.max("hour") + HOUR - 1,
        F.min(cumulative_count - count),
        F.sum(count),
        F.max("total"),
    ).first()

    candidates = history.filter(
        col("created_at").between(at_micros(start_micros), at_micros(end_micros))
    )
    newest_first = [bitwise_not(column) for column in _chronological_order()]
    numbered = with_running_aggregates(
        Counted(candidates, row_count or 0), [], newest_first, row_no=row_number()
    )
    globally_numbered = numbered.withColumns(
        {
            "row_no": col("row_no") + skipped_count,
            "total_records": lit(total_count).cast("bigint"),
        }
    )
    return checkpoint_rows(
        globally_numbered.filter(col("row_no").between(offset + 1, offset + limit))
    )


def labelled_assessments(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Join assessments to verified outcomes, with the outcome as ``label`` and the served risk as ``score``."""
    label = col("verified_diabetes_label")
    outcomes = labels.filter(label.isin(0, 1)).select(
        "assessment_id", label.alias("label"), "verified_at"
    )
    predictions = history.withColumnRenamed("risk_probability", "score")
    return predictions.filter(col("score").between(0.0, 1.0)).join(
        outcomes, "assessment_id"
    )


def fill_missing_ids(
    source: DataFrame | Counted, id_col: str, last_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``id_col`` with sequential ids starting after ``last_id``."""
    numbered = with_running_aggregates(
        source, [], order_by, _new_no=running_sum(isnull(id_col).cast("int"))
    )
    return numbered.withColumn(id_col, coalesce(id_col, col("_new_no") + last_id)).drop(
        "_new_no"
    )


def _chronological_order() -> list[Column]:
    return [unix_micros("created_at"), col("assessment_id")]
