"""Data quality checks for a cohort. Each takes one or two scans, regardless of the number of columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from riskloom.domain import (
    CATEGORIES,
    FLAGS,
    MEASUREMENT_RANGES,
    OUTCOME,
    PROFILE_FIELDS,
    RECORD_FIELDS,
)
from riskloom.functions.scalars import any_of, percent, struct_of
from riskloom.functions.validity import invalid_record, is_missing, violates_domain
from riskloom.operators.splitting import deduplicate
from riskloom.staging import checkpoint_rows

INFANT_AGE = 1.0


def missing_values(cohort: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    column_stats = (
        struct_of(column_name=field, missing_values=count_if(is_missing(field)))
        for field in RECORD_FIELDS
    )
    counts = cohort.agg(
        array(*column_stats).alias("columns"), count("*").alias("total_records")
    )
    missing = col("missing_values")
    return counts.select(inline("columns"), "total_records").withColumns(
        {"missing_pct": percent(missing, col("total_records")), "passed": missing == 0}
    )


def find_out_of_range_values(cohort: DataFrame, max_examples: int = 3) -> DataFrame:
    """Return each measurement's allowed range, violation count and first few out-of-range values."""
    column_stats = (
        struct_of(
            column_name=field,
            min_allowed=low,
            max_allowed=high,
            violations=count_if(violates_domain(field)),
        )
        for field, (low, high) in MEASUREMENT_RANGES.items()
    )
    counts = cohort.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    # Spark pushes the row number limit down into each task before the shuffle.
    row_num = row_number().over(Window.partitionBy("column_name").orderBy("record_id"))
    ranked = _find_violations(cohort, MEASUREMENT_RANGES, "double").withColumn(
        "place", row_num
    )
    sorted_values = sort_array(collect_list(struct("place", "value")))
    examples_by_column = ranked.filter(col("place") <= max_examples).groupBy(
        "column_name"
    )
    examples = examples_by_column.agg(sorted_values["value"].alias("first_values"))
    return counts.join(examples, "column_name", "left").withColumns(
        {
            "first_values": coalesce("first_values", array()),
            "passed": col("violations") == 0,
        }
    )


def count_invalid_values(cohort: DataFrame) -> DataFrame:
    """Count the occurrences of each invalid category or flag value."""
    violations = _find_violations(cohort, [*CATEGORIES, *FLAGS], "string")
    return violations.groupBy("column_name", col("value").alias("bad_value")).agg(
        count("*").alias("records"), F.min("record_id").alias("first_record_id")
    )


def compute_category_distribution(cohort: DataFrame) -> DataFrame:
    """Return the count and percentage of each category and outcome value, plus balanced class weights."""
    unpivoted = _unpivot(cohort, [*CATEGORIES, OUTCOME], "string")
    counts = checkpoint_rows(
        unpivoted.groupBy("column_name", col("value").alias("category")).agg(
            count("*").alias("records")
        )
    )
    records = col("records")
    is_outcome = col("column_name") == OUTCOME
    is_class = is_outcome & col("category").isin("0", "1")
    totals = counts.filter(is_outcome).agg(
        F.sum(records), F.sum(when(is_class, records))
    )
    total_count, labelled_count = totals.first()
    return counts.filter(isnotnull("category")).withColumns(
        {
            "pct": percent(records, lit(total_count)),
            "class_weight": when(is_class, lit(labelled_count) / (2 * records)),
        }
    )


def find_conflicting_profiles(cohort: DataFrame) -> DataFrame:
    """Return the complete profiles that occur with more than one outcome."""
    outcome = col(OUTCOME)
    profiles = (
        cohort.filter(_is_complete())
        .groupBy(*PROFILE_FIELDS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            count("*").alias("records"),
            count_if(outcome == 1).alias("positives"),
            count_if(outcome == 0).alias("negatives"),
            _outcomes_differ().alias("conflicting"),
        )
    )
    return profiles.filter("conflicting").select(
        "first_record_id", *PROFILE_FIELDS, "records", "positives", "negatives"
    )


def audit_summary(cohort: DataFrame) -> DataFrame:
    """Summarise validity, duplicates, infants, conflicts, sparse groups and class balance in one row."""
    conditions = {
        "total_records": lit(True),
        "invalid_records": invalid_record(),
        "infant_records": col("age") < INFANT_AGE,
        "other_gender_records": col("gender") == "Other",
        "no_info_records": col("smoking_history") == "No Info",
        "negatives": col(OUTCOME) == 0,
        "positives": col(OUTCOME) == 1,
    }
    copies = col("copies")
    totals = (
        _distinct_with_conflicts(cohort)
        .agg(
            *(
                F.sum(when(condition, copies)).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum(when(copies > 1, copies - 1)).alias("duplicate_records"),
            count("conflict_rows").alias("conflict_groups"),
            F.sum("conflict_rows").alias("conflict_rows"),
        )
        .fillna(0)
    )

    def with_percentage(count_col: str, pct_col: str) -> tuple[str, Column]:
        return count_col, percent(col(count_col), col("total_records")).alias(pct_col)

    return totals.select(
        "total_records",
        "invalid_records",
        when(col("invalid_records") == 0, "PASSED")
        .otherwise("FAILED")
        .alias("validation_status"),
        *with_percentage("duplicate_records", "duplicate_pct"),
        *with_percentage("infant_records", "infant_pct"),
        "conflict_groups",
        "conflict_rows",
        *with_percentage("other_gender_records", "other_gender_pct"),
        *with_percentage("no_info_records", "no_info_pct"),
        *with_percentage("negatives", "negative_pct"),
        *with_percentage("positives", "positive_pct"),
        (col("negatives") / greatest("positives", lit(1))).alias("imbalance_ratio"),
    )


def _distinct_with_conflicts(cohort: DataFrame) -> DataFrame:
    """Return the distinct records with their ``copies`` and per-profile conflict counts.

    Every profile gets a negative-outcome row, with zero copies if necessary. That row holds the
    profile's ``conflict_rows``, which is null unless its outcomes conflict.

    Negative records make up most of a screening cohort and are duplicates whenever their profiles
    match. They are therefore deduplicated in the same shuffle that compares outcomes, and only the
    remaining records need a separate shuffle first.
    """
    is_negative = col(OUTCOME).eqNullSafe(0)
    non_negatives = deduplicate(cohort.filter(~is_negative))
    profiles = deduplicate(
        cohort.filter(is_negative)
        .select("record_id", *RECORD_FIELDS, lit(1).alias("copies"))
        .unionByName(non_negatives),
        PROFILE_FIELDS,
        negatives=count_if(is_negative),
        conflict_rows=when(_is_complete() & _outcomes_differ(), F.sum("copies")),
    )
    negatives = profiles.withColumns(
        {OUTCOME: lit(0), "copies": col("negatives")}
    ).drop("negatives")
    return negatives.unionByName(non_negatives, allowMissingColumns=True)


def _unpivot(cohort: DataFrame, fields: Iterable[str], value_type: str) -> DataFrame:
    field_structs = (
        struct_of(
            column_name=f, value=col(f).cast(value_type), violates=violates_domain(f)
        )
        for f in fields
    )
    return cohort.select("record_id", inline(array(*field_structs)))


def _find_violations(
    cohort: DataFrame, fields: Iterable[str], value_type: str
) -> DataFrame:
    invalid_rows = cohort.filter(any_of(map(violates_domain, fields)))
    return _unpivot(invalid_rows, fields, value_type).filter("violates")


def _is_complete() -> Column:
    return ~any_of(map(is_missing, PROFILE_FIELDS))


def _outcomes_differ() -> Column:
    return F.min(OUTCOME) != F.max(OUTCOME)
