"""Data quality audits of the labelled cohort, run before training."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import (
    CATEGORIES,
    FLAGS,
    MEASUREMENT_RANGES,
    OUTCOME,
    RECORD_FIELDS,
)
from riskloom.operators import audit
from riskloom.operators.distributions import value_counts
from riskloom.operators.quantiles import describe_values
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import Report
from riskloom.sources.tables import read_validated_table, read_table, read_valid_records
from riskloom.staging import checkpoint_rows

_REPORT_SECTIONS = {
    "records": ("total_records", "invalid_records"),
    "duplicates": ("duplicate_records", "duplicate_pct"),
    "infants": ("infant_records", "infant_pct"),
    "label_conflicts": ("conflict_groups", "conflict_rows"),
    "sparse_groups": (
        "other_gender_records",
        "other_gender_pct",
        "no_info_records",
        "no_info_pct",
    ),
    "class_balance": (
        "negatives",
        "negative_pct",
        "positives",
        "positive_pct",
        "imbalance_ratio",
    ),
}


def audit_cohort_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a single-row summary of whether the cohort is suitable for training.

    Covers invalid and duplicate records, infants, label conflicts, underrepresented groups and class
    balance. A schema mismatch fails the job. The findings and validation rules are written to
    ``reports/audit``.
    """
    summary_df = checkpoint_rows(
        audit.audit_summary(read_validated_table(spark, data_dir, "cohort"))
    )
    (summary_row,) = summary_df.collect()
    rules = {
        "required_columns": RECORD_FIELDS,
        "ranges": MEASUREMENT_RANGES,
        "categories": CATEGORIES,
        "flags": FLAGS,
    }
    findings = {
        section: {name: summary_row[name] for name in names}
        for section, names in _REPORT_SECTIONS.items()
    }
    Report(resolve_output_dir(spark, output_dir), "audit").write(
        {
            "validation_status": summary_row["validation_status"],
            "rules": rules,
            "findings": findings,
        }
    )
    return summary_df


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the cohort, since the models do not accept them.

    Returns one row per column with its count of nulls and NaNs. Blank strings are not treated as missing.
    """
    return audit.missing_values(read_table(spark, data_dir, "cohort"))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range measurements, which indicate unit or data entry errors.

    Returns one row per measurement with its bounds, the violation count, and sample values from the
    three earliest violating records.
    """
    return audit.find_out_of_range_values(read_table(spark, data_dir, "cohort"))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown categories and flags other than 0 or 1, so that their source can be traced.

    Returns one row per column and invalid value with its count and first record ID. Strings are
    compared exactly, so values that differ in case or whitespace are distinct.
    """
    return audit.count_invalid_values(read_table(spark, data_dir, "cohort"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical profiles with conflicting labels, which no model can separate.

    Returns one row per conflicting profile with record counts by outcome. Incomplete profiles are excluded.
    """
    return audit.find_conflicting_profiles(read_table(spark, data_dir, "cohort"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's distribution by gender, smoking history and outcome.

    Returns one row per column and value with its count and percentage. The two outcome classes also
    include a balanced class weight for training.
    """
    return audit.compute_category_distribution(read_table(spark, data_dir, "cohort"))


def measurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the measurements by outcome for the data card.

    Returns one row per measurement and outcome with the range, exact quartiles, mean and standard
    deviation over all valid records. A high ``mode_share`` suggests a form's default value.
    """
    counts_df = value_counts(
        read_valid_records(spark, data_dir), MEASUREMENT_RANGES, [OUTCOME]
    )
    return describe_values(counts_df, ["feature", OUTCOME])
