"""Validation predicates and error codes for profile fields."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnull

from riskloom.domain import (
    CATEGORIES,
    FLAGS,
    MEASUREMENT_RANGES,
    PROFILE_FIELDS,
    RECORD_FIELDS,
)
from riskloom.functions.reuse import reused
from riskloom.functions.scalars import (
    all_matches,
    all_of,
    first_match,
    null_to_false,
    struct_of,
)


@reused
def is_missing(field: str) -> Column:
    """Check whether the field is null or, for a measurement, NaN."""
    return (
        isnull(field) | isnan(field) if field in MEASUREMENT_RANGES else isnull(field)
    )


@reused
def in_domain(field: str) -> Column:
    """Check whether the field has an allowed value. Evaluates to null for null input."""
    if field in MEASUREMENT_RANGES:
        return col(field).between(*MEASUREMENT_RANGES[field])
    return col(field).isin(*CATEGORIES.get(field, (0, 1)))


@reused
def violates_domain(field: str) -> Column:
    """Check whether the field has a non-missing value that is not allowed."""
    return ~is_missing(field) & ~in_domain(field)


@reused
def valid_profile() -> Column:
    """Match rows whose eight profile fields are all valid. Supports Parquet predicate pushdown."""
    return all_of(map(in_domain, PROFILE_FIELDS))


@reused
def valid_record() -> Column:
    """Match rows with a valid profile and an outcome of 0 or 1."""
    return all_of(map(in_domain, RECORD_FIELDS))


def invalid_record() -> Column:
    """Match all rows that `valid_record` filters out, including those with nulls."""
    return ~null_to_false(valid_record())


def cast_to_storage_type(field: str) -> Column:
    """Cast a valid value to its storage type, since flags are read from text sources as doubles."""
    return col(field).cast("int") if field in FLAGS else col(field)


@reused
def field_error(field: str, nan_means: str = "missing") -> Column:
    """Return the field's validation error code, or null if it is valid."""
    cases = [(isnull(field), "missing")]
    if field in MEASUREMENT_RANGES:
        cases += [(isnan(field), nan_means), (~in_domain(field), "out_of_range")]
    else:
        cases += [(~in_domain(field), "not_allowed")]
    return first_match(cases)


def error_list(errors: Mapping[str, Column]) -> Column:
    """Build an array of (field_name, error_type) structs from the non-null errors."""
    return all_matches(
        (error.isNotNull(), struct_of(field_name=name, error_type=error))
        for name, error in errors.items()
    )


def field_errors(fields: Iterable[str]) -> dict[str, Column]:
    """Map each field to its `field_error` expression, for use with `error_list`."""
    return {field: field_error(field) for field in fields}
