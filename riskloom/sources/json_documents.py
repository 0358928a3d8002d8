"""Strict JSON parsing against declared schemas, and JSON serialization of patient profiles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)

from riskloom.domain import (
    CATEGORIES,
    MEASUREMENT_RANGES,
    PROFILE_FIELDS,
    get_serialized_name,
)
from riskloom.functions.reuse import reused
from riskloom.functions.scalars import PLAIN_DECIMAL, struct_of
from riskloom.functions.validity import (
    error_list,
    field_error,
    in_domain,
    cast_to_storage_type,
    valid_profile,
)
from riskloom.staging import with_computed_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_SENTINEL_KEY = "document_seal"

# The key and value patterns resume at the end of the previous match and skip whole string literals that don't match.
_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_LONG_KEY_PATTERN = rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,1000}}+"|"{_STRING_CONTENT_PATTERN}"(?!\s*+:))*+)"{_STRING_CONTENT_PATTERN}"'
_STRING_VALUE_PATTERN = rf'\G((?:[^"]++|"{_STRING_CONTENT_PATTERN}"(?=\s*+:))*+)"({_STRING_CONTENT_PATTERN})"'
# The parser rejects keys longer than 50,000 bytes, and the limit is not configurable.
_MAX_KEY_BYTES = 50_000

_TEXT_KEYS = ("patient_id", *CATEGORIES)
_NUMERIC_FIELDS = [field for field in PROFILE_FIELDS if field not in CATEGORIES]


def parse_json_object(text: str, fields_ddl: str) -> Column:
    """Parse the JSON column ``text`` into a struct, or null unless it is exactly one complete object.

    Fields with a type mismatch are null. Spark reports mismatches the same way as syntax errors,
    so corrupt records are parsed again without typed fields to distinguish the two.
    """
    is_valid_syntax = _parse_with_sentinel(col(text), "unused string")["faultless"]

    def extract_if_well_formed(parsed: Column) -> Column:
        return when(parsed["faultless"] | is_valid_syntax, parsed["found"])

    return _bind_once(
        _parse_with_sentinel(col(text), fields_ddl), extract_if_well_formed
    )


def with_json_profile(df: DataFrame, text: str) -> DataFrame:
    """Add patient profile columns parsed from the JSON column ``text``, without validating values.

    Adds ``well_formed``, ``given_patient_id`` and the eight profile fields. Missing fields are
    null. Numeric fields, including flags, are doubles, with NaN for non-numeric input.
    """
    return with_computed_once(df, _profile=_parse_profile_object(text)).select(
        df["*"],
        isnotnull("_profile").alias("well_formed"),
        nullif("_profile.patient_id", lit("")).alias("given_patient_id"),
        *(
            col(f"_profile.{get_serialized_name(field)}").alias(field)
            for field in PROFILE_FIELDS
        ),
    )


def with_valid_profile(df: DataFrame, text: str) -> DataFrame:
    """Filter to rows whose JSON contains a valid profile, and add the profile columns."""
    valid_df = with_json_profile(df, text).filter(valid_profile())
    return valid_df.withColumns(
        {field: cast_to_storage_type(field) for field in PROFILE_FIELDS}
    )


def validated_profile_columns() -> dict[str, Column]:
    """Return the `with_json_profile` fields cast to their storage types, with invalid values as null."""
    return {
        field: when(in_domain(field), cast_to_storage_type(field))
        for field in PROFILE_FIELDS
    }


@reused
def profile_errors() -> Column:
    """Return the (field_name, error_type) array for a `with_json_profile` row; empty if it is valid."""
    field_errors = {
        get_serialized_name(field): field_error(field, "not_a_number")
        for field in PROFILE_FIELDS
    }
    malformed_error = error_list({"body": lit("malformed")})
    return when(col("well_formed"), error_list(field_errors)).otherwise(malformed_error)


@reused
def profile_json() -> Column:
    """Serialize the profile columns as a JSON object."""
    return to_json(
        struct_of(
            **{get_serialized_name(field): col(field) for field in PROFILE_FIELDS}
        )
    )


@reused
def _parse_profile_object(text: str) -> Column:
    """Parse a profile with a typed schema, falling back to an all-string schema.

    Most documents are correctly typed and need only one parse. The fallback prefixes every string
    value with an apostrophe so that "1" can be distinguished from 1.
    """

    def parse(document: Column, numeric_type: str) -> Column:
        string_fields = (f"{key} string" for key in _TEXT_KEYS)
        numeric_fields = (
            f"{get_serialized_name(field)} {numeric_type}" for field in _NUMERIC_FIELDS
        )
        return _parse_with_sentinel(
            document, ", ".join([*string_fields, *numeric_fields])
        )

    def extract_if_error_free(parsed: Column) -> Column:
        return when(parsed["faultless"], parsed["found"])

    def convert_fields(record: Column) -> Column:
        string_cols = {key: regexp_replace(record[key], "^'", "") for key in _TEXT_KEYS}
        numeric_cols = {
            get_serialized_name(field): _parse_number(record, field)
            for field in _NUMERIC_FIELDS
        }
        return when(
            record.isNotNull(),
            struct_of(**string_cols, **numeric_cols, **{_SENTINEL_KEY: ""}),
        )

    prefixed_json = regexp_replace(text, _STRING_VALUE_PATTERN, '$1"\'$2"')
    fallback = _bind_once(
        _bind_once(parse(prefixed_json, "string"), extract_if_error_free),
        convert_fields,
    )
    return _bind_once(
        parse(col(text), "double"),
        lambda parsed: extract_if_error_free(parsed).otherwise(fallback),
    )


def _parse_with_sentinel(text: Column, fields_ddl: str) -> Column:
    """Return a struct of the parsed object (``found``) and whether parsing was error-free (``faultless``).

    ``from_json`` ignores trailing content and returns partial results for truncated input. To detect
    both, the text is wrapped in an array between two sentinels, which keep their positions only if it
    is exactly one value. Each sentinel holds a hash of the text, so the input cannot forge one.
    """
    may_have_long_key = octet_length(text) > _MAX_KEY_BYTES
    sanitized_json = when(
        may_have_long_key, regexp_replace(text, _LONG_KEY_PATTERN, '$1""')
    ).otherwise(text)
    schema = f"items array<struct<{fields_ddl}, {_SENTINEL_KEY} string>>, fault string"

    def wrap_and_parse(digest: Column) -> Column:
        def check_sentinels(parsed: Column) -> Column:
            leading, record, trailing = (get(parsed["items"], i) for i in range(3))
            is_intact = (
                (size(parsed["items"]) == 3)
                & (leading[_SENTINEL_KEY] == digest)
                & (trailing[_SENTINEL_KEY] == digest)
            )
            return struct_of(
                faultless=parsed["fault"].isNull(), found=when(is_intact, record)
            )

        sentinel = concat(lit(f'{{"{_SENTINEL_KEY}":"'), digest, lit('"}'))
        wrapped_json = concat(
            lit('{"items":['),
            sentinel,
            lit(","),
            sanitized_json,
            lit(","),
            sentinel,
            lit("]}"),
        )
        return _bind_once(
            from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), check_sentinels
        )

    return _bind_once(md5(text), wrap_and_parse)


def _parse_number(record: Column, field: str) -> Column:
    """Cast a field from the fallback parse to double. Only measurements accept quoted plain decimals."""
    value = record[get_serialized_name(field)]
    if field in MEASUREMENT_RANGES:
        value = regexp_replace(value, rf"^'(?={PLAIN_DECIMAL}\z)", "")
    # The parser returns numbers that overflow a double as a quoted "Infinity".
    number = btrim(value, lit('"')).try_cast("double")
    return when(value.isNotNull(), coalesce(number, lit(float("nan"))))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return get(transform(array(value), func), 0)
