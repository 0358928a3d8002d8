"""DuckDB SQL equivalents of the ingestion jobs."""

from riskloom.plans.shared_sql import (
    JSON_KEYS,
    MEASUREMENTS,
    VALIDITY_PREDICATES,
    RECORD_FIELDS,
    union_all,
)

_HEADER = str(list(JSON_KEYS.values()))
_TEXT_FIELDS = ("gender", "smoking_history")
_NUMERIC_FIELDS = [field for field in RECORD_FIELDS if field not in _TEXT_FIELDS]
_FIELD_POSITIONS = {
    field: position for position, field in enumerate(RECORD_FIELDS, start=1)
}


def _fields(line: str) -> str:
    return rf"""list_transform(string_split({line}, ','),
        lambda f: regexp_replace(f, '(?s)^"(.*)"$', '\1'))"""


def _raw_field(field: str) -> str:
    return f"CASE WHEN fields[{_FIELD_POSITIONS[field]}] NOT IN ('', 'NA', 'NaN') THEN fields[{_FIELD_POSITIONS[field]}] END"


def _is_non_numeric(field: str) -> str:
    return rf"coalesce(NOT regexp_full_match({_raw_field(field)}, '-?[0-9]+(\.[0-9]+)?'), false)"


def _parse_field(field: str) -> str:
    value = (
        _raw_field(field)
        if field in _TEXT_FIELDS
        else f"TRY_CAST({_raw_field(field)} AS DOUBLE)"
    )
    return f"CASE WHEN NOT corrupt THEN {value} END AS {field}"


_FILES = rf"""(
    SELECT file_id, expected_rows, lines, {_fields("lines[1]")} AS header,
        coalesce(header = {_HEADER}, false) AS header_ok, greatest(len(lines) - 1, 0) AS row_count
    FROM (
        SELECT *, list_filter(
            string_split_regex(regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''), '\r?\n'),
            lambda line: line <> '') AS lines
        FROM cohort_files))"""

DELIVERED_RECORDS = f"""(
    SELECT *, len(fields) <> 9 OR {" OR ".join(map(_is_non_numeric, _NUMERIC_FIELDS))} AS corrupt,
        {", ".join(map(_parse_field, RECORD_FIELDS))}
    FROM (
        SELECT *, {_fields("line")} AS fields
        FROM (SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
              FROM {_FILES} WHERE header_ok)
        WHERE record_no > 0))"""

INGEST_COHORT_FILES = f"""
SELECT file_id, row_count,
    CASE WHEN len(lines) = 0 THEN 'no_source'
         WHEN expected_rows <> row_count THEN 'row_count_mismatch'
         WHEN NOT header_ok THEN 'column_mismatch' ELSE 'ingested' END AS status
FROM {_FILES}
"""

PARSE_COHORT_RECORDS = f"""
SELECT file_id, record_no, {", ".join(RECORD_FIELDS)}, CASE WHEN corrupt THEN line END AS corrupt_line
FROM {DELIVERED_RECORDS}
"""

_COLUMN_CHECKS = [
    *(("type", field, _is_non_numeric(field)) for field in _NUMERIC_FIELDS),
    *(("missing", field, f"{field} IS NULL") for field in RECORD_FIELDS),
    *(("range", field, f"NOT {VALIDITY_PREDICATES[field]}") for field in MEASUREMENTS),
    *(
        ("category", field, f"NOT {VALIDITY_PREDICATES[field]}")
        for field in _TEXT_FIELDS
    ),
    *(
        ("binary", f, f"NOT {VALIDITY_PREDICATES[f]}")
        for f in _NUMERIC_FIELDS
        if f not in MEASUREMENTS
    ),
]
_COLUMN_FAILURES = union_all(
    f"SELECT file_id, {check_no}, '{check}', '{JSON_KEYS[field]}', count(*) FROM records "
    f"WHERE {failure_predicate} GROUP BY file_id"
    for check_no, (check, field, failure_predicate) in enumerate(
        _COLUMN_CHECKS, start=2
    )
)

VALIDATE_COHORT_FILES = f"""
WITH records AS MATERIALIZED (FROM {DELIVERED_RECORDS}),
failures (file_id, check_no, failed_check, failed_column, violations) AS (
    SELECT file_id, 0, 'columns', NULL, 0 FROM {_FILES} WHERE NOT header_ok
    UNION ALL
    SELECT file_id, 1, 'shape', NULL, count(*) FROM records WHERE len(fields) <> 9 GROUP BY file_id
    UNION ALL
    {_COLUMN_FAILURES})
SELECT file_id, CASE WHEN failed_check IS NULL THEN 'PASSED' ELSE 'FAILED' END AS status,
    failed_check, failed_column, coalesce(violations, 0) AS violations
FROM cohort_files LEFT JOIN failures USING (file_id)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY check_no) = 1
"""

_TEXT_IN_NUMERIC_COLUMNS = union_all(
    f"SELECT DISTINCT file_id, '{JSON_KEYS[field]}' AS name FROM records WHERE {_is_non_numeric(field)}"
    for field in _NUMERIC_FIELDS
)

FILE_SCHEMA_CHECK = f"""
WITH records AS MATERIALIZED (FROM {DELIVERED_RECORDS} WHERE len(fields) = 9),
mistyped AS (
    SELECT file_id, list(name ORDER BY name) AS names FROM ({_TEXT_IN_NUMERIC_COLUMNS}) GROUP BY ALL)
SELECT file_id, header_ok,
    list_sort(list_filter({_HEADER}, lambda n: NOT list_contains(coalesce(header, []), n)))
        AS missing_columns,
    list_sort(list_distinct(list_filter(coalesce(header, []),
        lambda n: NOT list_contains({_HEADER}, n)))) AS unexpected_columns,
    coalesce(names, []) AS non_numeric_columns, header_ok AND names IS NULL AS schema_ok
FROM {_FILES} LEFT JOIN mistyped USING (file_id)
"""
