"""Detect and mask credentials in text, in a single pass with no shuffle.

An Aho-Corasick automaton finds the keywords of all rules at once. Each rule's pattern is evaluated
only at its keyword matches, and a token with an embedded checksum is reported only if it is valid.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.llm.corpus import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from riskloom.llm.kernels.secrets import (
    SECRET_RULES,
    Finding,
    SecretRule,
    SecretScanner,
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct({"secrets": _FINDINGS_TYPE, "masked": pa.string()})


def scan_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = SECRET_RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add the ``secrets`` found in each row's ``text``, and a ``masked_text`` with their values masked.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its match in code points, and
    a ``value_start`` that skips any name it is assigned to. Secrets are sorted by start, then by
    their order in ``rules``. Overlapping matches of different kinds are merged into a single mask.

    Both columns overwrite input columns of the same names. A null text has no secrets and stays null.
    Each row is scanned independently, regardless of its other columns.
    """
    df = stash_input_columns(
        docs,
        original=col("text"),
        scan=_scan(make_valid_utf8(text_or_empty()), rules, mask),
    )
    output_columns = {
        "secrets": col("scan.secrets"),
        "masked_text": coalesce("scan.masked", "original"),
    }
    return restore_input_columns(df.withColumns(output_columns), docs, *output_columns)


def _scan(text: Column, rules: tuple[SecretRule, ...], mask: str) -> Column:
    """Return the findings and masked text. The latter is null for clean text, to avoid sending it back to the JVM."""

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for batch in batches:
            results = []
            for value in batch:
                findings = scanner.findings(content := value.as_py())
                results.append(
                    (
                        findings,
                        _mask_secrets(content, findings, mask) if findings else None,
                    )
                )
            yield pa.array(results, _SCAN_RESULT_TYPE)

    return scan_batches(text)


def _mask_secrets(text: str, findings: list[Finding], mask: str) -> str:
    unmasked_parts, prev_end = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start > prev_end or not unmasked_parts:
            unmasked_parts.append(text[prev_end:start])
        prev_end = max(prev_end, end)
    return mask.join([*unmasked_parts, text[prev_end:]])
