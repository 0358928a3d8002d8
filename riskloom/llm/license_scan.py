"""Detect license statements in texts in a single pass, without a shuffle.

Text near a license keyword is split into candidate blocks. Each block is compressed once per template,
using the template as a raw zstandard dictionary: the more of the template it contains, the better it
compresses. Compression cannot distinguish licenses that differ by a single word, so the top templates
are then verified with a word-level diff. A near miss can push the correct template down the ranking,
so all other templates with enough of their words in the block are verified too.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.functions.scalars import first_match
from riskloom.llm.corpus import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from riskloom.llm.kernels.licenses import (
    LICENSE_KEYWORDS,
    LicenseMatcher,
    find_keyword_positions,
)
from riskloom.llm.license_templates import STANDARD_TEMPLATES, TERMS, Template

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "terms": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saving": pa.float64(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: tuple[Template, ...] = STANDARD_TEMPLATES,
    finalists: int = 8,
    tolerance: float = 0.1,
) -> DataFrame:
    """Scan each row's ``text`` and add its ``license_findings`` and the ``strictest_terms`` among them.

    The top ``finalists`` templates by bytes saved and the top ``finalists`` by savings ratio are diffed
    word by word, followed by any other template that could still score higher, regardless of rank.
    A match is confirmed if its ``missing`` and ``added`` words total at most ``tolerance`` times the
    template's length and none is a number, negation or other critical word. Case, punctuation and
    layout are ignored. Findings are in text order and span ``[start, end)`` in code points.

    The two columns overwrite input columns of the same name. ``strictest_terms`` is null when there are
    no findings, including for null or empty text. Each row is scanned independently, using only ``text``.
    """
    if not templates:
        raise ValueError("There must be a template")
    for template in templates:
        if template.terms not in TERMS or not find_keyword_positions(template.text):
            raise ValueError(
                f"A template of {template.license} needs terms from {TERMS} and a cue from {LICENSE_KEYWORDS}"
            )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LicenseMatcher(templates, finalists, tolerance)
        for batch in batches:
            yield pa.array(
                [matcher.findings(text.as_py()) for text in batch], _FINDINGS_TYPE
            )

    scanned_df = stash_input_columns(
        docs, license_findings=scan(make_valid_utf8(text_or_empty()))
    )
    strictest = first_match(
        (array_contains("license_findings.terms", terms), terms)
        for terms in reversed(TERMS)
    )
    return restore_input_columns(
        scanned_df.withColumn("strictest_terms", strictest),
        docs,
        "license_findings",
        "strictest_terms",
    )
