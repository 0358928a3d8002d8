import textwrap
from collections import Counter

import pytest

from riskloom.llm.jobs import license_scan
from riskloom.llm.kernels.licenses import LicenseMatcher
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.license_templates import STANDARD_TEMPLATES, Template
from tests.llm.corpora import (
    collect_multiset,
    document,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.tables import read_table_rows

MIT = STANDARD_TEMPLATES[0].text
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher(STANDARD_TEMPLATES, finalists=8, tolerance=0.1)


@pytest.mark.parametrize("before, after", [(0, 0), (300, 0), (300, 300)])
def test_uniquely_identifies_each_template_in_source_comment(matcher, before, after):
    for i, template in enumerate(STANDARD_TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 70), " * ")
        findings = matcher.findings(
            f"{generate_text(before, i)}\n{comment}\n{generate_text(after, i + 500)}"
        )
        assert [
            (finding.license, finding.missing, finding.added) for finding in findings
        ] == [(template.license, [], [])]


def test_reports_minor_edits_and_rejects_substantive_changes(matcher):
    (finding,) = matcher.findings(MIT.replace("documentation", "manual"))
    assert (finding.license, finding.missing, finding.added) == (
        "MIT",
        ["documentation"],
        ["manual"],
    )
    for text in (
        MIT.replace("is hereby", "is not"),
        "Licensed under the Apache License, Version 1.1.",
        "My driving license expired, and the copyright office was closed.",
    ):
        assert matcher.findings(text) == []


@pytest.mark.parametrize(
    "near_miss",
    [
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 2.5 License.",
        "SPDX-License-Identifier: CC-BY-NC-SA-2.5",
    ],
)
def test_detects_each_template_next_to_ambiguous_near_miss(matcher, near_miss):
    # These license notices are synthetic test data and do not apply to this file.
    for template in STANDARD_TEMPLATES:
        for text in (f"{near_miss}\n{template.text}", f"{template.text}\n{near_miss}"):
            assert [finding.license for finding in matcher.findings(text)] == [
                template.license
            ]


def test_findings_are_independent_of_candidate_limit():
    top1_matcher, full_matcher = (
        LicenseMatcher(STANDARD_TEMPLATES, limit, tolerance=0.1)
        for limit in (1, len(STANDARD_TEMPLATES))
    )
    for template in STANDARD_TEMPLATES:
        # The negated license grant is synthetic test data.
        text = f"{MIT.replace('is hereby', 'is not')}\n{template.text}"
        assert top1_matcher.findings(text) == full_matcher.findings(text) != []


def test_locates_all_notices_in_long_text(matcher):
    text = "😀 " + " ".join([*NOTICES] * 40)
    findings = matcher.findings(text)
    assert [finding.license for finding in findings] == [*NOTICES.values()] * 40
    assert text[findings[-2].start : findings[-2].end] == "under the MIT License"


def test_reports_strictest_terms_and_handles_edge_cases(spark):
    dual_licensed = document(
        1,
        f"{generate_text(50_000, 1)} Released under the MIT licence, images under CC BY-NC 4.0.",
    )
    result_df = scan_licenses(
        documents(spark, [*make_edge_case_documents(), dual_licensed, dual_licensed])
    )
    expected_unmatched = Counter(
        (row["doc_id"], None, "extra") for row in make_edge_case_documents()
    )
    assert collect_multiset(
        result_df, "doc_id", "strictest_terms", "key"
    ) == expected_unmatched + Counter({(1, "non_commercial", "extra"): 2})


def test_handles_empty_table_and_rejects_unmatchable_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(
            documents(spark, []), (Template("Own", "permissive", "Do as you please."),)
        )


def test_report_lists_licenses_in_sample_corpus(spark, small_dir):
    expected = Counter(
        (
            row["doc_id"],
            ",".join(
                sorted(
                    name for notice, name in NOTICES.items() if notice in row["text"]
                )
            ),
        )
        for row in read_table_rows(small_dir, "documents")
    )
    assert (
        collect_multiset(license_scan(spark, small_dir), "doc_id", "licenses")
        == expected
    )
