import base64
import hashlib
import re
import string
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.jobs import secret_scan
from riskloom.llm.kernels.secrets import (
    BASE_SECRET_RULES,
    CHECKSUM_SECRET_RULES,
    SecretScanner,
)
from riskloom.llm.secret_scan import scan_secrets
from tests.comparison import get_query_plan
from tests.llm.corpora import (
    collect_multiset,
    document,
    documents,
    make_edge_case_documents,
)
from tests.tables import read_table_rows

# All keys and tokens below are synthetic test data, not real credentials.
FRAGMENTS = [
    *"token PassWD api_key apiKey ſecret AKIA 0123ABCD 0123abcd é😀".split(),
    *'=: "',
]
BASE58 = "".join(
    char
    for char in string.digits + string.ascii_letters.swapcase()
    if char not in "0OIl"
)


def find_secrets_brute_force(text: str) -> list[tuple[str, int, int]]:
    patterns = [
        (
            "assign",
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def spelled(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def make_crc32_token(prefix: str) -> str:
    body = "MadeUp" * 5
    return (
        prefix
        + body
        + spelled(
            zlib.crc32(body.encode()),
            string.digits + string.ascii_letters.swapcase(),
            6,
        )
    )


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(42) + b"made up " * 4
    return spelled(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


def make_armored_key() -> str:
    payload = b"made up for a test, " * 3
    remainder = (0xB704CE << 8 * len(payload)) ^ (int.from_bytes(payload) << 24)
    while remainder.bit_length() > 24:
        remainder ^= 0x1864CFB << remainder.bit_length() - 25
    body, checksum = (
        base64.b64encode(part).decode() for part in (payload, remainder.to_bytes(3))
    )
    label = "PGP PRIVATE KEY BLOCK-----"
    return f"-----BEGIN {label}\nVersion: 1\n\n{body}\n={checksum}\n-----END {label}"


@settings(database=None, deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "a" * 23, "token=", "AKIA" * 4]), max_size=30
    ).map("".join)
)
def test_prefiltered_scan_matches_brute_force(text):
    assert [
        finding[:3] for finding in SecretScanner(BASE_SECRET_RULES).findings(text)
    ] == find_secrets_brute_force(text)


@pytest.mark.parametrize(
    "kind, token",
    [
        ("github", make_crc32_token("ghp_")),
        ("npm", make_crc32_token("npm_")),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("private_key", make_armored_key()),
    ],
)
def test_detects_only_tokens_with_valid_checksum(kind, token):
    midpoint = len(token) // 2
    corrupted_token = token[:midpoint] + "Q" + token[midpoint + 1 :]
    findings = SecretScanner(CHECKSUM_SECRET_RULES).findings(
        f"😀 {token} and {corrupted_token}"
    )
    assert [finding[:3] for finding in findings] == [(kind, 2, 2 + len(token))]


def test_masks_secrets_once_and_preserves_edge_case_rows(spark):
    text_with_secrets = (
        "é " * 100_000 + f'token = "{"ab12" * 8}", {make_crc32_token("ghp_")}.'
    )
    scanned_df = scan_secrets(
        documents(spark, [*make_edge_case_documents(), document(1, text_with_secrets)]),
        mask="*",
    )
    expected = [
        *make_edge_case_documents(),
        document(1, "é " * 100_000 + 'token = "*", *.'),
    ]
    assert collect_multiset(scanned_df, "doc_id", "masked_text", "spans") == Counter(
        (row["doc_id"], row["text"], "extra") for row in expected
    )
    assert get_query_plan(scanned_df).count(") ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_scan_report_on_sample_corpus(spark, small_dir):
    expected = Counter()
    for row in read_table_rows(small_dir, "documents"):
        spans = ",".join(
            ":".join(map(str, span)) for span in find_secrets_brute_force(row["text"])
        )
        counts = map(spans.count, ("assign", "access", "hex"))
        expected[
            row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans
        ] += 1
    assert (
        collect_multiset(secret_scan(spark, small_dir).drop("value_spans"), "*")
        == expected
    )
