"""Secret detection rules and a scanner that applies them to a single text."""

import base64
import binascii
import hashlib
import re
import string
import zlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import ahocorasick

# Alphabets and generator polynomials from the encoding specifications.
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
_CRC24_START = 0xB704CE
_CRC24_GENERATOR = 0x1864CFB

# Keyword search lowercases the text and maps every hex digit to 0, so a hex string can match as a keyword too.
_NORMALIZATION_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
).lower()


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _ends_in_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _is_base58check(match: re.Match) -> bool:
    decoded = _decode_base_n(match["value"], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _is_bech32(match: re.Match) -> bool:
    prefix, _, data = match["value"].lower().rpartition("1")
    codes = prefix.encode()
    remainder = 1
    for value in [
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(_BECH32.index, data),
    ]:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(_BECH32_GENERATOR):
            remainder ^= generator * (high_bits >> bit & 1)
    return remainder == 1


def _has_armor_crc24(match: re.Match) -> bool:
    """Check that the key body is valid base64 and matches its CRC-24 checksum, if one is present."""
    try:
        body = base64.b64decode(match["body"])
    except binascii.Error:
        return False
    remainder = _CRC24_START
    for byte in body if match["check"] else b"":
        remainder ^= byte << 16
        for _ in range(8):
            remainder = remainder << 1 ^ _CRC24_GENERATOR * (remainder >> 23)
    return not match["check"] or base64.b64decode(match["check"]) == remainder.to_bytes(
        3
    )


class SecretRule(NamedTuple):
    """A detection rule for one type of secret.

    The pattern must start with one of the keywords and capture the secret in a group named
    ``value``. No keyword may be a substring of another keyword in the rule.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[re.Match], bool] | None = None


_CHECKSUM_SUFFIX_PATTERN = (
    r"(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
)

BASE_SECRET_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"(?P<value>AKIA[A-Z0-9]+)", min_length=20),
    SecretRule("hex", ("0" * 24,), r"(?P<value>[0-9a-f]+)", min_length=24),
)
CHECKSUM_SECRET_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rf"(?P<value>gh[pousr]_{_CHECKSUM_SUFFIX_PATTERN})",
        checksum=_ends_in_crc32,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        rf"(?P<value>npm_{_CHECKSUM_SUFFIX_PATTERN})",
        checksum=_ends_in_crc32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"(?P<value>[xyz]prv[{_BASE58}]{{107}})",
        checksum=_is_base58check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"(?P<value>AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}})",
        checksum=_is_bech32,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"(?P<value>-----BEGIN (?P<label>(?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?)-----\s*+(?:[\w-]++: [^\n]*+\s*+){0,32}+"
        r"(?P<body>[A-Za-z0-9+/\s]{40,}+(?:={1,2}(?![A-Za-z0-9+/]))?)\s*+(?:=(?P<check>[A-Za-z0-9+/]{4})\s*+)?"
        r"-----END (?P=label)-----)",
        checksum=_has_armor_crc24,
    ),
)
SECRET_RULES = BASE_SECRET_RULES + CHECKSUM_SECRET_RULES


class Finding(NamedTuple):
    """A match spanning ``[start, end)`` in code points; the secret value spans ``[value_start, end)``."""

    kind: str
    start: int
    end: int
    value_start: int


class SecretScanner:
    """Finds all keywords in one Aho-Corasick pass and tries each rule's pattern only at its keyword hits."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self._kinds = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_normalize_text, rule.keywords):
                self._keywords.add_word(
                    keyword,
                    [*self._keywords.get(keyword, []), (rule_idx, len(keyword))],
                )
        self._keywords.make_automaton()

    def findings(self, text: str) -> list[Finding]:
        """Return each rule's leftmost non-overlapping matches that pass validation, sorted by start, then rule."""
        hits = self._keywords.iter(_normalize_text(text))
        results, next_start = [], [0] * len(self._kinds)
        for start, rule_idx in (
            (last + 1 - length, idx)
            for last, entries in hits
            for idx, length in entries
        ):
            if start >= next_start[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                rule, next_start[rule_idx] = self._kinds[rule_idx], match.end()
                if len(match["value"]) >= rule.min_length and (
                    not rule.checksum or rule.checksum(match)
                ):
                    results.append(
                        (
                            start,
                            rule_idx,
                            Finding(
                                rule.name, start, match.end(), match.start("value")
                            ),
                        )
                    )
        return [finding for _, _, finding in sorted(results)]


def _normalize_text(text: str) -> str:
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
