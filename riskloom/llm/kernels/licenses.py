"""Detect license statements in a single text using conditional compression."""

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import zstandard

from riskloom.llm.license_templates import Template

# Every template contains one of these keywords, ignoring case and punctuation between words.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
    "cc 0",
)
_KEYWORD_PATTERNS = [
    (kw.split()[0].encode(), re.compile(kw.replace(" ", r"\W*+").encode()))
    for kw in LICENSE_KEYWORDS
]

# Stop words and spelling variants never change the meaning of a statement; critical words always do.
_STOP_WORDS = frozenset("a an the of terms v version".split())
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
}
_CRITICAL_WORDS = frozenset(
    "no non nor not never only except unless without lesser affero nc nd sa commercial noncommercial "
    "noderivatives sharealike".split()
)
# Skip numbered-list markers; any other number is a single token, including its dots.
_WORD_PATTERN = re.compile(
    r"(?m)^[^\w\n]{0,8}\d[.)](?= +[^\W\d])|(\d+(?:\.\d+)*|[^\W\d_]+)"
)
_BLOCK_CACHE_SIZE = 1_024


class Finding(NamedTuple):
    """A confirmed template match and its word-level diff.

    ``saving`` is the number of bytes saved on the block, relative to those saved on the template itself.
    """

    license: str
    terms: str
    start: int
    end: int
    saving: float
    missing: list[str]
    added: list[str]


class _TemplateDictionary:
    """A license template prepared for use as a compression dictionary."""

    def __init__(self, template: Template, baseline: zstandard.ZstdCompressor):
        self.template = template
        self.words = [word for word, _, _ in _tokenize(template.text)]
        self.counts = Counter(self.words)
        content = _encode_with_padding(" ".join(self.words))
        self.compressor = _create_compressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        )
        self.full_saving = max(
            1, len(baseline.compress(content)) - len(self.compressor.compress(content))
        )


class LicenseMatcher:
    """Ranks templates by compression savings on a block, then verifies viable candidates with a word-level diff."""

    def __init__(
        self, templates: tuple[Template, ...], finalists: int, tolerance: float
    ):
        self._plain = _create_compressor(None)
        self._dictionaries = [
            _TemplateDictionary(template, self._plain) for template in templates
        ]
        self._finalists = finalists
        self._tolerance = tolerance
        self._reach = max(len(template.text) for template in templates)
        self._stride = 2 * max(len(entry.words) for entry in self._dictionaries)
        self._match = lru_cache(_BLOCK_CACHE_SIZE)(self._match_block)

    def findings(self, text: str) -> list[Finding]:
        """Return non-overlapping license matches in text order, with code point offsets."""
        matches = []
        for start, end in self._regions(text):
            tokens = list(_tokenize(text[start:end]))
            # Blocks overlap by half so that every statement is fully contained in at least one block.
            for block_start in range(
                0, max(1, len(tokens) - self._stride), self._stride
            ):
                block = tokens[block_start : block_start + 2 * self._stride]
                for finding in self._match(tuple(word for word, _, _ in block)):
                    (_, match_start, _), (_, _, match_end) = (
                        block[finding.start],
                        block[finding.end - 1],
                    )
                    matches.append(
                        finding._replace(
                            start=start + match_start, end=start + match_end
                        )
                    )
        deduplicated = []
        for finding in sorted(
            matches, key=lambda finding: (finding.start, -finding.end)
        ):
            if not deduplicated or finding.start >= deduplicated[-1].end:
                deduplicated.append(finding)
        return deduplicated

    def _regions(self, text: str) -> list[list[int]]:
        """Return the merged text ranges close enough to a keyword to be part of a license statement."""
        regions = []
        for position in find_keyword_positions(text):
            if not regions or position - self._reach > regions[-1][1]:
                regions.append([max(0, position - self._reach), 0])
            regions[-1][1] = position + self._reach
        return regions

    def _match_block(self, words: tuple[str, ...]) -> list[Finding]:
        """Find the best confirmed match, then recurse on both sides of it. Offsets are word indices."""
        content = " ".join(words)
        if not any(keyword in content for keyword in LICENSE_KEYWORDS):
            return []
        best, word_counts = None, Counter(words)
        finalists, remaining = self._rank(_encode_with_padding(content))
        for entry, saving in (finalists | remaining).items():
            if entry in finalists or self._could_beat(best, entry, word_counts):
                best = max(
                    filter(None, (best, self._confirm(words, entry, saving))),
                    key=_match_score,
                    default=None,
                )
        if best is None:
            return []
        right_matches = self._match_block(words[best.end :])
        shifted = [
            match._replace(start=match.start + best.end, end=match.end + best.end)
            for match in right_matches
        ]
        return [*self._match_block(words[: best.start]), best, *shifted]

    def _rank(
        self, content: bytes
    ) -> tuple[dict[_TemplateDictionary, float], dict[_TemplateDictionary, float]]:
        """Return the top templates by bytes saved or savings ratio, and the rest ordered by ratio."""
        baseline_size = len(self._plain.compress(content))
        bytes_saved = {
            entry: baseline_size - len(entry.compressor.compress(content))
            for entry in self._dictionaries
        }
        ratios = {
            entry: num_bytes / entry.full_saving
            for entry, num_bytes in bytes_saved.items()
        }
        by_bytes, by_ratio = (
            sorted(scores, key=scores.get, reverse=True)
            for scores in (bytes_saved, ratios)
        )
        finalists = {
            entry: ratios[entry]
            for entry in by_bytes[: self._finalists] + by_ratio[: self._finalists]
        }
        return finalists, {
            entry: ratios[entry] for entry in by_ratio if entry not in finalists
        }

    def _could_beat(
        self, best: Finding | None, entry: _TemplateDictionary, word_counts: Counter
    ) -> bool:
        """Check from bag-of-words counts whether the template could be confirmed and outscore ``best``."""
        missing = entry.counts - word_counts
        if missing.total() > self._tolerance * len(entry.words) or any(
            map(_is_critical_word, missing)
        ):
            return False
        return best is None or len(entry.words) - missing.total() > _match_score(best)

    def _confirm(
        self, words: tuple[str, ...], entry: _TemplateDictionary, saving: float
    ) -> Finding | None:
        """Diff the template against the block around their longest common run; return None on a mismatch."""
        max_edits = int(self._tolerance * len(entry.words))
        anchor = SequenceMatcher(
            None, words, entry.words, autojunk=False
        ).find_longest_match()
        offset = max(0, anchor.a - anchor.b - max_edits)
        window = words[offset : anchor.a - anchor.b + len(entry.words) + max_edits]
        runs = SequenceMatcher(
            None, window, entry.words, autojunk=False
        ).get_matching_blocks()[:-1]
        if not runs:
            return None
        start, end = runs[0].a, runs[-1].a + runs[-1].size
        matched_in_window = {run.a + i for run in runs for i in range(run.size)}
        matched_in_template = {run.b + i for run in runs for i in range(run.size)}
        missing = [
            word for i, word in enumerate(entry.words) if i not in matched_in_template
        ]
        added = [window[i] for i in range(start, end) if i not in matched_in_window]
        if len(missing + added) > max_edits or any(
            map(_is_critical_word, missing + added)
        ):
            return None
        return Finding(
            entry.template.license,
            entry.template.terms,
            offset + start,
            offset + end,
            saving,
            missing,
            added,
        )


def find_keyword_positions(text: str) -> list[int]:
    normalized = text.encode("ascii", "replace").lower()
    patterns = [
        pattern for prefix, pattern in _KEYWORD_PATTERNS if prefix in normalized
    ]
    return sorted(
        match.start() for pattern in patterns for match in pattern.finditer(normalized)
    )


def _is_critical_word(word: str) -> bool:
    return word in _CRITICAL_WORDS or word[0].isdigit()


def _match_score(finding: Finding) -> int:
    return finding.end - finding.start - 2 * len(finding.added) - len(finding.missing)


def _tokenize(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each normalized word with its start and end offsets, skipping stop words."""
    for match in _WORD_PATTERN.finditer(text):
        if (
            match[1]
            and (word := match[1].lower().removesuffix(".0")) not in _STOP_WORDS
        ):
            yield _CANONICAL_SPELLINGS.get(word, word), *match.span()


def _encode_with_padding(text: str) -> bytes:
    """Encode and pad the text, since the compressor skips matching in the last bytes of a block or dictionary."""
    return text.encode() + b"\n" * 32


def _create_compressor(
    dictionary: zstandard.ZstdCompressionDict | None,
) -> zstandard.ZstdCompressor:
    """Create a compressor with optimal parsing, since faster strategies skip ahead after long unmatched runs."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT,
        min_match=6,
        window_log=15,
        hash_log=11,
        chain_log=12,
        search_log=4,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
