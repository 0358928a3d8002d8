import hashlib
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm.decontamination import drop_contaminated, find_contamination
from riskloom.llm.jobs import benchmark_decontamination
from tests.comparison import collect_rows
from tests.llm.corpora import (
    collect_multiset,
    document,
    documents,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
    make_ngrams,
)
from tests.tables import read_table_rows


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS hash", "0 AS window"
    )


def brute_force_contamination(
    rows: list[dict], items: list[tuple], length: int = 10
) -> list[tuple]:
    """Return each document's id, word count, contaminated word count and matching benchmark item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in make_ngrams(
            words := tokenize(text), max(1, min(length, len(words)))
        ):
            item_ids_by_ngram[ngram].add(item_id)
    expected = []
    for row in rows:
        words = tokenize(row["text"])
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(make_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(matched_positions),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return expected


def assert_matches_brute_force(
    spark, rows: list[dict], items: list[tuple], length: int = 10
) -> None:
    actual = collect_rows(
        find_contamination(documents(spark, rows), benchmark(spark, items), length)
    )
    summaries = (
        (row["doc_id"], row["n_words"], row["n_hit"], tuple(row["item_ids"]))
        for row in actual
    )
    assert Counter(summaries) == Counter(brute_force_contamination(rows, items, length))


def test_drops_all_ngram_matches_and_keeps_shorter_overlaps(spark):
    words = generate_text(40, seed=1).split()
    excerpts = [
        " ".join(ngram) for size in (10, 9) for ngram in make_ngrams(words, size)
    ]
    docs_df = documents(
        spark,
        [
            document(i, f"{generate_text(i % 3, i + 50)} {excerpt}")
            for i, excerpt in enumerate(excerpts)
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, ", ".join(words).upper())])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id") == Counter(
        (i,) for i in range(31, len(excerpts))
    )


@pytest.mark.parametrize("length", [10, 13])
def test_handles_repeated_ngrams_and_short_benchmark_items(spark, small_tasks, length):
    rows = [document(i, generate_text(i % 60, i, vocabulary=2)) for i in range(150)]
    assert_matches_brute_force(
        spark,
        rows,
        [(i, generate_text(6 + i, 500 + i, vocabulary=2)) for i in range(16)],
        length,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "CÖDÉ"),
        (4, "cödé 😀"),
        (5, "ha " * 12),
        (None, generate_text(30, 901)),
    ]
    assert_matches_brute_force(
        spark,
        make_edge_case_documents(),
        [*items, *[(6, generate_text(40, 900))] * 2, (6, generate_text(30, 902))],
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, [document(1, "some words")], [])


def test_report_matches_brute_force_on_sample_corpus(spark, small_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(small_dir, "benchmark")
    ]
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(
            read_table_rows(small_dir, "documents"), items
        )
    )
    assert (
        collect_multiset(benchmark_decontamination(spark, small_dir), "*") == expected
    )
    assert any(row[-1] for row in expected)
