import time
from collections import Counter

from riskloom.llm.jobs import quality_rules
from riskloom.llm.quality import drop_low_quality, evaluate_document_quality
from tests.comparison import collect_by_key
from tests.llm.corpora import (
    collect_multiset,
    document,
    documents,
    make_edge_case_documents,
    generate_text,
    make_ngrams,
    split_words,
)
from tests.tables import read_table_rows

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = make_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        row["doc_id"],
        len(words),
        *counts,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_quality_metrics_for_edge_case_and_repetitive_texts(spark):
    texts = [
        *(generate_text(length, length, vocabulary=2) for length in range(1, 40)),
        "a b c d e " + generate_text(40, 1) + " a b c d e",
        "a b c d e " + generate_text(39, 1) + " a b c d e",
        "ab c d e f x a bc d e f",
        "same\n \n \nsame\r\nsame\n#*$%&|<>\n",
    ]
    rows = [*make_edge_case_documents(), *map(document, range(len(texts)), texts)]
    assert collect_multiset(
        evaluate_document_quality(documents(spark, rows)), *COLUMNS
    ) == Counter(map(measures, rows))


def test_long_document_is_evaluated_within_time_limit(spark):
    long_doc = document(1, f"{generate_text(300_000, 1)} {generate_text(50, 1)}")
    start_time = time.monotonic()
    actual = collect_multiset(
        evaluate_document_quality(documents(spark, [long_doc])), *COLUMNS
    )
    assert time.monotonic() - start_time < 120
    assert actual == Counter([measures(long_doc)])


def test_drops_low_quality_host_but_keeps_host_with_small_sample(spark, small_tasks):
    hosts = {f"fair{i}": (20, i % 4) for i in range(50)} | {
        "junk": (60, 54),
        "small": (3, 2),
        None: (40, 36),
    }
    rows = [
        document(
            i,
            (
                "$$ ".join(generate_text(30, i).split())
                if i < n_failing
                else generate_text(30, i)
            ),
            host,
        )
        for host, (n_docs, n_failing) in hosts.items()
        for i in range(n_docs)
    ]
    docs = documents(spark, [*rows, document(99, "too short", "fair0")])
    host_stats = collect_by_key(
        evaluate_document_quality(docs)
        .select("host", "host_failure_rate", "host_rejected")
        .distinct(),
        "host",
    )
    assert [host for host, stats in host_stats.items() if stats["host_rejected"]] == [
        "junk"
    ]
    assert (
        0.15
        < host_stats["small"]["host_failure_rate"]
        < 0.5
        < host_stats["junk"]["host_failure_rate"]
        < 0.9
    )

    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = Counter(
        (row["doc_id"], row["source"]) for row in rows if row["source"] != "junk"
    )
    assert collect_multiset(filtered_df, "doc_id", "source") == expected


def test_keeps_clean_documents_when_hosts_have_equal_failure_rates(spark):
    rows = [
        document(i, generate_text(30 if i < 4 else 3, i), f"host{i % 4}")
        for i in range(80)
    ]
    assert collect_multiset(
        drop_low_quality(documents(spark, rows)), "doc_id"
    ) == Counter([(0,), (1,), (2,), (3,)])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).collect() == []


def test_quality_report_on_sample_corpus(spark, small_dir):
    expected = Counter(
        (*row, not row[-1])
        for row in map(measures, read_table_rows(small_dir, "documents"))
    )
    assert (
        collect_multiset(quality_rules(spark, small_dir), *COLUMNS, "kept") == expected
    )
