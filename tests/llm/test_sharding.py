import zlib
from collections import Counter, defaultdict

import pytest

from riskloom.llm import jobs, sharding
from riskloom.llm.sharding import shard_documents, write_shards
from tests.comparison import collect_rows
from tests.llm.corpora import (
    collect_multiset,
    document,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.tables import read_table_rows


def get_shard_sizes(sharded_rows: list[dict]) -> list[int]:
    """Return the size in bytes of each non-empty shard, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in sharded_rows:
        rows_by_shard[row["shard"]].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return [sum(row["size"] for row in rows) for rows in rows_by_shard.values()]


def make_skewed_corpus() -> list[dict]:
    """Build a corpus in which a third of the rows share one text and the rest are duplicate pairs."""
    return [
        document(
            i,
            (
                generate_text(20, 0)
                if i % 3 == 0
                else generate_text(1 + i // 3 % 40, i // 3)
            ),
        )
        for i in range(9_000)
    ]


def test_balances_shards_and_splits_only_oversized_group(spark):
    docs = documents(spark, make_skewed_corpus())
    result = shard_documents(docs, shards=8)
    sharded_rows = collect_rows(result)
    assert get_shard_sizes(sharded_rows) == pytest.approx(
        [sum(get_shard_sizes(sharded_rows)) / 8] * 8, rel=0.02
    )
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in sharded_rows}
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        generate_text(20, 0)
    ]
    assignment_cols = ("doc_id", "shard", "slot")
    assert collect_multiset(
        shard_documents(docs.repartition(5), shards=8), *assignment_cols
    ) == collect_multiset(result, *assignment_cols)


@pytest.mark.parametrize("groups, whole", [(3, True), (6, False)])
def test_splits_large_groups_only_when_needed_for_balance(spark, groups, whole):
    rows = [
        document(i, f"{i % groups if i < 600 * groups else i:020}")
        for i in range(4_000)
    ]
    sharded_rows = collect_rows(shard_documents(documents(spark, rows), shards=4))
    assert get_shard_sizes(sharded_rows) == pytest.approx([21_000] * 4, rel=0.02)
    assert (
        len({(row["text"], row["shard"]) for row in sharded_rows})
        == len({row["text"] for row in rows})
    ) == whole


@pytest.mark.parametrize("doc_id", [7, None])
def test_distributes_heavily_duplicated_row_across_shards(spark, small_tasks, doc_id):
    rows = [
        (
            document(i, generate_text(20, i))
            if i % 3
            else document(doc_id, generate_text(20, 0))
        )
        for i in range(3_000)
    ]
    docs = documents(spark, rows)
    result = shard_documents(docs, shards=8)
    shard_sizes = get_shard_sizes(collect_rows(result))
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.02)
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        docs, "doc_id", "text"
    )
    assignment_cols = ("doc_id", "shard", "slot")
    assert collect_multiset(
        shard_documents(docs.repartition(5), shards=8), *assignment_cols
    ) == collect_multiset(result, *assignment_cols)


def test_subdivides_oversized_ranges_after_poor_sampling(spark, monkeypatch):
    original_sampler = sharding._weighted_sample
    monkeypatch.setattr(
        sharding,
        "_weighted_sample",
        lambda *args: original_sampler(*args)[: None if args[-1] else 50],
    )
    shard_sizes = get_shard_sizes(
        collect_rows(shard_documents(documents(spark, make_skewed_corpus()), shards=8))
    )
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.02)


def test_edge_case_rows_round_trip_through_parquet(spark, output_dir):
    docs = documents(spark, make_edge_case_documents()).drop("a.b")
    write_shards(shard_documents(docs, shards=4), output_dir)
    stored_df = spark.read.parquet(output_dir)
    assert collect_multiset(stored_df, "doc_id", "text", "key") == collect_multiset(
        docs, "doc_id", "text", "key"
    )
    assert sum(get_shard_sizes(collect_rows(stored_df))) == sum(
        len((row["text"] or "").encode()) + 1 for row in make_edge_case_documents()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(shard_documents(documents(spark, []))) == []


def test_sharding_report_on_sample_corpus(spark, small_dir):
    encoded_texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    report = jobs.sharding(spark, small_dir)
    assert collect_multiset(
        report, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    )
    shard_sizes = get_shard_sizes(collect_rows(report))
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 16] * 16, abs=max(map(len, encoded_texts.values()))
    )
