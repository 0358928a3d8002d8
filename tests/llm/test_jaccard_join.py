import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import jaccard_join
from riskloom.llm.components import find_connected_components
from riskloom.llm.jaccard_join import (
    BlockingConfig,
    drop_near_duplicates,
    jaccard_classes,
)
from riskloom.llm.jobs import ngram_jaccard_join
from riskloom.llm.kernels import incidence
from tests.llm.corpora import (
    collect_multiset,
    document,
    documents,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
    make_ngrams,
    split_words,
)
from tests.tables import read_table_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    rows: list[dict], shingle_size: int, threshold_pct: int
) -> Counter:
    texts = [split_words(lowercase_ascii(row["text"])) for row in rows]
    shingles = [
        set(make_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in texts
    ]
    link_counts = Counter()
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts.update((left, right))
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    ids = [row["doc_id"] for row in rows]
    component_ids = [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
    return Counter(
        (ids[i], len(shingles[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    )


def make_near_duplicates(count: int) -> list[dict]:
    """Generate documents from a small vocabulary, mostly by replacing, adding or deleting a word in an earlier one."""
    rng, texts = random.Random(5), []
    for i in range(count):
        words = (
            list(rng.choice(texts))
            if i % 10
            else f"on every page we say {generate_text(45, i, 12)}".split()
        )
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"v{i}"] * rng.randrange(2)
        texts.append(words)
    return [
        document(doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(count), count), texts)
    ]


@pytest.mark.parametrize(
    "blocking",
    [
        BlockingConfig(),
        BlockingConfig(column_entries=200, tile_rows=7, tile_entries=300),
    ],
)
def test_counts_each_link_once_regardless_of_blocking(spark, small_tasks, blocking):
    rows = make_near_duplicates(200)
    assert collect_multiset(
        jaccard_classes(documents(spark, rows), 4, 0.8, blocking), *COLUMNS
    ) == brute_force_components(rows, 4, 80)


def test_components_are_exact_without_link_counting(spark):
    rows = make_near_duplicates(200)
    result_df = jaccard_classes(
        documents(spark, rows), 4, 0.8, BlockingConfig(tile_rows=3), count_links=False
    )
    assert collect_multiset(result_df, *COLUMNS[:3]) == Counter(
        row[:3] for row in brute_force_components(rows, 4, 80)
    )


def test_tiling_cost_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    original_into_tiles = jaccard_join._into_tiles
    tile_counts = []

    def into_tiles_spy(*args):
        members = original_into_tiles(*args)
        tile_counts.extend(
            block["reach"] for row in members.rows.collect() for block in row["blocks"]
        )
        return members

    monkeypatch.setattr(jaccard_join, "_into_tiles", into_tiles_spy)
    docs_df = documents(
        spark,
        [document(i, f"{generate_text(60, seed=1)} page {i}") for i in range(2_000)],
    )
    result_df = jaccard_classes(
        docs_df, blocking=BlockingConfig(tile_rows=20), count_links=False
    )
    assert collect_multiset(result_df, "component_id", "component_size") == {
        (0, 2_000): 2_000
    }
    assert sum(tile_counts) < 5 * 2_000


def test_prunes_low_overlap_documents_before_full_transpose(spark, monkeypatch):
    original_memberships = jaccard_join._memberships
    candidate_counts = []

    def memberships_spy(columns_df, *args):
        candidate_counts.append(columns_df.select("set_id").distinct().count())
        return original_memberships(columns_df, *args)

    monkeypatch.setattr(jaccard_join, "_memberships", memberships_spy)
    rows = [
        document(
            i, f"{generate_text(10, seed=1_000 + i % 20)} {generate_text(150, seed=i)}"
        )
        for i in range(100)
    ]
    rows.append(document(100, f"{rows[0]['text']} more"))
    assert collect_multiset(
        jaccard_classes(documents(spark, rows), 4, 0.85), *COLUMNS
    ) == brute_force_components(rows, 4, 85)
    assert candidate_counts == [2]


@pytest.mark.parametrize("percent", [40, 85, 100])
def test_prefix_filter_keeps_subset_pairs_at_threshold(spark, percent):
    texts = [[f"w{i}x{position}" for position in range(20)] for i in range(200)]
    texts += [words[: percent // 5] for words in texts]
    rows = [document(i, " ".join(words)) for i, words in enumerate(texts)]
    actual = collect_multiset(
        jaccard_classes(documents(spark, rows), 1, percent / 100),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert actual == Counter((i, i % 200, 1) for i in range(400))


def test_handles_edge_cases_short_texts_and_pair_at_threshold(spark):
    words = generate_text(23, seed=3).split()
    edge_cases = [
        *map(" ".join, (words, words[:20], words[4:])),
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
    ]
    rows = [
        *make_edge_case_documents(),
        *map(document, range(len(edge_cases)), edge_cases),
    ]
    actual = collect_multiset(
        jaccard_classes(documents(spark, rows), 4, 0.85), *COLUMNS
    )
    assert actual == brute_force_components(rows, 4, 85)
    assert {
        (1, 17, 0, 1),
        (2, 16, 2, 0),
        (4, 1, 3, 1),
        (7, 1, 7, 0),
        (9002, 0, 9002, 0),
    } <= actual.keys()


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(100, seed=1)
    rows = [
        *make_edge_case_documents(),
        document(2, f"{text} more"),
        document(1, text),
        document(3, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.names == docs_df.schema.names
    assert collect_multiset(docs_df, "doc_id") - collect_multiset(
        deduplicated_df, "doc_id"
    ) == Counter([(2,), (3,), (None,), (9005,), (9006,)])
    assert deduplicated_df.count() == len(rows) - 5


def test_handles_empty_table(spark):
    assert jaccard_classes(documents(spark, []), 4, 0.85).count() == 0


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (50, 51), (60, 60)], "one long, other long"
    )
    assert dict(find_connected_components(edges_df).rows.collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        51: 50,
    }


def test_report_matches_brute_force_on_sample_corpus(spark, tiny_dir):
    assert collect_multiset(
        ngram_jaccard_join(spark, tiny_dir), "*"
    ) == brute_force_components(read_table_rows(tiny_dir, "documents"), 4, 85)


def test_block_transpose_peak_memory_is_below_half_of_input_size():
    entries = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 400_000))
    entries[0, :1_000] = entries[0, -1_000:]
    packed_entries = pa.concat_tables(
        jaccard_join._pack_entries(chunk, 1) for chunk in np.hsplit(entries, 8)
    )
    tracemalloc.start()
    try:
        shared_entries = jaccard_join._apply_by_bucket(
            packed_entries, 2, incidence.shared_entries
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(zip(*shared_entries)) == list(
        zip(*incidence.shared_entries(*entries))
    )
    assert peak_bytes < entries.nbytes / 2
