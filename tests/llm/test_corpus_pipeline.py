from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.corpora import (
    collect_multiset,
    document,
    documents,
    make_edge_case_documents,
    generate_text,
)


def write_corpus(spark, data_dir, rows: list[dict]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(30, seed=777))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_chains_stages_and_skips_completed_stages_on_rerun(
    spark, tmp_path, output_dir, monkeypatch
):
    clean_rows = [
        document(i, generate_text(80, i), f"source{i % 3}") for i in range(60)
    ]
    bad_rows = [
        document(100, "too short"),
        document(101, clean_rows[0]["text"]),
        document(102, clean_rows[1]["text"] + " and more"),
        document(103, f"{generate_text(40, 103)} {generate_text(12, seed=777)}"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*clean_rows, *bad_rows, *make_edge_case_documents()]
    )
    sharded_df = corpus_pipeline.run(spark, data_dir, output_dir)

    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    tables += [
        spark.read.parquet(f"{output_dir}/{name}").drop("commit")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    ids = [
        Counter(row["doc_id"] for row in table.select("doc_id").collect())
        for table in tables
    ]
    assert ids[0] - ids[1] == Counter([100, 9001, 9002, 9003, None, 9009, -9010])
    assert ids[1] - ids[2] == Counter([101, 102, None, 9005, 9006])
    assert ids[2] - ids[3] == Counter([103])
    assert ids[4].keys() <= ids[3].keys() and all(
        ids[4][doc_id] <= 2 * ids[3][doc_id] for doc_id in ids[4]
    )
    assert ids[4].total() > ids[3].total() and ids[5] == ids[4]
    assert set(collect_multiset(sharded_df, "shard", "slot").values()) == {1}

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "slot"
    ) == collect_multiset(sharded_df, "doc_id", "slot")


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
