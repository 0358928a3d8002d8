"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. See each stage's operator for how it handles null,
empty and duplicate rows. Columns outside the ``documents`` schema pass through.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.mixing import cycled_weights, mix_sources
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.sharding import shard_documents
from riskloom.llm.tables import read_corpus_table
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import Table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short or repetitive documents, and sources that are mostly low quality."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Rows with no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the word count, cycling source weights 5, 2, 1 and using each row at most twice."""
    return mix_sources(
        docs, cycled_weights(docs, (5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to one of 16 shards balanced by bytes, adding ``size``, ``shard`` and ``slot``."""
    return shard_documents(docs, shards=16)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded corpus.

    Each stage's output is committed as Parquet under the output directory and read back by the next.
    Rerunning with the output directory of an interrupted run resumes after the last completed stage.
    """
    output_path = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(output_path / name)
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
