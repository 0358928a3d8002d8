"""Jobs that each apply one corpus operator to a table in a data directory and report on all of its rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    left,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from riskloom.errors import SourceNotFoundError
from riskloom.llm.corpus import (
    byte_count,
    checkpoint_and_count,
    text_or_empty,
    word_count,
)
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.jaccard_join import jaccard_classes
from riskloom.llm.kernels.secrets import BASE_SECRET_RULES
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.mixing import cycled_weights, plan_mixture
from riskloom.llm.page_differencing import extract_main_text
from riskloom.llm.quality import evaluate_document_quality
from riskloom.llm.secret_scan import scan_secrets
from riskloom.llm.sharding import shard_documents
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.token_ledger import TokenLedger
from riskloom.llm.tokens import Tokenizer
from riskloom.sources.files import resolve_output_dir

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, to avoid training on them twice.

    Returns one row per document: its size in bytes, the number of bytes and spans removed, and the
    SHA-256 of the remaining bytes.
    """
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    )
    return deduplicated.select(
        "doc_id",
        byte_count().alias("n_bytes"),
        (byte_count() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Cluster duplicate and near-duplicate documents.

    Returns one row per document: its distinct shingle count, the minimum id in its cluster, and its
    number of direct links.
    """
    classes = jaccard_classes(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, threshold
    )
    return classes.select("doc_id", "n_shingles", "component_id", "n_links")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, with one line per text block."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mixing(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents so that word counts per source match the target weights.

    Weights are assigned round-robin to sources sorted by name. Returns one row per document: its word
    count, its source's word count and target, and the number of words and copies sampled.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_and_count(
        docs.select("doc_id", "source", word_count().alias("size"))
    ).rows
    mixture = plan_mixture(
        doc_sizes,
        cycled_weights(doc_sizes, weights),
        budget_share,
        max_epochs,
        col("size"),
        seed,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count documents, tokens and bytes by source, language and tokenizer version.

    The ledger is stored under ``token_ledger`` in the output directory. Later runs are incremental and
    record only the documents inserted, updated or deleted since the last run. Without an output directory
    there is no history to keep, so the table is loaded as a simulated change feed that produces the same
    totals. The tokenizer defaults to a byte-level BPE in the directory given by the TOKENIZER_DIR
    environment variable.
    """
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SourceNotFoundError("Name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_file = (
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    ledger = TokenLedger(
        resolve_output_dir(spark, output_dir) / "token_ledger",
        Tokenizer(spark, tokenizer_file),
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    if output_dir:
        ledger.synchronize(docs, ledger.next_batch())
    else:
        _simulate_change_feed(ledger, docs.select("doc_id", "source", "lang", "text"))
    return ledger.totals()


def _simulate_change_feed(ledger: TokenLedger, docs: DataFrame) -> None:
    """Load the documents into an empty ledger through a series of inserts, updates and deletes.

    A sixteenth of the ids are inserted with truncated text and a null language, then updated. The update
    batch also deletes another sixteenth. These are reinserted and must remain when that batch is replayed.
    """
    bucket = pmod(xxhash64("doc_id"), lit(16))
    is_updated, is_deleted = bucket == 0, bucket == 1
    truncated_text = left("text", (length("text") / 2).cast("int"))
    initial_columns = {
        "text": when(is_updated, truncated_text).otherwise(col("text")),
        "lang": when(~is_updated, col("lang")),
    }
    changes = docs.filter(is_updated | is_deleted)
    ledger.apply(docs.withColumns(initial_columns), batch=0)
    ledger.apply(changes, batch=1, deleted=is_deleted)
    ledger.apply(docs.filter(is_deleted), batch=2)
    ledger.apply(changes, batch=1, deleted=is_deleted)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document.

    Returns one row per document: the licenses sorted by name, the strictest terms, and the findings as JSON.
    """
    findings = col("license_findings")
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(findings).cast("long").alias("n_findings"),
        array_join(sort_array(array_distinct(findings["license"])), ",").alias(
            "licenses"
        ),
        "strictest_terms",
        to_json(findings).alias("findings"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and tokens without exposing their values in the report.

    Returns one row per document: counts of the three kinds that have no checksum, the SHA-256 of their
    ``kind:start:end`` span list, the span list for all kinds, and the spans of the secret values alone.
    """
    secrets = col("secrets")
    base_kinds = [rule.name for rule in BASE_SECRET_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(
                findings,
                lambda secret: concat_ws(
                    ":", secret["kind"], secret[start_field], secret["end"]
                ),
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        format_spans(secrets, "value_start").alias("value_spans"),
    )


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Find documents that contain text from a benchmark item, which would inflate a model's test score.

    Returns one row per document: its word count, the number of words in matching passages, the number of
    matched items, and the SHA-256 of their ids, sorted as strings and joined by commas.
    """
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are too short or repetitive, or that come from mostly low-quality sources.

    Returns one row per document: its metrics, whether it failed the document-level rules, whether it is
    kept, and its source's smoothed failure rate and rejection flag.
    """
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def sharding(
    spark: SparkSession, data_dir: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, so that data loaders finish at the same time.

    Returns one row per document: its size, a checksum for loaders to verify, its shard and its slot.
    ``law`` names the metric the shards are balanced on. Changing the shard count moves every boundary,
    so ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return shard_documents(docs, shards, seed=seed).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
