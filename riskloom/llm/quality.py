"""Document- and host-level quality filters, using only DataFrame functions.

If most of a host's documents violate a rule, its other documents are rejected too. Failure rates of
small hosts are noisy, so rates are shrunk towards the global rate using a fitted beta prior.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.scalars import null_to_false, struct_of
from riskloom.llm.corpus import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    checkpoint_and_count,
    text_or_empty,
    exclude_by_key,
)
from riskloom.staging import Counted, broadcast_if_small

REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Bounds on the prior's effective sample size. The upper bound applies when hosts differ only by chance.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1_000.0)


class QualityRules(NamedTuple):
    """Quality thresholds. The first two reject a document; the first four count towards its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 30
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_document_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row's ``text`` and apply the document and host rules.

    Words are split on ASCII whitespace. Returns ``doc_id``, ``host`` (from ``host_col``), ``key`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words in any 5-gram that occurs more than once);
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``host_failure_rate``: the smoothed fraction of the host's rows that violate any rule;
    - ``host_rejected``: whether that rate exceeds the threshold and is more than two standard
      deviations above the prior mean;
    - ``kept``: whether both the row and its host passed.

    A null text has no words and fails. Rows with a null host skip the host check. Ids do not affect
    the result, duplicate rows are each counted, and other input columns are ignored.
    """
    metrics_df = checkpoint_and_count(
        _compute_quality_metrics(docs, host_col, rules)
    ).rows
    host_quality_df = broadcast_if_small(_evaluate_host_quality(metrics_df, rules))
    evaluated_df = (
        metrics_df.join(host_quality_df, "host", "left")
        .fillna(False, "host_rejected")
        .drop("breaks_rule")
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & ~col("host_rejected"))


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, with their columns unchanged."""
    rejected_keys = (
        evaluate_document_quality(docs, host_col, rules)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return exclude_by_key(docs, _key(host_col), checkpoint_and_count(rejected_keys))


def _key(host_col: str) -> Column:
    return document_key(xxhash64(text_or_empty(), host_col))


def _compute_quality_metrics(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    def compute_word_metrics(words: Column) -> Column:
        return struct_of(
            n_words=size(words).cast("long"),
            word_chars=length(concat_ws("", words)).cast("long"),
            n_repeat_words=_count_repeated_words(words).cast("long"),
        )

    def compute_line_metrics(lines: Column) -> Column:
        return struct_of(
            n_lines=size(lines).cast("long"),
            n_dup_lines=_count_duplicates(lines).cast("long"),
        )

    text = text_or_empty()
    metrics_df = docs.select(
        "doc_id",
        col(host_col).alias("host"),
        _key(host_col).alias("key"),
        evaluate_once(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_word_metrics
        ).alias("words"),
        evaluate_once(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_metrics,
        ).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
    ).select("doc_id", "host", "key", "words.*", "n_symbols", "lines.*")

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_many_symbols = (
        100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    too_many_duplicate_lines = 100 * col(
        "n_dup_lines"
    ) > rules.max_duplicate_line_percent * col("n_lines")
    flags = {
        "base_failed": base_failed,
        "breaks_rule": base_failed | too_many_symbols | too_many_duplicate_lines,
    }
    return metrics_df.withColumns(flags).drop("n_lines")


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return evaluate_once(
        values, lambda array: size(array) - size(array_distinct(array))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting the text's n-grams.

    Most texts have no repeated n-gram, so a much cheaper hash check runs first to skip the sort.
    """

    def get_ngram_words(start: Column) -> list[Column]:
        # Inside a lambda, `slice` copies the whole array on each call, which is quadratic in text length.
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(starts, lambda start: xxhash64(*get_ngram_words(start)))

    def build_ngram(start: Column) -> Column:
        return struct_of(text=concat_ws(" ", *get_ngram_words(start)), start=start)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return null_to_false(
                ngram["text"].isin(
                    get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
                )
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = transform(
            repeated_starts,
            lambda start, i: least(
                start - get(repeated_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    exact_count = evaluate_once(
        evaluate_once(sort_array(transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(exact_count)
    )


def _evaluate_host_quality(metrics_df: DataFrame, rules: QualityRules) -> Counted:
    by_host = metrics_df.filter("host IS NOT NULL").groupBy("host")
    host_stats = checkpoint_and_count(
        by_host.agg(
            F.count("*").alias("rows"), count_if("breaks_rule").alias("failures")
        )
    )
    prior_mean, prior_strength = _fit_prior(host_stats.rows)
    posterior_strength = col("rows") + prior_strength
    failure_rate = (col("failures") + prior_mean * prior_strength) / posterior_strength
    stddev = sqrt(failure_rate * (1 - failure_rate) / (posterior_strength + 1))
    is_rejected = (failure_rate > rules.max_host_failure_rate) & (
        failure_rate - 2 * stddev > prior_mean
    )
    host_quality_df = host_stats.rows.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )
    return Counted(host_quality_df, host_stats.size)


def _fit_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return its mean and strength (alpha + beta)."""
    rows = col("rows").cast("double")
    failures = col("failures").cast("double")
    totals_df = host_stats.agg(
        F.count("*"),
        *map(F.sum, (rows, failures, rows * rows, failures * failures / rows)),
    )
    num_hosts, total_rows, total_failures, sum_sq_rows, weighted_sum_sq_rates = (
        totals_df.first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    mean = total_failures / total_rows if num_hosts else 0.0
    if num_hosts < 2 or total_rows == num_hosts or mean in (0, 1):
        return mean, max_strength
    # Sampling noise alone gives an expected value of num_hosts - 1. Any excess is intra-host correlation.
    chi_square = (weighted_sum_sq_rates - total_rows * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (num_hosts - 1)) / (
        total_rows - sum_sq_rows / total_rows - (num_hosts - 1)
    )
    return mean, (
        min(max_strength, max(min_strength, 1 / correlation - 1))
        if correlation > 0
        else max_strength
    )
