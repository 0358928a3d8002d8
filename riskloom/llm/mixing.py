"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Every document in a source has the same expected number of copies. A running sum of these values is
shifted by one random offset per source, and a document is emitted once for each integer that its
interval crosses, so its copy count is the expected value rounded up or down. Documents are sorted
by size, which keeps the sampled size of each source within one document of its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnan,
    isnull,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from riskloom.functions.scalars import struct_of
from riskloom.llm.corpus import (
    number_hot_key_rows,
    restore_input_columns,
    stash_input_columns,
    checkpoint_and_count,
    word_count,
)
from riskloom.operators.running import (
    group_sum,
    row_number,
    running_sum,
    with_running_aggregates,
    with_running_aggregates_by_block,
)
from riskloom.staging import Counted, broadcast_if_small, rows_per_task

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(24, 15)"


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mixture.

    ``docs`` needs ``doc_id`` and ``source``; ``weights`` has a ``weight`` for each ``source``. The
    budget, ``budget_share`` of the corpus size, is allocated by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the others. ``size``
    defaults to the number of words in ``text``.

    Returns every row with ``size``, ``source_size``, ``target`` and ``copies``, overwriting input
    columns of the same names. Null is treated as its own source. A source with no positive weight
    or with zero size contributes nothing. A null text or size counts as 0. Ties in size are broken
    by a hash of the id. Rows tied on both, such as duplicates, are each sampled, in undefined order.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    df = stash_input_columns(
        docs,
        origin=_source_join_key(),
        size=word_count() if size is None else coalesce(size.cast("long"), lit(0)),
        tie=xxhash64("doc_id", lit(seed)),
    )
    order_by = ["size", "tie"]
    sort_keys = checkpoint_and_count(df.select("origin", *order_by))
    if (
        not sort_keys.fits_one_task()
        and (hot_keys := _find_hot_id_hashes(sort_keys.rows)).size
    ):
        df = number_hot_key_rows(df, hot_keys, "tie")
        order_by = [*order_by, "repeat"]
        sort_keys = checkpoint_and_count(df.select("origin", *order_by))
    source_targets = broadcast_if_small(
        _compute_source_targets(sort_keys.rows, weights, budget_share, max_epochs)
    )

    cumulative_df = with_running_aggregates_by_block(
        df.join(source_targets, "origin"),
        Counted(sort_keys.rows.join(source_targets, "origin"), sort_keys.size),
        ["origin"],
        order_by,
        reached=running_sum(col("expected")),
    )
    offset = (pmod(xxhash64("origin", lit(seed)), lit(2**40)) / 2**40).cast(
        _DECIMAL_TYPE
    )
    end = col("reached") + offset
    copies = (floor(end) - floor(end - col("expected"))).cast("int")
    return restore_input_columns(
        cumulative_df.withColumn("copies", copies),
        docs,
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per copy assigned by `plan_mixture`, with its columns unchanged."""
    df = stash_input_columns(
        docs, doc_id=col("doc_id"), source=col("source"), words=word_count()
    )
    plan_df = plan_mixture(df, weights, budget_share, max_epochs, col("words"), seed)
    return restore_input_columns(
        plan_df.select("*", explode(array_repeat(lit(0), "copies"))), docs
    )


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    order_by = [isnull("source"), "source"]
    ranked_df = with_running_aggregates(
        docs.select("source").distinct(), [], order_by, place=row_number()
    )
    weight = get(
        lit([float(value) for value in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct_of(source=col("source"))


def _find_hot_id_hashes(sort_keys: DataFrame) -> Counted:
    """Return the id hashes shared by more rows than a single task should sort."""
    counts_df = sort_keys.groupBy("tie").count()
    return checkpoint_and_count(
        counts_df.filter(col("count") > rows_per_task(sort_keys.sparkSession)).select(
            "tie"
        )
    )


def _compute_source_targets(
    sort_keys: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> Counted:
    """Compute each source's size, target size and ``expected`` copies per document.

    Uses water-filling: after redistribution, all uncapped sources have the same target per unit of
    weight. Sources reach their cap in order of size per weight. Assuming that all sources before a
    given one are capped yields a lower bound on the fill level, and the largest bound is exact.
    """
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = sort_keys.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_and_count(
        source_sizes.join(source_weights, "origin", "left").fillna(0.0, "weight")
    )
    size = col("source_size")
    weight = col("weight")

    cumulative_df = with_running_aggregates(
        sources,
        [],
        [weight == 0, try_divide(size, weight), "origin"],
        size_reached=running_sum(size),
        weight_reached=running_sum(weight),
        all_sizes=group_sum(size),
        all_weights=group_sum(weight),
    )
    remaining_budget = budget_share * col("all_sizes") - max_epochs * (
        col("size_reached") - size
    )
    remaining_weight = col("all_weights") - col("weight_reached") + weight
    (fill_level,) = (
        cumulative_df.filter(weight > 0)
        .agg(F.max(remaining_budget / remaining_weight))
        .first()
    )

    target = least(float(max_epochs) * size, (fill_level or 0.0) * weight)
    expected_copies = coalesce(try_divide(target, size), lit(0.0)).cast(_DECIMAL_TYPE)
    targets_df = sources.rows.select(
        "origin",
        "source_size",
        target.alias("target"),
        expected_copies.alias("expected"),
    )
    return Counted(targets_df, sources.size)
