"""Incrementally maintained token totals by source, language and tokenizer version.

The ledger folder contains two tables. ``entries`` is a changelog with a +1 row for each counted document
and a -1 row for each later delete or update. ``totals`` holds the aggregates. Each batch appends its
entries and merges them into the previous totals, so other documents are not re-tokenised or re-aggregated.
Entries are sorted by id on write, so a batch reads only the id ranges it affects.

Both writes are committed under the batch number, which makes them idempotent: a batch that is
redelivered, or resumed after a failure between the two writes, is counted exactly once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64

from riskloom.errors import RiskloomError
from riskloom.functions.scalars import struct_of
from riskloom.llm.corpus import byte_count, checkpoint_and_count, text_or_empty
from riskloom.llm.tokens import Tokenizer
from riskloom.sources.files import Location
from riskloom.sources.outputs import Table
from riskloom.staging import broadcast_if_small

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_ENTRY_COLUMNS = ("doc_id", "source", "lang", "digest", "n_tokens", "n_bytes")


class TokenLedger:
    """Tracks token counts for documents with an integer ``doc_id``, ``text``, ``source`` and ``lang``.

    Other columns are ignored. Null text is treated as an empty document, and null is a valid source,
    language or id. All rows that share an id, including duplicates, are counted, and are updated or
    deleted together. An empty batch is a no-op. Multiple tokenizers can share a folder and are
    tracked separately.

    Batch numbers must increase, like ``foreachBatch`` batch ids. Concurrent writers are not supported.
    """

    def __init__(self, folder: Location, tokenizer: Tokenizer):
        self._entries = Table(folder / "entries", ids=["doc_id"])
        self._totals = Table(folder / "totals")
        self._tokenizer = tokenizer

    def totals(self) -> DataFrame:
        """Return `MEASURE_COLUMNS` by `GROUP_COLUMNS` for non-empty groups, as of the last completed batch."""
        return self._totals.read()

    def next_batch(self) -> int:
        latest_batch = self._entries.newest()
        return 0 if latest_batch is None else latest_batch + 1

    def apply(
        self, changes_df: DataFrame, batch: int, deleted: Column | None = None
    ) -> None:
        """Upsert the changed documents by id, treating rows that match ``deleted`` as tombstones."""

        def build_entries() -> DataFrame:
            upserts_df = (
                changes_df
                if deleted is None
                else changes_df.filter(~coalesce(deleted, lit(False)))
            )
            added_df = self._signed(
                _with_digest_and_size(upserts_df), self._tokenizer.count(col("text"))
            )
            if not self._entries.exists():
                return added_df
            return added_df.unionByName(
                _negate_entries(self._recorded_under(changes_df.select("doc_id")))
            )

        self._commit(batch, build_entries)

    def synchronize(self, docs_df: DataFrame, batch: int) -> None:
        """Sync the ledger to a full snapshot of documents, tokenising only new and changed texts."""

        def build_entries() -> DataFrame:
            if not self._entries.exists():
                return self._signed(
                    _with_digest_and_size(docs_df), self._tokenizer.count(col("text"))
                )
            counts_df = (
                self._recorded()
                .select(_doc_join_key(), "digest", col("n_tokens").alias("known"))
                .distinct()
            )
            lookup_df = broadcast_if_small(checkpoint_and_count(counts_df))
            joined_df = (
                _with_digest_and_size(docs_df)
                .select("*", _doc_join_key())
                .join(lookup_df, ["id", "digest"], "left")
            )
            new_count = self._tokenizer.count(when(isnull("known"), col("text")))
            return self._signed(joined_df, coalesce("known", new_count)).unionByName(
                _negate_entries(self._recorded())
            )

        self._commit(batch, build_entries)

    def _recorded(self) -> DataFrame:
        return self._entries.read().filter(col("tokenizer") == self._tokenizer.version)

    def _recorded_under(self, ids_df: DataFrame) -> DataFrame:
        changed_ids = checkpoint_and_count(ids_df.distinct())
        matched_df = self._entries.with_ids(changed_ids, "doc_id").filter(
            col("tokenizer") == self._tokenizer.version
        )
        if changed_ids.rows.filter("doc_id IS NULL").isEmpty():
            return matched_df
        return matched_df.unionByName(self._recorded().filter("doc_id IS NULL"))

    @staticmethod
    def _signed(docs_df: DataFrame, n_tokens: Column) -> DataFrame:
        return docs_df.withColumn("n_tokens", n_tokens).select(
            *_ENTRY_COLUMNS, lit(1).cast("long").alias("sign")
        )

    def _commit(self, batch: int, build_entries: Callable[[], DataFrame]) -> None:
        if batch >= self.next_batch():
            net_df = (
                build_entries()
                .groupBy(*_ENTRY_COLUMNS)
                .agg(F.sum("sign").alias("sign"))
                .filter("sign != 0")
            )
            sorted_df = net_df.orderBy("doc_id")
            self._entries.append(
                sorted_df.withColumn("tokenizer", lit(self._tokenizer.version)),
                commit=batch,
            )
        elif batch not in self._entries.commits():
            raise RiskloomError(
                f"Batch {batch} comes too late; the next must be {self.next_batch()} or above"
            )
        self._roll_up()

    def _roll_up(self) -> None:
        """Merge all pending batches into the totals, including any left by an interrupted run."""
        for batch in self._entries.commits_after(self._totals.newest()):
            entries_df = self._entries.read_commit(batch).withColumn(
                "n_documents", lit(1)
            )
            partials_df = entries_df.select(
                *GROUP_COLUMNS,
                *((col("sign") * col(name)).alias(name) for name in MEASURE_COLUMNS),
            )
            if self._totals.exists():
                partials_df = partials_df.unionByName(self._totals.read())
            totals_df = partials_df.groupBy(*GROUP_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
            )
            self._totals.replace(totals_df.filter("n_documents != 0"), commit=batch)


def _doc_join_key() -> Column:
    """Wrap ``doc_id`` in a struct to make a null-safe join key."""
    return struct_of(doc_id=col("doc_id")).alias("id")


def _with_digest_and_size(docs_df: DataFrame) -> DataFrame:
    digest = xxhash64(text_or_empty()).alias("digest")
    return docs_df.select(
        "doc_id", "source", "lang", "text", digest, byte_count().alias("n_bytes")
    )


def _negate_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.select(*_ENTRY_COLUMNS, (-col("sign")).alias("sign"))
