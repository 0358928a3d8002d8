"""Helpers for running streaming queries with exactly-once micro-batch writes.

State is never evicted, so results are exact even with late or duplicate rows. It is stored off-heap
in RocksDB, or in the query's output tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import settings
from riskloom.sources.files import Location
from riskloom.sources.outputs import KeyedTable
from riskloom.staging import checkpoint_rows

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: Location,
    interval: str | None,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch, with a commit number that makes replays idempotent.

    If no batch has ever been committed, call it with an empty DataFrame to create the output tables.
    """
    started_batch_ids = (checkpoint / "offsets").children()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches: their writes may be skipped, and Spark only saves state for a computed batch.
        write_batch(
            (
                checkpoint_rows(batch_df)
                if str(batch_id) in started_batch_ids
                else batch_df
            ),
            batch_id + 1,
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    _run_query(
        checkpoint.spark, writer.option("checkpointLocation", checkpoint.path), interval
    )
    if not (checkpoint / "commits").children():
        write_batch(checkpoint.spark.createDataFrame([], stream_df.schema), 0)


def upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    interval: str | None,
) -> DataFrame:
    """Upsert the groups updated by each micro-batch, and return the table's contents."""
    for_each_batch(aggregated_df, table.upsert, checkpoint, interval, "update")
    return table.read()


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, interval: str | None
) -> None:
    """Process all available data, or run until stopped if a trigger interval is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config at startup, so the defaults only need to be set until it starts.
    defaults = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with settings(spark, defaults):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
