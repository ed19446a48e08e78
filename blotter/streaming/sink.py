"""Streaming sink that commits each micro-batch to a store exactly once.

A micro-batch's writes are committed together with its batch id. When Spark replays the last micro-batch after a
restart, the store uses that id to check whether it was already committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.runtime import cached
from blotter.sources.store import Batch, Store, TableWrite


def write_to_store(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    commit_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `commit_batch` with each micro-batch's DataFrame and `Batch` identifier."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.stream_checkpoint(stream_name))
        .foreachBatch(
            lambda batch_df, batch_id: commit_batch(
                batch_df, Batch(stream_name, batch_id)
            )
        )
        .trigger(**trigger)
        .start()
    )


def write_counts_to_store(
    counts: DataFrame,
    store: Store,
    stream_name: str,
    build_writes: Callable[[DataFrame, Batch], list[TableWrite]],
    output_mode: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the result of `build_writes` for each micro-batch of a streaming aggregation."""

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        # AQE is disabled in a stateful stream's session. The union rebinds the DataFrame to the store's session.
        store_session_df = (
            store.spark.range(0)
            .select()
            .limit(0)
            .unionByName(batch_df, allowMissingColumns=True)
        )
        batch_df = store_session_df.to(batch_df.schema.toNullable())
        # Even an already committed micro-batch must be fully evaluated, or the streaming state is not saved.
        with cached(batch_df):
            store.commit(*build_writes(batch_df, batch), batch=batch)

    return write_to_store(
        counts, store, stream_name, commit_batch, output_mode, interval
    )
