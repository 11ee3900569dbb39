"""Helpers for starting streaming queries.

With a ``trigger_interval`` such as "10 minutes", a query keeps running. Without one, it processes all
available data and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.sources.tables import VersionedTable


def start_upsert_query(
    aggregate_df: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting only the rows each micro-batch changes.

    The rows hold totals rather than deltas, so retrying a micro-batch after a failure is idempotent.
    """
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.upsert(updates_df)
    )
    return _start(writer, checkpoint_dir, trigger_interval)


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``process_batch``, which must be idempotent because batches can be retried."""
    return _start(
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        checkpoint_dir,
        trigger_interval,
    )


def _start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )
