"""An exactly-once ``foreachBatch`` sink that commits one load per micro-batch to a store."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hopgauge.plans.compaction import compact_crowded_dates
from hopgauge.store import Load, Store

POLL_INTERVAL = "10 seconds"
MAX_LOADS_PER_DATE = 100


def trigger(continuous: bool) -> dict[str, str | bool]:
    """Return trigger options to poll indefinitely, or to process available data and stop."""
    return {"processingTime": POLL_INTERVAL} if continuous else {"availableNow": True}


def start_merge_stream(
    stream_df: DataFrame,
    store: Store,
    job: str,
    merge_fn: Callable[[Load, DataFrame], object],
    continuous: bool,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of ``stream_df`` into ``store``.

    Spark replays any batch not marked complete in its checkpoint. The store's commit records the
    batch ID, so a batch committed just before a failure is skipped and any other is rerun from
    scratch. The query also compacts date partitions that have accumulated too many small loads.

    Args:
        stream_df: A streaming DataFrame. For an aggregation, a batch holds the updated rows.
        store: The target store. It also holds the checkpoint, under the ``job`` name.
        job: Identifies the query across restarts.
        merge_fn: Writes one micro-batch.
        continuous: Keep polling instead of stopping once all available data is processed.
    """

    def merge_and_compact(batch_df: DataFrame, load: Load) -> None:
        merge_fn(load, batch_df)
        compact_crowded_dates(
            load, list(load.tables_written.values()), MAX_LOADS_PER_DATE
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.load_once(job, partial(merge_and_compact, batch_df), batch_id):
            # Force evaluation: a streaming aggregation saves its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", store.progress_folder(job))
        .trigger(**trigger(continuous))
        .start()
    )
