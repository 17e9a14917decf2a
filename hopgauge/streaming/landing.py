"""Streaming ingestion from a landing folder."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from hopgauge.plans.ingest import IngestOptions, backfill
from hopgauge.session import new_scratch_path
from hopgauge.store import Store
from hopgauge.streaming.batches import trigger


def watch_landing(
    store: Store,
    landing: str,
    options: IngestOptions = IngestOptions(),
    continuous: bool = True,
) -> StreamingQuery:
    """Ingest new files from a landing folder, indefinitely or until none are left to load.

    Each micro-batch lists the folder and loads the files missing from the ledger. The ledger thus
    acts as the checkpoint: a new watcher or a backfill resumes where any other stopped, and no
    file list is kept in memory.
    """
    ticks_df = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return (
        ticks_df.writeStream.foreachBatch(lambda *_: backfill(store, landing, options))
        .option("checkpointLocation", new_scratch_path(store.spark, "watcher"))
        .trigger(**trigger(continuous))
        .start()
    )
