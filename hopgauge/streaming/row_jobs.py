"""Streams of raw feed rows, which arrive as Parquet in ``<inbox>/radio`` and ``<inbox>/rf``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hopgauge.feeds import Feed
from hopgauge.operators.readings import union_feeds
from hopgauge.session import run_concurrently, write_partitioned
from hopgauge.sources.replay import DEFAULT_WAVES, build_arrival_wave_filters
from hopgauge.sources.tables import feed_schema, to_ddl
from hopgauge.store import Load, Store, Table
from hopgauge.store.folders import Folder
from hopgauge.store.scratch import ScratchFolder
from hopgauge.streaming.batches import start_merge_stream

DEFAULT_BATCH_FILES = 1000

# The file source stops tracking and ignores files older than this, relative to the newest file.
UNLIMITED_FILE_AGE = "36500d"

# Streams scan whole files, so statistics would go unused. Unique line IDs need no dictionary.
_WAVE_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.enable.dictionary#line_id": "false",
}


def read_feed_stream(
    spark: SparkSession, inbox: str, feed: Feed, batch_files: int = DEFAULT_BATCH_FILES
) -> DataFrame:
    """Stream the raw rows of one feed with their declared schema."""
    reader = spark.readStream.schema(to_ddl(feed_schema(feed)))
    reader = reader.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=batch_files
    )
    return reader.parquet(f"{inbox}/{feed.name}")


def write_to_inbox(rows: DataFrame, inbox: str, feed: Feed) -> None:
    """Append raw rows to the inbox folder that ``read_feed_stream`` reads."""
    rows.write.mode("append").parquet(f"{inbox}/{feed.name}")


def _write_waves(rows: DataFrame, waves: Sequence[str], folder: str) -> None:
    when_clauses = " ".join(
        f"WHEN {wave_filter} THEN {wave_index}"
        for wave_index, wave_filter in enumerate(waves)
    )
    waves_df = rows.selectExpr("*", f"CASE {when_clauses} END AS wave")
    write_partitioned(waves_df, folder, "wave", options=_WAVE_WRITE_OPTIONS)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that incrementally updates one table from raw feed rows.

    Attributes:
        table: The target table.
        feeds: The source feeds, unioned into one stream with a ``feed`` column.
        prepare: The streaming transformation applied to the source rows.
        merge: Writes one micro-batch of transformed rows.
    """

    table: Table
    feeds: tuple[Feed, ...]
    prepare: Callable[[DataFrame], DataFrame]
    merge: Callable[[Load, DataFrame], object]

    def start(
        self,
        store: Store,
        inbox: str,
        continuous: bool = True,
        batch_files: int = DEFAULT_BATCH_FILES,
    ) -> StreamingQuery:
        """Start the job, resuming from its checkpoint in ``store`` if there is one."""
        feed_streams = {
            feed: read_feed_stream(store.spark, inbox, feed, batch_files)
            for feed in self.feeds
        }
        prepared_df = self.prepare(union_feeds(feed_streams))
        return start_merge_stream(
            prepared_df, store, self.table.name, self.merge, continuous
        )

    def replay(
        self,
        store: Store,
        inbox: str,
        raw_dfs: Mapping[Feed, DataFrame],
        n_waves: int = DEFAULT_WAVES,
    ) -> None:
        """Replay archived rows in arrival order, restarting the job between waves.

        All waves are written in a single pass to a staging folder next to the feed folders.
        """
        dfs_by_feed = {feed.name: raw_dfs[feed] for feed in self.feeds}
        wave_filters = build_arrival_wave_filters(
            list(dfs_by_feed.values()), "line_id", n_waves
        )
        staging = ScratchFolder(store.spark, inbox, "waiting")
        try:
            write_tasks = (
                partial(_write_waves, df, wave_filters, f"{staging.url}/{feed_name}")
                for feed_name, df in dfs_by_feed.items()
            )
            run_concurrently(store.spark, *write_tasks)
            for wave_index in range(len(wave_filters)):
                for feed_name in dfs_by_feed:
                    staging.hand_over(
                        f"{feed_name}/wave={wave_index}",
                        Folder(store.spark, f"{inbox}/{feed_name}"),
                    )
                self.start(store, inbox, continuous=False).awaitTermination()
        finally:
            staging.remove()
