"""Fault injection: fail a stream just before a commit to verify that it recovers on restart."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hopgauge.sources.replay import build_arrival_wave_filters, restore_files
from hopgauge.store import Store, Table
from hopgauge.store.loads import Load
from hopgauge.store.tables import FACTS
from hopgauge.streaming.landing import watch_landing


class InjectedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


class _FaultInjectingStore(Store):
    def __init__(self, store: Store, tables: Collection[Table]) -> None:
        super().__init__(store.spark, store.root.url)
        self._tables = tables
        self.has_stopped = False

    def _finish(self, load: Load) -> None:
        if not self._tables or any(
            load.receipt.counts.get(table.name) for table in self._tables
        ):
            self.has_stopped = True
            raise InjectedFailure(
                f"recovery drill: load {load.receipt.number} is not recorded"
            )
        super()._finish(load)


def run_with_injected_failure(
    store: Store,
    start_query: Callable[[Store], StreamingQuery],
    tables: Collection[Table] = (),
) -> bool:
    """Run a streaming query and fail it when a batch is fully written but not yet committed.

    Fails the next batch or, if ``tables`` is given, the next one that writes rows to any of them.
    Returns whether a failure was injected. Any other failure is re-raised.
    """
    failing_store = _FaultInjectingStore(store, tables)
    try:
        start_query(failing_store).awaitTermination()
    except StreamingQueryException:
        if not failing_store.has_stopped:
            raise
    return failing_store.has_stopped


def replay_with_restart(store: Store, archive_df: DataFrame, landing: str) -> bool:
    """Replay archived files in waves, failing and restarting the watcher on its first fact load.

    Returns whether a failure was injected, which happens unless no file contains a fact.
    """
    start_watcher = partial(watch_landing, landing=landing, continuous=False)
    failure_injected = False
    for wave_filter in build_arrival_wave_filters([archive_df], "delivery_id"):
        restore_files(archive_df.filter(wave_filter), landing)
        failure_injected = failure_injected or run_with_injected_failure(
            store, start_watcher, FACTS.values()
        )
        start_watcher(store).awaitTermination()
    return failure_injected
