"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

MAX_CONCURRENT_ACTIONS = 32

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Cap partition discovery, which by default launches one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A load writes only a few date partitions per task, so concurrent writers can avoid a sort.
    OPEN_FILES_SETTING: "64",
    # Together, these two settings let each micro-batch reuse the previous batch's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("hopgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which is accessible to all executors.

    The folder is created under ``spark.checkpoint.dir``. Only a local session may leave that
    unset, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="hopgauge-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(
    rows: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``folder`` (a scratch path by default) and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics. Iterative jobs need them because
    size estimates multiply with every join. ``options`` are passed to the Parquet writer.
    """
    folder = folder or new_scratch_path(rows.sparkSession, "step")
    rows.write.options(**(options or {})).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_partitioned(
    rows: DataFrame,
    folder: str,
    *partitioning: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` as Parquet to a new ``folder``, partitioned by the ``partitioning`` columns.

    By default Spark first sorts each task's rows, which spills several times the output size.
    To avoid that, concurrent file writers are enabled unless the session already configures them.
    The setting is not restored, because other writes in progress rely on it until they finish.
    """
    conf = rows.sparkSession.conf
    if conf.get(OPEN_FILES_SETTING, None) is None:
        conf.set(OPEN_FILES_SETTING, DEFAULT_SETTINGS[OPEN_FILES_SETTING])
    rows.write.options(**(options or {})).partitionBy(*partitioning).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk for a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return their results in order."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
