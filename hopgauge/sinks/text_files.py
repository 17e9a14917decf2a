"""Write text files with caller-specified names from the executors.

Spark's built-in writers generate their own file names, and partitioning by name would make them
commit millions of folders sequentially.
"""

from __future__ import annotations

import itertools
import operator
import os
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from hopgauge.sources.text_files import list_files
from hopgauge.store.folders import Folder


def write_text_files(
    chunks_df: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> int:
    """Write each row's ``text`` to the file named by ``file_name`` and return the file count.

    Each file is written atomically and overwrites any file of the same name, so task retries are
    idempotent. Arrow buffers are streamed directly to the file, which need not fit in memory.

    Args:
        chunks_df: Rows with ``file_name`` and ``text``. Names derived from data must be escaped
            with ``functions.files.escape_name``. An optional ``modified_second`` column (epoch
            seconds) sets the modification time of local files.
        folder: The output folder. File names may include subfolders.
        order_by: The columns that order the chunks within a file.
    """
    destination = Folder(chunks_df.sparkSession, folder)
    destination.create()
    mtime_sql = (
        "modified_second" if "modified_second" in chunks_df.columns else "bigint(NULL)"
    )
    file_counts_df = (
        chunks_df.repartition("file_name")
        .sortWithinPartitions("file_name", *order_by)
        .selectExpr(
            "file_name", f"{mtime_sql} AS modified", "CAST(text AS BINARY) AS content"
        )
        .mapInArrow(partial(_write, url=destination.arrow_url), "n_files bigint")
    )
    return file_counts_df.selectExpr("coalesce(sum(n_files), 0)").first()[0]


def publish_drafts(spark: SparkSession, drafts: str) -> None:
    """Move the files in ``drafts`` to its parent folder, overwriting existing files. Idempotent."""
    source = Folder(spark, drafts)
    if source.exists(""):
        commit_files = partial(_commit_files, url=source.arrow_url)
        list_files(spark, drafts).select("path").mapInArrow(
            commit_files, "path string"
        ).count()


def _write(batches: Iterator[pa.RecordBatch], url: str) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(url)
    n_files = 0
    for (name, mtime), chunks in itertools.groupby(
        _iter_file_chunks(batches), operator.itemgetter(0, 1)
    ):
        target = f"{root}/{name}"
        temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(posixpath.dirname(target))
        with fs.open_output_stream(temp_path) as stream:
            stream.writelines(content for *_, content in chunks)
        if mtime is not None and fs.type_name == "local":
            os.utime(temp_path, (mtime, mtime))
        fs.move(temp_path, target)
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int | None, pa.Buffer]]:
    """Yield (name, mtime, content) per file and batch, slicing Arrow's contiguous data buffer."""
    for names, mtimes, texts in (batch.columns for batch in batches):
        _, offsets_buffer, data = texts.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)
        run_ends = pc.run_end_encode(names).run_ends.to_pylist()
        for start, end in itertools.pairwise([0, *run_ends]):
            yield names[start].as_py(), mtimes[start].as_py(), data[
                offsets[start] : offsets[end]
            ]


def _commit_files(
    batches: Iterator[pa.RecordBatch], url: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(url)
    for batch in batches:
        for path in batch["path"].to_pylist():
            source = f"{root}/{path}"
            target = f"{posixpath.dirname(root)}/{path}"
            if fs.get_file_info(source).type != FileType.NotFound:
                fs.create_dir(posixpath.dirname(target))
                fs.move(source, target)
        yield batch
