"""List and read text files of any size on the executors.

Spark's file sources skip empty files, never reprocess a path, keep every path in memory and
provide no line numbers. Instead, tasks list folders and read byte ranges through PyArrow. Python
handles each range as a single value, and lines are split in the JVM.
"""

from __future__ import annotations

import codecs
import contextlib
import math
import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hopgauge.operators.lookups import broadcast_if_small
from hopgauge.session import materialized
from hopgauge.store.folders import Folder

CHUNK_BYTES = 8 << 20

_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_SEARCH_BYTES = 4096
_ENCODING_BY_BOM = {codecs.BOM_UTF16_LE: "UTF-16LE", codecs.BOM_UTF16_BE: "UTF-16BE"}

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_ns": pa.int64(),
        "version": pa.string(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "piece_no": pa.int64(),
        "encoding": pa.string(),
        "file_text": pa.string(),
        "n_ended": pa.int64(),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder``, including empty ones, without opening them.

    Each row has the relative ``path``, ``n_bytes``, ``modified_ns``, and a ``version`` that changes
    when the file is rewritten. Files and folders starting with ``.`` or ``_`` are skipped.
    """
    url = Folder(spark, folder).arrow_url
    schema = from_arrow_schema(_LISTING_SCHEMA)
    root_df = (
        spark.range(1, numPartitions=1)
        .selectExpr("'' AS path", "true AS is_folder")
        .to(schema)
    )
    return (
        root_df.mapInArrow(partial(_expand_folders, url=url, recursive=False), schema)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(_expand_folders, url=url, recursive=True), schema)
        .where("NOT is_folder AND path NOT RLIKE '(^|/)[._]'")
        .drop("is_folder")
    )


def read_pieces(
    files_df: DataFrame,
    folder: str,
    materialize: Callable[[DataFrame], DataFrame] = materialized,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the listed files once, in line-aligned chunks, and save the chunks with ``materialize``.

    Each row of ``files_df`` is repeated per chunk, with ``piece_no`` (0-based), ``encoding``,
    ``file_text`` and ``line_offset``. Every chunk starts with the file's first line, so it can be
    parsed as a standalone file. Adding the offset converts chunk line numbers to file line numbers.
    Files without a byte-order mark are decoded as UTF-8. Files modified since listing are skipped.
    """
    piece_bytes += piece_bytes % 2
    chunks_per_file_sql = f"greatest(n_bytes - 1, 0) DIV {piece_bytes} + 1"
    n_chunks, n_bytes = (
        files_df.selectExpr(f"sum({chunks_per_file_sql})", "sum(n_bytes)")
        .fillna(0)
        .first()
    )
    n_tasks = max(
        math.ceil((n_bytes + n_chunks * _OPEN_COST_BYTES + 1) / _TASK_BYTES),
        min(n_chunks, files_df.sparkSession.sparkContext.defaultParallelism),
    )
    read_chunks = partial(
        _read_chunks,
        url=Folder(files_df.sparkSession, folder).arrow_url,
        size=piece_bytes,
    )
    chunks_df = materialize(
        files_df.selectExpr(
            "path",
            "version",
            f"explode(sequence(0L, {chunks_per_file_sql} - 1)) AS piece_no",
        )
        .repartition(n_tasks, "path", "piece_no")
        .mapInArrow(read_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )
    window_prefix = (
        "PARTITION BY path ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    offsets_df = chunks_df.selectExpr(
        "path",
        "piece_no",
        f"int(sum(n_ended) OVER ({window_prefix} CURRENT ROW) - n_ended) AS line_offset",
        f"every(n_ended IS NOT NULL) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS is_whole",
    )
    metadata_df = broadcast_if_small(
        offsets_df.where("is_whole").join(files_df, "path"), n_chunks
    )
    return chunks_df.join(metadata_df, ["path", "piece_no"]).drop("n_ended", "is_whole")


def _expand_folders(
    batches: Iterator[pa.RecordBatch], url: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row with the folder's entries and pass file rows through unchanged."""
    fs, root = FileSystem.from_uri(url)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_LISTING_SCHEMA)
        entries = [
            {
                "path": entry.path[len(root) :].lstrip("/"),
                "is_folder": entry.type == FileType.Directory,
                "n_bytes": entry.size,
                "modified_ns": entry.mtime_ns,
                "version": _get_file_version(fs, entry),
            }
            for path in batch["path"].filter(batch["is_folder"]).to_pylist()
            for entry in fs.get_file_info(
                FileSelector(f"{root}/{path}", bool(path), recursive)
            )
        ]
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _get_file_version(fs: FileSystem, entry: FileInfo) -> str:
    """Build a version from size and mtime. Local files add ctime, which senders cannot set."""
    version = f"{entry.size} {entry.mtime_ns}"
    if fs.type_name == "local":
        with contextlib.suppress(FileNotFoundError):
            version += f" {os.stat(entry.path).st_ctime_ns}"
    return version


def _read_chunks(
    batches: Iterator[pa.RecordBatch], url: str, size: int
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(url)
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        path = f"{root}/{chunk['path']}"
        with contextlib.suppress(FileNotFoundError), fs.open_input_file(path) as file:
            encoding, text = _read_chunk_text(file, chunk["piece_no"] * size, size)
            if _get_file_version(fs, fs.get_file_info(path)) == chunk["version"]:
                n_line_breaks = text.count("\n") + text.count("\r") - text.count("\r\n")
                chunk |= {
                    "encoding": encoding,
                    "file_text": text,
                    "n_ended": n_line_breaks - 1,
                }
        yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)


def _read_chunk_text(file: pa.NativeFile, position: int, size: int) -> tuple[str, str]:
    """Return the encoding and the chunk text: the header plus the lines starting in this byte range."""
    encoding = _ENCODING_BY_BOM.get(file.read(2), "UTF-8")

    def read_lines(start: int, stop: int) -> str:
        start, stop = (
            _find_line_start(file, offset, encoding) for offset in (start, stop)
        )
        return (
            file.read_at(stop - start, start).decode(encoding, "replace")
            if start < stop
            else ""
        )

    if position == 0:
        return encoding, read_lines(0, size)
    header = re.split("[\r\n]", read_lines(0, 2))[0]
    return encoding, f"{header}\n{read_lines(position, position + size)}"


def _find_line_start(file: pa.NativeFile, position: int, encoding: str) -> int:
    """Return the offset of the first line start at or after ``position``, or the file size if none."""
    if position == 0:
        return 0
    carriage_return = "\r".encode(encoding)
    line_feed = "\n".encode(encoding)
    unit_bytes, size = len(line_feed), file.size()
    line_break_pattern = re.compile(
        b"(?s)(?:.{%d})*?(%b|%b)" % (unit_bytes, carriage_return, line_feed)
    )
    for start in range(position - unit_bytes, size, _SEARCH_BYTES):
        if match := line_break_pattern.match(
            file.read_at(min(_SEARCH_BYTES, size - start), start)
        ):
            end = start + match.end()
            may_be_crlf = match[1] == carriage_return and end + unit_bytes <= size
            return (
                end + unit_bytes
                if may_be_crlf and file.read_at(unit_bytes, end) == line_feed
                else end
            )
    return size
