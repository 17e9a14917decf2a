"""Write pages to WARC archives, and list the records of existing archives with their hashes.

Tasks stream the files through PyArrow's file systems, so no archive has to fit into memory.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hopgauge.functions import literal
from hopgauge.llm.documents import checkpoint_to_parquet
from hopgauge.store.folders import Folder

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 16
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096
_SPLITS_PER_TASK = 8
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "hash": pa.binary(),
        "target_uri": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Write each ``url`` and ``html`` as a record, and return ``n_records`` per ``archive``.

    Every record is a separate gzip member. Each task rolls over to a new archive after
    ``archive_bytes`` of uncompressed records, so no shuffle is needed. Archives are committed
    atomically, and a retried task overwrites its own output. Null fields are written as empty
    strings, and rows are not deduplicated.
    """
    destination = Folder(pages.sparkSession, folder)
    destination.create()
    url = destination.arrow_url

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(url)
        named_records = _assign_archive_names(batches, archive_bytes)
        for name, records in itertools.groupby(named_records, operator.itemgetter(0)):
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            n_records = 0
            with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
                for n_records, (_, record) in enumerate(records, 1):
                    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_FORMAT)
                    stream.write(compressor.compress(record) + compressor.flush())
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"archive": [name], "n_records": [n_records]})

    records = _build_resource_records(pages, captured_at).selectExpr(
        "spark_partition_id()", "record"
    )
    return checkpoint_to_parquet(
        records.mapInArrow(write_partition, "archive string, n_records bigint")
    )


def _build_resource_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    header_template = (
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\n"
        "WARC-Target-URI: %s\r\nContent-Type: text/html; charset=utf-8\r\n"
        "Content-Length: %s\r\n\r\n"
    )
    uri = r"replace(replace(coalesce(url, ''), '\r', '%0D'), '\n', '%0A')"
    header_expr = (
        f"format_string({literal(header_template)}, uuid(), {uri}, octet_length(block))"
    )
    return pages.selectExpr("url", "coalesce(html, '') AS block").selectExpr(
        rf"binary(concat({header_expr}, block, '\r\n\r\n')) AS record"
    )


def _assign_archive_names(
    batches: Iterable[pa.RecordBatch], archive_bytes: int
) -> Iterator[tuple[str, bytes]]:
    n_bytes = 0
    for partition_ids, records in (batch.columns for batch in batches):
        for partition_id, record in zip(
            partition_ids.to_pylist(), map(pa.BinaryScalar.as_py, records)
        ):
            yield f"pages-{partition_id:05d}-{n_bytes // archive_bytes:05d}.warc.gz", record
            n_bytes += len(record)


def hash_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record of the ``.warc`` and ``.warc.gz`` files in a folder, recursively.

    Each row has the ``archive``'s relative path, the record's ``offset`` and ``length``, the
    SHA-256 ``hash`` of its stored bytes and its ``target_uri``. A corrupt byte range yields a row
    with a null URI that extends to the next candidate record, so every byte is hashed and
    corruption never hides later records. An empty file or folder yields no rows.
    """
    source = Folder(spark, folder)
    url = source.arrow_url

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(url)
        for name in itertools.chain.from_iterable(
            batch[0].to_pylist() for batch in batches
        ):
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{name}"), _BUFFER_BYTES
            ) as file:
                rows = (
                    (name, *record)
                    for record in _iter_records(file, name.endswith(".gz"))
                )
                while columns := list(zip(*itertools.islice(rows, _ROWS_PER_BATCH))):
                    yield pa.record_batch(columns, schema=_RECORD_SCHEMA)

    archive_paths = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}")
        .load(source.pattern)
        .selectExpr(f"substring(path, {len(source.url) + 2})")
    )
    # Coalesce, as Spark would otherwise start a task for every few files, however small they are.
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(archive_paths.rdd.getNumPartitions() // _SPLITS_PER_TASK, n_cores)
    return archive_paths.coalesce(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _iter_records(
    file: BinaryIO, is_gzip: bool
) -> Iterator[tuple[int, int, bytes, str | None]]:
    parse_record, magic = (
        (_parse_gzip_member, _GZIP_MAGIC)
        if is_gzip
        else (_parse_plain_record, _WARC_MAGIC)
    )
    offset, size = 0, file.seek(0, io.SEEK_END)
    while offset < size:
        end, header = parse_record(file, offset, size) or (
            _find_magic(file, magic, offset + 1),
            b"",
        )
        digest = hashlib.sha256()
        file.seek(offset)
        for position in range(offset, end, _BUFFER_BYTES):
            digest.update(file.read(min(_BUFFER_BYTES, end - position)))
        yield offset, end - offset, digest.digest(), _get_header_field(
            header, b"WARC-Target-URI"
        )
        offset = end


def _parse_gzip_member(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at ``offset``.

    Return None if the member fails to decompress or its checksum does not match.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    prefix = b""
    position = file.seek(offset)
    while not decompressor.eof and position < size:
        compressed = file.read(_READ_BYTES)
        position += len(compressed)
        try:
            prefix += decompressor.decompress(compressed)[
                : _MAX_HEADER_BYTES - len(prefix)
            ]
        except zlib.error:
            return None
    if not decompressor.eof:
        return None
    return (
        position - len(decompressor.unused_data),
        prefix.partition(_HEADER_TERMINATOR)[0],
    )


def _parse_plain_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the uncompressed record at ``offset``.

    Return None if the header is invalid or the record does not match its ``Content-Length``.
    """
    file.seek(offset)
    header = file.read(_MAX_HEADER_BYTES).partition(_HEADER_TERMINATOR)[0]
    length = _get_header_field(header, b"Content-Length") or ""
    if not header.startswith(_WARC_MAGIC) or not re.fullmatch("[0-9]{1,18}", length):
        return None
    end = offset + len(header) + int(length) + 2 * len(_HEADER_TERMINATOR)
    file.seek(min(end - len(_HEADER_TERMINATOR), size))
    return (
        (end, header)
        if file.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
        else None
    )


def _find_magic(file: BinaryIO, magic: bytes, position: int) -> int:
    """Return the offset of the next occurrence of ``magic``, or the file size if there is none."""
    while True:
        file.seek(position)
        chunk = file.read(_READ_BYTES)
        if magic in chunk:
            return position + chunk.index(magic)
        if len(chunk) < _READ_BYTES:
            return position + len(chunk)
        position += _READ_BYTES - len(magic)


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\r\n" + name + rb":([^\r]*)", header)
    return match and match[1].strip().decode(errors="replace")
