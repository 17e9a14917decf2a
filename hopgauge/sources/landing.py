"""List and read the files in the landing folder as deliveries.

Senders must move files in only once they are complete. A correction is either a file with the
same name in another subfolder or a new file at the same path. Loaded files may be removed.

A file's arrival time is when it is first listed, regardless of its age. Files with the same name
in one listing are ordered by modification time. A transfer agent can set the arrival time and
delivery id explicitly by placing the file in a *stamped* folder such as
``arrived-2024-03-12T00.04.09-id-31``. File names in stamped folders are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hopgauge.feeds import FEEDS, Feed
from hopgauge.functions import clock, files
from hopgauge.operators.deliveries import route_feed
from hopgauge.session import materialized
from hopgauge.sources.text_files import list_files, read_pieces

_STAMP_PATTERN = r"(?:\A|/)arrived-([\d-]+)T(\d\d)\.(\d\d)\.([\d.]+)-id-(-?\d+)/[^/]*\z"


def stamped_path_sql(name: str, arrived_at: str, delivery_id: str) -> str:
    """Return SQL for a relative path that encodes a delivery's arrival time and id."""
    timestamp_sql = f"translate(CAST({arrived_at} AS STRING), ' :', 'T.')"
    return f"concat('arrived-', {timestamp_sql}, '-id-', {delivery_id}, '/', {files.escape_name(name)})"


def list_deliveries(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """List the feeds' files with ``delivery_id``, ``source_file`` and ``arrived_at``.

    No file is opened. Each version of a file has its own id, which is stable across listings.
    """
    path_sql = files.unwrap_name("path")
    name_sql = f"substring_index({path_sql}, '/', -1)"
    day, hour, minute, second, stamped_id = (
        f"regexp_extract({path_sql}, r'{_STAMP_PATTERN}', {group})"
        for group in range(1, 6)
    )
    stamped_at_sql = f"try_cast(concat({day}, ' ', {hour}, ':', {minute}, ':', {second}) AS TIMESTAMP_NTZ)"
    now_sql = clock.time_literal(datetime.now(timezone.utc).replace(tzinfo=None))
    version_no_sql = (
        "row_number() OVER (PARTITION BY source_file ORDER BY modified_ns, path)"
    )
    files_df = list_files(spark, folder).selectExpr(
        "*",
        f"coalesce(try_cast({stamped_id} AS BIGINT), xxhash64(path, version)) AS delivery_id",
        f"IF({stamped_id} = '', {name_sql}, {files.unescape_name(name_sql)}) AS source_file",
    )
    return route_feed(files_df, *feeds).selectExpr(
        "* EXCEPT (feed, modified_ns)",
        f"coalesce({stamped_at_sql}, {now_sql} + {version_no_sql} * INTERVAL '0.000001' SECOND) AS arrived_at",
    )


def read_landing(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read all files of the given feeds in chunks. Other files are not opened."""
    return read_pieces(materialized(list_deliveries(spark, folder, feeds)), folder)
