"""Test data builders. All rows and files here are synthetic."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hopgauge.feeds import RADIO, RF, Feed
from hopgauge.sources.tables import (
    LANDING_FILES_SCHEMA,
    LEGACY_HOURLY_SCHEMA,
    feed_schema,
    to_ddl,
)

RADIO_FILE = f"{RADIO.prefix}_20200313_001500.txt"
RF_FILE = f"{RF.prefix}_20200313_001500.txt"

# In both files, reading 5 is filtered out and reading 6 has no join match. They have the
# highest levels, so including either by mistake would change the rollups.
RADIO_TEXT = """\
NodeName,Position,IdLogNum,Time,NeAlias,NeType,Object,MaxRxLevel,FailureDescription
n,0,1,2020-03-12 00:15:00,A,T1,1/2/1_A_B,-40.5,-
n,0,2,2020-03-12 00:30:00,A,T1,1/2+3/1_A_B,-38.0,-
n,0,3,2020-03-12 01:00:00,A,T1,1/2.1/1_A_B,-45.0,Loss-of-frame
n,0,4,2020-03-12 00:15:00,B,T9,1/4/2_B_A,-50.0,-
n,0,5,2020-03-12 00:15:00,A,T1,1/2/1_A_B,-1.0,Link down
n,0,6,2020-03-12 00:45:00,A,T1,1/2/1_A_B,-2.0,-
n,0,7,2020-03-13 00:00:00,C,T2,1/5/1_C_A,,-
"""

RF_TEXT = """\
NodeName,Position,IdLogNum,Time,NeAlias,NeType,Object,FarEndTID,RFInputPower,MeanRxLevel1m,\
FailureDescription
n,0,1,2020-03-12 00:15:00,A,T1,1/2.1/1,B,-35.0,0,-
n,0,2,2020-03-12 00:30:00,A,T1,1/3.1/1,B,-41.0,0,-
n,0,3,2020-03-12 01:00:00,A,T1,1/2.1/1,B,-47.5,0,-
n,0,4,2020-03-12 00:15:00,B,T1,1/4.2/1,A,-42.0,0,Link down
n,0,5,2020-03-12 00:15:00,A,T1,1/2.1/1, ---- ,-1.0,0,-
n,0,6,2020-03-12 00:45:00,A,T1,1/2/1,B,-2.0,0,-
n,0,7,2020-03-13 00:00:00,C,T2,1/5.1/1,A,-60.0,0,-
"""

HOURLY_ROWS = [
    (datetime(2020, 3, 12, 0), "A", "T1", -35.0, -38.0, 3.0),
    (datetime(2020, 3, 12, 0), "B", "T1", -42.0, -50.0, 8.0),
    (datetime(2020, 3, 12, 1), "A", "T1", -47.5, -45.0, -2.5),
    (datetime(2020, 3, 13, 0), "C", "T2", -60.0, None, None),
]
DAILY_ROWS = [HOURLY_ROWS[0], HOURLY_ROWS[1], HOURLY_ROWS[3]]

MIDNIGHT = datetime(2024, 3, 10)

SCHEMAS = {
    "radio_feed": feed_schema(RADIO),
    "rf_feed": feed_schema(RF),
    "landing_files": LANDING_FILES_SCHEMA,
    "legacy_hourly": LEGACY_HOURLY_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = itertools.count(10**9)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(minutes=minutes)


def radio_row(minutes: float = 0, level: object = -40, **fields: object) -> dict:
    """Build a valid radio row that joins to the ``rf_row`` with the same timestamp."""
    radio_fields = {
        "object_address": "1/2/1_A_B",
        "max_rx_level": _to_optional_str(level),
    }
    return _make_base_row(RADIO_FILE, minutes) | radio_fields | fields


def rf_row(minutes: float = 0, level: object = -42, **fields: object) -> dict:
    """Build a valid RF row."""
    rf_fields = {
        "object_address": "1/2.1/1",
        "far_end_tid": "B",
        "rf_input_power": _to_optional_str(level),
    }
    return _make_base_row(RF_FILE, minutes) | rf_fields | fields


def make_delivery(file_name: str, text: str, minutes: float = 0) -> dict:
    """Build a file delivery record with a monotonically increasing ID."""
    return dict(
        delivery_id=next(_ids),
        source_file=file_name,
        arrived_at=at(minutes),
        file_text=text,
    )


def _make_base_row(source_file: str, minutes: float) -> dict:
    return {
        "line_id": next(_ids),
        "source_file": source_file,
        "arrived_at": at(minutes + 5),
        "time_text": str(at(minutes)),
        "ne_alias": "A",
        "ne_type": "T1",
        "failure_description": "-",
    }


def _to_optional_str(value: object) -> str | None:
    return None if value is None else str(value)


def to_arrow(rows: Iterable[dict], schema: Mapping[str, str]) -> pa.Table:
    """Convert rows to an Arrow table with the given schema; missing fields are null."""
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that it needs no Python workers."""
    schema = dict(column.split() for column in ddl.split(", "))
    return _make_df_from_dicts(spark, schema, (dict(zip(schema, row)) for row in rows))


def _make_df_from_dicts(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), to_ddl(schema))


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw feed rows."""
    return _make_df_from_dicts(spark, feed_schema(feed), rows)


def make_delivery_df(spark: SparkSession, *deliveries: dict) -> DataFrame:
    """Create a DataFrame of file deliveries."""
    return _make_df_from_dicts(spark, LANDING_FILES_SCHEMA, deliveries)


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all four input tables as Parquet; omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(to_arrow(rows.get(name, ()), schema), folder / f"{name}.parquet")
    return str(folder)


def write_landing_file(path: Path, content: str | bytes, days_old: float = 0) -> None:
    """Write a file to a landing folder, backdating its modification time by ``days_old``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime = path.stat().st_mtime - timedelta(days=days_old).total_seconds()
    os.utime(path, (mtime, mtime))
