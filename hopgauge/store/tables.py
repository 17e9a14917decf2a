"""Definitions of the core tables. Other jobs define their tables in their own modules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS, RADIO, RF, Feed
from hopgauge.functions import files
from hopgauge.operators.deliveries import DELIVERY_KEY, LINE_COUNT_COLUMNS
from hopgauge.operators.pairing import JOIN_KEY
from hopgauge.sources.tables import feed_schema, to_ddl

FILE_DATE = files.extract_file_date("source_file")

# With dictionary encoding disabled, Parquet v2 uses delta encoding for integer columns.
_BULK_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#line_id": "false",
    "parquet.enable.dictionary#line_no": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The table's folder name in the store.
        schema: Column types by name. Writes resolve columns by name, never by position.
        dated_by: SQL expression for the timestamp or date to partition by, if any.
        rebalance: Whether to shuffle rows into evenly sized files on write.
        by_hour: Whether files also store each row's epoch hour, enabling data skipping by hour.
            Parquet statistics cannot be used for this on ``timestamp_ntz`` columns.
    """

    name: str
    schema: Mapping[str, str]
    dated_by: str | None = None
    rebalance: bool = True
    by_hour: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return to_ddl(self.schema)

    @property
    def options(self) -> dict[str, str]:
        """The Parquet writer options.

        The ``by_hour`` tables are the large ones, so they use compact encodings. Their readers
        skip data by hour and do not need min/max statistics on string columns.
        """
        if not self.by_hour:
            return {}
        string_columns = (
            name for name, dtype in self.schema.items() if dtype == "string"
        )
        return _BULK_OPTIONS | {
            f"parquet.column.statistics.enabled#{c}": "false" for c in string_columns
        }

    def padded(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as nulls."""
        existing_columns = df.columns
        return df.selectExpr(
            "*", *(f"NULL AS {c}" for c in self.schema if c not in existing_columns)
        )


def _define_fact_table(feed: Feed) -> Table:
    column_types = {
        "network_sid": "int",
        "datetime_key": "timestamp_ntz",
        feed.level: "double",
    }
    schema = {
        column: column_types.get(column, "string") for column in feed.fact_columns
    }
    schema["extras"] = "map<string,string>"
    # A fact has a line_id if it came from a feed table, otherwise a delivery_id and a line_no.
    lineage_schema = {
        "source_file": "string",
        "line_id": "bigint",
        "delivery_id": "bigint",
        "line_no": "int",
        "load_no": "int",
    }
    # Facts are the bulk of the store, so they load without a shuffle and are compacted later.
    name = f"{feed.name}_facts"
    return Table(
        name, schema | lineage_schema, "datetime_key", rebalance=False, by_hour=True
    )


FACTS = {feed: _define_fact_table(feed) for feed in FEEDS}

_COMBINED_FACT_SCHEMA = {"feed": "string", **FACTS[RADIO].schema, **FACTS[RF].schema}

# Late facts that arrived after their date partition had expired.
SET_ASIDE_FACTS = Table("set_aside_facts", _COMBINED_FACT_SCHEMA, "datetime_key")

# Facts superseded by a later delivery, limited to the columns that the rollups need.
SUPERSEDED_FACTS = Table(
    "superseded_facts",
    {
        name: _COMBINED_FACT_SCHEMA[name]
        for name in ("feed", *DELIVERY_KEY, *JOIN_KEY, "ne_type", RADIO.level, RF.level)
    },
    "datetime_key",
)

EXPIRED_COUNTS = Table(
    "expired_counts",
    {"event_date": "date", "ne_alias": "string", "n_expired": "bigint"},
    "event_date",
)

_FILE_DAY_SCHEMA = {
    "feed": "string",
    "source_file": "string",
    "load_no": "int",
    "event_date": "date",
}

# Index of the dates on which each loaded file has facts, so that replacing a file needs no scan.
FACT_FILES = Table(
    "fact_files",
    _FILE_DAY_SCHEMA
    | {
        "delivery_id": "bigint",
        "n_facts": "bigint",
        "n_levels": "bigint",
        "level_sum": "double",
    },
    FILE_DATE,
)

# Tombstones for files whose facts are logically deleted but not yet removed by compaction.
RETIRED_FILES = Table("retired_files", _FILE_DAY_SCHEMA, "event_date")

QUARANTINED_ROWS = Table(
    "quarantined_rows",
    {"feed": "string", "reason": "string"} | feed_schema(RADIO) | feed_schema(RF),
    "arrived_at",
    rebalance=False,
)

ROLLUP_SCHEMA = {
    "datetime_key": "timestamp_ntz",
    "ne_alias": "string",
    "ne_type": "string",
    "rf_input_power": "double",
    "max_rx_level": "double",
    "rsl_deviation": "double",
}

ROLLUPS = {
    "hour": Table("hourly_rollup", ROLLUP_SCHEMA, "datetime_key"),
    "day": Table("daily_rollup", ROLLUP_SCHEMA, "datetime_key"),
}

LEDGER_TABLE = Table(
    "ledger",
    {
        "delivery_id": "bigint",
        "source_file": "string",
        "feed": "string",
        "arrived_at": "timestamp_ntz",
        "encoding": "string",
        "header_line": "string",
        "accepted": "boolean",
        "missing_columns": "string",
        "n_lines": "bigint",
        "text_digest": "string",
        "took_over": "boolean",
    },
    FILE_DATE,
)

LOAD_REPORT_TABLE = Table(
    "load_report",
    {"delivery_id": "bigint", "source_file": "string"}
    | dict.fromkeys(LINE_COUNT_COLUMNS, "bigint"),
    FILE_DATE,
)

QUARANTINED_LINES_TABLE = Table(
    "quarantined_lines",
    {
        "delivery_id": "bigint",
        "line_no": "int",
        "source_file": "string",
        "feed": "string",
        "reason": "string",
        "line_text": "string",
    },
    FILE_DATE,
)

CORE_TABLES = {
    table.name: table
    for table in (
        *FACTS.values(),
        *ROLLUPS.values(),
        LEDGER_TABLE,
        LOAD_REPORT_TABLE,
        QUARANTINED_LINES_TABLE,
        QUARANTINED_ROWS,
        SET_ASIDE_FACTS,
        SUPERSEDED_FACTS,
        EXPIRED_COUNTS,
    )
}
