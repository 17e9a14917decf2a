"""Maintain a table with the latest version of each radio reading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import fields, named_columns
from hopgauge.operators.readings import SERIES_KEY, filter_series_rows
from hopgauge.plans.merging import merge_by_date
from hopgauge.store import Store, Table

LATEST_READINGS = Table(
    "latest_radio_readings",
    {
        "ne_alias": "string",
        "object_address": "string",
        "datetime_key": "timestamp_ntz",
        "line_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "max_rx_level": "double",
        "failure_description": "string",
        "n_versions": "bigint",
        "lowest_level": "double",
        "highest_level": "double",
    },
    "datetime_key",
)

_READING_KEY = [*SERIES_KEY, "datetime_key"]


def upsert_readings(store: Store, radio_df: DataFrame, load_name: str) -> bool:
    """Upsert raw radio rows, unless a load with this name has already been committed.

    The version with the latest ``arrived_at`` is kept, regardless of load order.
    """
    level_expr = fields.try_parse_level("max_rx_level")
    versions = filter_series_rows(radio_df).selectExpr(
        *_READING_KEY,
        "line_id",
        "arrived_at",
        "failure_description",
        "1L AS n_versions",
        *(
            f"{level_expr} AS {name}"
            for name in ("max_rx_level", "lowest_level", "highest_level")
        ),
    )
    return store.load_once(
        load_name,
        lambda load: merge_by_date(
            load, LATEST_READINGS, versions, _select_latest_version
        ),
    )


def _select_latest_version(versions: DataFrame) -> DataFrame:
    merged_df = versions.groupBy(*_READING_KEY).agg(
        *named_columns(
            newest="max(struct(arrived_at, line_id, max_rx_level, failure_description))",
            n_versions="sum(n_versions)",
            lowest_level="min(lowest_level)",
            highest_level="max(highest_level)",
        )
    )
    return merged_df.selectExpr("* EXCEPT (newest)", "newest.*")


def read_latest_readings(store: Store) -> DataFrame:
    """Return the latest readings, with ``is_conflict`` set where versions differ in level."""
    return store.read(LATEST_READINGS).selectExpr(
        "* EXCEPT (lowest_level, highest_level)",
        "coalesce(lowest_level < highest_level, false) AS is_conflict",
    )
