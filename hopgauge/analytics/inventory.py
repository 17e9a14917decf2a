"""Network equipment inventory and its change history, derived from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.lookups import look_up, never_broadcast
from hopgauge.operators.ordered import with_cumulative_aggregates, with_previous_row
from hopgauge.operators.pairing import PORT_KEY
from hopgauge.operators.readings import (
    ELEMENT_TYPE,
    FEED_COUNT_AGGS,
    FIRST_LAST_SEEN_AGGS,
    SERIES_KEY,
    filter_series_rows,
    filter_valid_timestamps,
)
from hopgauge.store import Table

TYPE_HISTORY = Table(
    "element_type_history",
    {
        "ne_alias": "string",
        "version_no": "int",
        "ne_type": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "n_times": "bigint",
    },
)


def _latest_by_arrival(column: str) -> str:
    return f"max(struct(arrived_at, line_id, {column})).{column}"


def _select_rows_with_type(raw: DataFrame) -> DataFrame:
    return filter_valid_timestamps(
        raw.filter(fields.is_non_empty("ne_alias", "ne_type"))
    )


def element_directory(rows: DataFrame) -> DataFrame:
    """List each alias and type in the unioned feeds, with its surrogate key and how many share it."""
    return (
        rows.selectExpr(
            "feed",
            f"{fields.empty_to_null('ne_alias')} AS ne_alias",
            ELEMENT_TYPE,
            f"{clock.try_parse_time('time_text')} AS datetime_key",
        )
        .groupBy("ne_alias", "ne_type")
        .agg(*named_columns(**FEED_COUNT_AGGS, **FIRST_LAST_SEEN_AGGS))
        .selectExpr("*", f"{fields.network_sid('ne_alias', 'ne_type')} AS network_sid")
        .selectExpr(
            "ne_alias",
            "ne_type",
            "network_sid",
            "count(*) OVER (PARTITION BY network_sid) AS n_sharing",
            *FEED_COUNT_AGGS,
            *FIRST_LAST_SEEN_AGGS,
        )
    )


def find_alias_variants(rows: DataFrame) -> DataFrame:
    """Find aliases that differ from a more frequent one only in surrounding whitespace or case."""
    alias_counts = (
        rows.filter(fields.is_non_empty("ne_alias"))
        .groupBy("ne_alias")
        .agg(
            *named_columns(
                plain=f"lower({fields.trim_whitespace('ne_alias')})", **FEED_COUNT_AGGS
            )
        )
    )
    most_frequent = "min(struct(-n_radio - n_rf, ne_alias)).ne_alias"
    canonical_aliases = alias_counts.groupBy("plain").agg(
        *named_columns(usual_alias=most_frequent)
    )
    variants = look_up(alias_counts, canonical_aliases, ["plain"]).filter(
        "ne_alias <> usual_alias"
    )
    return variants.select("ne_alias", "usual_alias", *FEED_COUNT_AGGS)


def find_type_conflicts(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Find elements whose type differs between the two raw feeds at the same timestamp."""
    return _find_feed_conflicts(
        _select_rows_with_type(rf),
        _select_rows_with_type(radio),
        ["ne_alias"],
        "ne_type",
        "type",
    )


def far_end_conflicts(rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    """Find ports whose far-end terminal differs between the two feeds at the same timestamp."""
    far_end = fields.empty_to_null(fields.trim_whitespace("far_end_tid"))
    radio_with_far_end = radio_facts.filter("object_address RLIKE '_[^_]'")
    return _find_feed_conflicts(
        rf_facts, radio_with_far_end, PORT_KEY, far_end, "far_end"
    )


def _find_feed_conflicts(
    rf: DataFrame, radio: DataFrame, keys: list[str], value_expr: str, suffix: str
) -> DataFrame:
    join_keys = [*keys, "datetime_key"]
    radio_values = radio.selectExpr(
        *join_keys, f"{value_expr} AS radio_{suffix}"
    ).distinct()
    rf_values = rf.selectExpr(*join_keys, f"{value_expr} AS rf_{suffix}").distinct()
    return (
        radio_values.join(never_broadcast(rf_values), join_keys)
        .filter(f"radio_{suffix} <> rf_{suffix}")
        .groupBy(*keys, f"radio_{suffix}", f"rf_{suffix}")
        .agg(*named_columns(n_times="count(*)", **FIRST_LAST_SEEN_AGGS))
    )


def build_type_history(rf: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of element types, using the latest arrival for each timestamp."""
    element_types = (
        _select_rows_with_type(rf)
        .groupBy("ne_alias", "datetime_key")
        .agg(*named_columns(ne_type=_latest_by_arrival("ne_type")))
    )
    new_version_flag = "IF(previous.ne_type = ne_type, 0, 1)"
    versioned = with_cumulative_aggregates(
        with_previous_row(element_types, ["ne_alias"], "ne_type"),
        ["ne_alias"],
        ["datetime_key"],
        clock.to_date("datetime_key"),
        {"n_opened": ("sum", new_version_flag)},
    )
    # Assign each row to its version. The first row of a version also closes the previous version.
    version_assignments = f"""stack(2,
        coalesce(n_opened, 0) + {new_version_flag}, false,
        IF({new_version_flag} = 1, n_opened, NULL), true) AS (version_no, closes)"""
    return (
        versioned.selectExpr("ne_alias", "ne_type", "datetime_key", version_assignments)
        .filter("version_no IS NOT NULL")
        .groupBy("ne_alias", *named_columns(version_no="int(version_no)"))
        .agg(
            *named_columns(
                ne_type="max(ne_type) FILTER (WHERE NOT closes)",
                valid_from="min(datetime_key)",
                valid_to="max(datetime_key) FILTER (WHERE closes)",
                n_times="count_if(NOT closes)",
            )
        )
    )


def far_end_changes(rf: DataFrame) -> DataFrame:
    """Find the timestamps at which an RF port's far-end terminal changes."""
    far_ends = (
        filter_series_rows(rf)
        .selectExpr("*", f"{fields.trim_whitespace('far_end_tid')} AS far_end")
        .filter(f"far_end NOT IN ('', '{fields.UNUSED_FAR_END}')")
        .groupBy(*SERIES_KEY, "datetime_key")
        .agg(*named_columns(far_end=_latest_by_arrival("far_end")))
    )
    return (
        with_previous_row(far_ends, SERIES_KEY, "far_end")
        .filter("previous.far_end <> far_end")
        .selectExpr(
            *SERIES_KEY,
            "datetime_key AS changed_at",
            "previous.datetime_key AS previous_seen",
            "previous.far_end AS old_far_end",
            "far_end AS new_far_end",
        )
    )
