"""Audits of the collectors' files. ``deliveries`` is the output of ``check_headers``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.feeds import FEEDS, Feed, case_by_feed
from hopgauge.functions import named_columns
from hopgauge.operators.deliveries import DELIVERY_KEY, explode_data_lines, route_feed
from hopgauge.operators.ordered import with_cumulative_aggregates
from hopgauge.session import materialized


def header_drift(deliveries: DataFrame) -> DataFrame:
    """List each feed's headers, with the columns added and removed relative to the most frequent."""
    header_stats = (
        deliveries.filter("header_line <> ''")
        .groupBy("feed", "header_line")
        .agg(
            *named_columns(
                n_deliveries="count(*)",
                first_arrived="min(arrived_at)",
                last_arrived="max(arrived_at)",
            )
        )
    )
    most_frequent = "min(struct(-n_deliveries, header_line)).header_line"
    baseline_headers = header_stats.groupBy("feed").agg(
        *named_columns(usual_line=most_frequent)
    )

    def diff_columns(left: str, right: str) -> str:
        return f"array_join(sort_array(array_except(split({left}, ','), split({right}, ','))), ',')"

    return header_stats.join(F.broadcast(baseline_headers), "feed").selectExpr(
        "* EXCEPT (usual_line)",
        "header_line = usual_line AS is_usual",
        f"{diff_columns('header_line', 'usual_line')} AS added_columns",
        f"{diff_columns('usual_line', 'header_line')} AS removed_columns",
    )


def redelivery_diff(deliveries: DataFrame) -> DataFrame:
    """Count unchanged, added and removed lines between consecutive accepted deliveries of a file.

    Lines are compared as multisets. Only redelivered files are split into lines.
    """
    accepted = deliveries.filter("accepted")
    redeliveries = materialized(
        with_cumulative_aggregates(
            accepted.select(*DELIVERY_KEY, "arrived_at", "header_line"),
            ["source_file"],
            ["arrived_at", "delivery_id"],
            block=None,
            aggregates={
                "previous": ("max", "struct(arrived_at, delivery_id, header_line)")
            },
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *DELIVERY_KEY,
            "previous.delivery_id AS previous_delivery_id",
            "previous.header_line <> header_line AS header_changed",
        )
    )
    diff_sides = redeliveries.selectExpr(
        "source_file",
        "delivery_id AS successor_id",
        "stack(2, delivery_id, true, previous_delivery_id, false) AS (delivery_id, is_new)",
    )
    diff_counts = (
        explode_data_lines(
            accepted.select(*DELIVERY_KEY, "file_text").join(diff_sides, DELIVERY_KEY)
        )
        .groupBy("source_file", "successor_id", "line_text")
        .agg(*named_columns(n_new="count_if(is_new)", n_old="count_if(NOT is_new)"))
        .withColumnRenamed("successor_id", "delivery_id")
        .groupBy(*DELIVERY_KEY)
        .agg(
            *named_columns(
                n_same="sum(least(n_new, n_old))",
                n_added="sum(greatest(n_new - n_old, 0))",
                n_removed="sum(greatest(n_old - n_new, 0))",
            )
        )
    )
    return redeliveries.join(diff_counts, DELIVERY_KEY, "left").selectExpr(
        "delivery_id",
        "source_file",
        "previous_delivery_id",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("n_same", "n_added", "n_removed")
        ),
        "header_changed",
    )


def unpaired_files(
    deliveries: DataFrame, raw_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Find file names, without the feed prefix, that are absent or rejected in either feed.

    A feed's file is ``present`` if its rows are in the raw table or a delivery was accepted,
    ``rejected`` if it was only delivered with an invalid header, and ``absent`` otherwise.
    """
    known_files = deliveries.select("feed", "source_file", "accepted")
    for feed, rows in raw_by_feed.items():
        loaded_files = route_feed(rows.select("source_file").distinct(), feed)
        known_files = known_files.unionByName(
            loaded_files.selectExpr("*", "true AS accepted")
        )

    prefix_length = case_by_feed(lambda feed: str(len(feed.prefix)))
    state_aggs = {f"{feed.name}_state": f"""
            CASE any(accepted) FILTER (WHERE feed = '{feed.name}')
              WHEN true THEN 'present' WHEN false THEN 'rejected' ELSE 'absent'
            END""" for feed in FEEDS}
    return (
        known_files.groupBy(
            *named_columns(name_suffix=f"substring(source_file, {prefix_length} + 1)")
        )
        .agg(*named_columns(**state_aggs))
        .filter(" OR ".join(f"{column} <> 'present'" for column in state_aggs))
    )
