"""Replay archived telemetry, unchanged, through the input folders of the live jobs."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hopgauge.feeds import Feed
from hopgauge.functions import clock, files
from hopgauge.operators.cleaning import to_facts
from hopgauge.operators.deliveries import route_feed
from hopgauge.operators.readings import union_feeds
from hopgauge.session import materialized, new_scratch_path, write_partitioned
from hopgauge.sinks.text_files import write_text_files
from hopgauge.sources.landing import stamped_path_sql
from hopgauge.store.folders import Folder

DEFAULT_WAVES = 3

# Row ids break ties within a second. A double can hold this many buckets alongside epoch seconds.
_TIE_BREAK_BUCKETS = 1 << 20


def restore_files(deliveries_df: DataFrame, landing: str, stamped: bool = True) -> int:
    """Restore archived deliveries to a landing folder, byte for byte, and return the file count.

    If ``stamped`` is true, each delivery gets its own stamped folder. Otherwise files are written
    directly to ``landing`` and overwrite existing files of the same name.
    """
    path_sql = files.escape_name("source_file")
    if stamped:
        path_sql = stamped_path_sql("source_file", "arrived_at", "delivery_id")
    chunks_df = deliveries_df.filter("source_file <> ''").selectExpr(
        f"{path_sql} AS file_name",
        "file_text AS text",
        f"{clock.to_epoch_seconds('modified_at')} AS modified_second",
    )
    return write_text_files(chunks_df, landing)


def build_arrival_wave_filters(
    dfs: Sequence[DataFrame], id_column: str, n_waves: int = DEFAULT_WAVES
) -> list[str]:
    """Build SQL predicates that split rows by arrival time into waves of roughly equal size.

    Each row matches exactly one predicate. ``id_column`` breaks ties within the same second.
    """
    sort_key_sql = f"({clock.to_epoch_seconds('arrived_at')} + pmod({id_column}, {_TIE_BREAK_BUCKETS}) / {_TIE_BREAK_BUCKETS})"
    sort_keys_df = reduce(
        DataFrame.union, (df.selectExpr(f"{sort_key_sql} AS turn") for df in dfs)
    )
    quantiles_sql = ", ".join(f"{wave / n_waves}D" for wave in range(n_waves))
    boundaries = sort_keys_df.selectExpr(
        f"percentile_approx(turn, array({quantiles_sql}), 1000)"
    ).first()[0]
    lower_bound_filters = [
        f"{sort_key_sql} > {boundary!r}D"
        for boundary in (boundaries or [0] * n_waves)[1:]
    ]
    return [
        f"{current_filter} AND NOT {next_filter}"
        for current_filter, next_filter in itertools.pairwise(
            ["true", *lower_bound_filters, "false"]
        )
    ]


def iter_version_waves(deliveries_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the first version of every feed file, then the second version, and so on."""
    version_no_sql = (
        "row_number() OVER (PARTITION BY source_file ORDER BY arrived_at, delivery_id)"
    )
    versions_df = materialized(
        route_feed(deliveries_df).selectExpr("delivery_id", f"{version_no_sql} AS n")
    )
    for version_no in range(
        1, versions_df.selectExpr("coalesce(max(n), 1)").first()[0] + 1
    ):
        yield deliveries_df.join(
            versions_df.filter(f"n = {version_no}"), "delivery_id", "left_semi"
        )


def iter_facts_by_arrival_date(
    raw_by_feed: Mapping[Feed, DataFrame],
) -> Iterator[dict[Feed, DataFrame]]:
    """Yield each feed's facts one arrival date at a time. The raw rows are read only once."""
    facts_df = union_feeds(
        {feed: to_facts(raw_df, feed) for feed, raw_df in raw_by_feed.items()}
    )
    spark = facts_df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "arrivals"))
    dated_df = facts_df.selectExpr("*", f"{clock.to_date('arrived_at')} AS day")
    write_partitioned(dated_df, folder.url, "day", "feed")
    for partition in sorted(
        name for name in folder.names_in("") if name.startswith("day=")
    ):
        day_df = spark.read.schema(facts_df.schema).parquet(
            f"{folder.pattern}/{partition}"
        )
        yield {feed: day_df.filter(f"feed = '{feed.name}'") for feed in raw_by_feed}
