"""File version history and point-in-time rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS
from hopgauge.functions import clock, named_columns
from hopgauge.operators.deliveries import DELIVERY_KEY
from hopgauge.operators.lookups import broadcast_if_small, look_up
from hopgauge.operators.ordered import with_cumulative_aggregates
from hopgauge.operators.rollups import check_grain
from hopgauge.plans.facts import get_expired_dates, read_facts
from hopgauge.plans.merging import collect_distinct_dates
from hopgauge.plans.refresh import AffectedKeys, recompute_daily_rows
from hopgauge.session import materialized
from hopgauge.store import Snapshot
from hopgauge.store.tables import FACT_FILES, LEDGER_TABLE, ROLLUPS, SUPERSEDED_FACTS


def build_version_log(snapshot: Snapshot) -> DataFrame:
    """Build an audit log of how each delivery, in arrival order, changed its file name's facts.

    ``action`` is ``loaded``, ``reloaded``, ``rejected``, or ``overtaken`` if the delivery was never
    loaded because a newer version was already known. ``n_stored`` and ``mean_level`` describe the
    facts stored for the file name immediately after the delivery.
    """
    stats_aggs = named_columns(
        n_facts="sum(n_facts)", mean="try_divide(sum(level_sum), sum(n_levels))"
    )
    stats_df = snapshot.read(FACT_FILES).groupBy(*DELIVERY_KEY).agg(*stats_aggs)
    version_struct = "IF(took_over, struct(arrived_at, delivery_id, coalesce(n_facts, 0) AS n, mean), NULL)"
    versions_df = with_cumulative_aggregates(
        snapshot.read(LEDGER_TABLE)
        .join(stats_df, DELIVERY_KEY, "left")
        .selectExpr("*", f"{version_struct} AS own"),
        ["source_file"],
        ["arrived_at", "delivery_id"],
        block=clock.to_date("arrived_at"),
        aggregates={"n_earlier": ("sum", "1L"), "before": ("max", "own")},
    )
    return versions_df.selectExpr(
        "source_file",
        "int(coalesce(n_earlier, 0) + 1) AS version_no",
        "feed",
        """CASE
             WHEN NOT accepted THEN 'rejected'
             WHEN NOT took_over THEN 'overtaken'
             WHEN before IS NULL THEN 'loaded'
             ELSE 'reloaded'
           END AS action""",
        "coalesce(own.n, 0) AS n_added",
        "IF(took_over, coalesce(before.n, 0), 0) AS n_removed",
        "coalesce(own.n, before.n, 0) AS n_stored",
        "coalesce(own, before).mean AS mean_level",
    )


def rollup_as_of(snapshot: Snapshot, grain: str, as_of: datetime) -> DataFrame:
    """Reconstruct a rollup from the deliveries received up to ``as_of``. The store is not modified.

    Later files are excluded and the versions they superseded are restored, so only the affected
    hours are recomputed. Rows that did not come from a delivery are always included, and dates
    whose facts have expired are returned as stored.
    """
    table = ROLLUPS[check_grain(grain)]
    had_arrived = f"arrived_at <= {clock.time_literal(as_of)}"
    active_version_expr = (
        f"(max(struct(arrived_at, delivery_id)) FILTER (WHERE {had_arrived}))"
    )
    changed_files_df = materialized(
        snapshot.read(LEDGER_TABLE)
        .filter("accepted")
        .groupBy("feed", "source_file")
        .agg(
            *named_columns(
                delivery_id=f"{active_version_expr}.delivery_id",
                is_same=f"every({had_arrived})",
            )
        )
        .filter("NOT is_same")
    )
    changed_files_df = broadcast_if_small(changed_files_df, changed_files_df.count())
    restored_df = look_up(
        snapshot.read(SUPERSEDED_FACTS),
        changed_files_df.select(*DELIVERY_KEY),
        DELIVERY_KEY,
    )
    excluded_files_df = snapshot.read(FACT_FILES).join(
        changed_files_df, ["feed", "source_file"], "left_semi"
    )
    dates = collect_distinct_dates(
        excluded_files_df, "event_date"
    ) | collect_distinct_dates(restored_df, "datetime_key")
    dates -= get_expired_dates(snapshot, dates)
    if not dates:
        return snapshot.read(table)

    restored_df = look_up(
        snapshot.read(SUPERSEDED_FACTS, dates),
        changed_files_df.select(*DELIVERY_KEY),
        DELIVERY_KEY,
    )
    facts_as_of, changed_fact_dfs = {}, [restored_df]
    for feed in FEEDS:
        feed_filter = f"feed = '{feed.name}'"
        facts_df = read_facts(snapshot, feed, dates)
        feed_files_df = changed_files_df.filter(feed_filter)
        changed_fact_dfs.append(
            facts_df.join(feed_files_df, "source_file", "left_semi")
        )
        unchanged_df = facts_df.join(feed_files_df, "source_file", "left_anti")
        facts_as_of[feed] = unchanged_df.unionByName(
            restored_df.filter(feed_filter), allowMissingColumns=True
        )
    stored_hourly_df = snapshot.read(ROLLUPS["hour"], dates)
    rollup_df = AffectedKeys.by(changed_fact_dfs).revised_hours(
        stored_hourly_df, facts_as_of
    )
    if grain == "day":
        rollup_df = recompute_daily_rows(
            snapshot.read(table, dates), stored_hourly_df, materialized(rollup_df)
        )
    return snapshot.read(table, snapshot.dates(table) - dates).unionByName(rollup_df)
