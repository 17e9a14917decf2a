"""Incremental refresh that keeps the stored rollups equal to a full rebuild from the facts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation

from hopgauge.feeds import FEEDS, RADIO, RF, Feed
from hopgauge.functions import clock, named_columns
from hopgauge.operators.lookups import prefilter_by_keys
from hopgauge.operators.pairing import filter_joinable_facts, join_peak_levels
from hopgauge.operators.rollups import (
    check_grain,
    truncate_to_grain,
    rollup_daily,
    rollup_hourly,
    union_grains,
)
from hopgauge.plans.facts import FactChange, get_expired_dates, load_facts, read_facts
from hopgauge.session import checkpointed
from hopgauge.store import Load, Snapshot, Store, Written
from hopgauge.store.tables import FACTS, ROLLUPS

_HOUR = clock.floor_time("datetime_key", clock.HOUR)
_ELEMENT_BUCKET_KEY = ["datetime_key", "ne_alias"]


@dataclass(frozen=True)
class AffectedKeys:
    """The distinct (hour, element) keys of changed facts, with their count and epoch hours."""

    rows: DataFrame
    n_rows: int
    hours: list[int]

    @classmethod
    def by(cls, fact_dfs: Iterable[DataFrame]) -> AffectedKeys:
        """Compute and checkpoint the keys affected by the given facts."""
        key_exprs = (f"{_HOUR} AS datetime_key", "ne_alias")
        key_dfs = (filter_joinable_facts(df).selectExpr(*key_exprs) for df in fact_dfs)
        hours_sql = f"array_join(collect_set(string({clock.to_epoch_hours('datetime_key')})), ' ')"
        metrics = Observation()
        keys = reduce(DataFrame.union, key_dfs).distinct()
        keys = checkpointed(
            keys.observe(metrics, *named_columns(n_rows="count(*)", hours=hours_sql))
        )
        return cls(
            keys,
            metrics.get["n_rows"],
            [int(hour) for hour in metrics.get["hours"].split()],
        )

    def near(self, facts: DataFrame) -> DataFrame:
        """Prefilter ``facts`` to the affected hours and elements. Other rows may remain."""
        return prefilter_by_keys(facts, self.rows, self.n_rows, [_HOUR, "ne_alias"])

    def revised_hours(
        self, existing: DataFrame, facts: Mapping[Feed, DataFrame]
    ) -> DataFrame:
        """Return the ``existing`` hourly rows with the affected ones recomputed from ``facts``."""
        rf, radio = (self.near(facts[feed]) for feed in (RF, RADIO))
        recomputed = rollup_hourly(join_peak_levels(rf, radio, by_hour=True))
        updates = recomputed.join(self.rows, _ELEMENT_BUCKET_KEY, "semi")
        return existing.join(self.rows, _ELEMENT_BUCKET_KEY, "left_anti").unionByName(
            updates
        )


def filter_by_dates(facts: DataFrame, dates: Iterable[str]) -> DataFrame:
    """Return the facts whose event date is in ``dates``."""
    literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
    return facts.filter(
        f"{clock.to_date('datetime_key')} IN ({literals})" if literals else "false"
    )


def recompute_daily_rows(
    old_daily: DataFrame, old_hourly: DataFrame, new_hourly: DataFrame
) -> DataFrame:
    """Roll ``new_hourly`` up to days, keeping ``old_daily`` rows that never had hourly rows."""
    covered_keys = truncate_to_grain(old_hourly.unionByName(new_hourly), "day").select(
        *_ELEMENT_BUCKET_KEY
    )
    migrated = old_daily.join(covered_keys.distinct(), _ELEMENT_BUCKET_KEY, "left_anti")
    return migrated.unionByName(rollup_daily(new_hourly))


def read_paired_peaks(
    snapshot: Snapshot, dates: Iterable[str] | None = None
) -> DataFrame:
    """Join the stored RF and radio facts into peak levels, optionally for ``dates`` only."""
    rf, radio = (read_facts(snapshot, feed, dates) for feed in (RF, RADIO))
    return join_peak_levels(rf, radio, by_hour=True)


def write_rollup(
    load: Load, df: DataFrame, grain: str, dates: Iterable[str] | None = None
) -> Written:
    """Overwrite a rollup table, or only its partitions for ``dates``."""
    return load.replace(ROLLUPS[check_grain(grain)], df, dates)


def write_rollups(load: Load, hourly: DataFrame, dates: set[str] | None = None) -> None:
    """Write the hourly rollup, then derive the daily one from it to avoid rejoining the feeds."""
    old_hourly, old_daily = (
        load.read(ROLLUPS[grain], dates) for grain in ("hour", "day")
    )
    written = write_rollup(load, hourly, "hour", dates)
    write_rollup(
        load, recompute_daily_rows(old_daily, old_hourly, written.read()), "day", dates
    )


def read_rollups(snapshot: Snapshot) -> DataFrame:
    """Return the union of the hourly and daily rollups, with a ``grain`` column."""
    return union_grains(snapshot.read(ROLLUPS["hour"]), snapshot.read(ROLLUPS["day"]))


def rebuild_rollups(load: Load, dates: set[str]) -> None:
    """Rebuild both rollups from the facts for ``dates``, skipping expired dates."""
    dates = dates - get_expired_dates(load, dates)
    write_rollups(load, rollup_hourly(read_paired_peaks(load, dates)), dates)


def refresh_rollups(load: Load, *changes: FactChange) -> None:
    """Incrementally refresh both rollups after facts of any age were added or retired.

    Only facts in the affected hours are read, and only those of the affected elements are joined
    again, so the cost scales with the change rather than the length of history. Rollup rows with
    no remaining matched pair are deleted. Dates with no rollup rows yet are built in full and left
    out of the affected keys, so late rows are still prefiltered in a large batch of mostly new
    dates.
    """
    dates = set().union(*(change.dates for change in changes))
    dates &= load.dates(FACTS[RF]) & load.dates(FACTS[RADIO])
    if not dates:
        return
    existing_dates = dates & load.dates(ROLLUPS["hour"])
    if not existing_dates:
        rebuild_rollups(load, dates)
        return
    changed_dfs = (facts for change in changes for facts in change.facts.values())
    affected = AffectedKeys.by(
        filter_by_dates(facts, existing_dates) for facts in changed_dfs
    )
    facts = {
        feed: read_facts(load, feed, existing_dates, affected.hours) for feed in FEEDS
    }
    hourly = affected.revised_hours(load.read(ROLLUPS["hour"], existing_dates), facts)
    if dates - existing_dates:
        hourly = hourly.unionByName(
            rollup_hourly(read_paired_peaks(load, dates - existing_dates))
        )
    write_rollups(load, hourly, dates)


def add_feed_rows(
    store: Store, raw: Mapping[Feed, DataFrame], load_name: str, strict: bool = False
) -> bool:
    """Load raw rows and refresh the rollups, unless ``load_name`` is already committed."""
    return store.load_once(
        load_name, lambda load: refresh_rollups(load, load_facts(load, raw, strict))
    )
