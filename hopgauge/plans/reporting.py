"""Reports served from the stored rollups."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hopgauge.functions import clock, format_sql_literals
from hopgauge.operators.reports import get_dimension_column, report
from hopgauge.operators.rollups import check_grain
from hopgauge.plans.history import rollup_as_of
from hopgauge.session import run_concurrently
from hopgauge.sinks.json_reports import read_json_report, write_json_report
from hopgauge.store import Snapshot, Store
from hopgauge.store.tables import ROLLUPS

REPORTS = {
    "report_hourly_by_alias": ("hour", "NeAlias"),
    "report_hourly_by_type": ("hour", "NeType"),
    "report_daily_by_alias": ("day", "NeAlias"),
    "report_daily_by_type": ("day", "NeType"),
}


def build_report(
    snapshot: Snapshot,
    grain: str,
    dimension: str,
    dates: Collection[str] | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Build an hourly or daily report by ``NeAlias`` or ``NeType``, optionally as of ``moment``."""
    get_dimension_column(dimension)
    if moment is None:
        return report(snapshot.read(ROLLUPS[check_grain(grain)], dates), dimension)
    rollup = rollup_as_of(snapshot, grain, moment)
    if dates is not None:
        date_sql = f"string({clock.to_date('datetime_key')})"
        rollup = rollup.filter(
            f"array_contains(array({format_sql_literals(dates)}), {date_sql})"
        )
    return report(rollup, dimension)


def export_reports(
    snapshot: Snapshot,
    folder: str,
    names: Iterable[str] = REPORTS,
    moment: datetime | None = None,
) -> None:
    """Write the named reports (all four by default) as JSON Lines, one subfolder per report."""

    def export_report(name: str) -> None:
        write_json_report(
            build_report(snapshot, *REPORTS[name], moment=moment), folder, name
        )

    run_concurrently(snapshot.spark, *(partial(export_report, name) for name in names))


def export_and_read_report(
    store: Store,
    folder: str,
    grain: str,
    dimension: str,
    moment: datetime | None = None,
) -> DataFrame:
    """Export one full report, optionally as of ``moment``, and read its records back."""
    records = build_report(store.snapshot(), grain, dimension, moment=moment)
    name = next(name for name, spec in REPORTS.items() if spec == (grain, dimension))
    write_json_report(records, folder, name)
    return read_json_report(store.spark, folder, name)
