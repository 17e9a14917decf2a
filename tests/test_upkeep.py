"""Tests for as-of reports, quarantine replay and retention, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from hopgauge.feeds import RADIO, RF
from hopgauge.plans.compaction import compact_store, find_unreferenced_folders
from hopgauge.plans.facts import scan_table
from hopgauge.plans.history import rollup_as_of
from hopgauge.plans.ingest import ingest
from hopgauge.plans.refresh import add_feed_rows, rebuild_rollups
from hopgauge.plans.repair import replay_quarantine
from hopgauge.plans.reporting import export_and_read_report
from hopgauge.plans.retention import expire_facts, build_retention_report
from hopgauge.queries import rollups
from tests.building import (
    DAILY_ROWS,
    HOURLY_ROWS,
    RADIO_FILE,
    RADIO_TEXT,
    RF_FILE,
    RF_TEXT,
    at,
    make_delivery,
    make_delivery_df,
    make_feed_df,
    radio_row,
    rf_row,
    write_tables,
)
from tests.comparing import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60
TRUNCATED_RADIO_TEXT = "\n".join(RADIO_TEXT.splitlines()[:2])
TRUNCATED_ROLLUP_ROW = (datetime(2020, 3, 12), "A", "T1", -35.0, -40.5, 5.5)


def add(store, load_name, radio_rows=(), rf_rows=()):
    feed_dfs = {
        RADIO: make_feed_df(store.spark, RADIO, radio_rows),
        RF: make_feed_df(store.spark, RF, rf_rows),
    }
    add_feed_rows(store, feed_dfs, load_name)


def test_as_of_rollups_are_preserved_after_corrections_and_compaction(
    spark, store, tmp_path
):
    initial_batch = [
        make_delivery(RADIO_FILE, RADIO_TEXT, 10),
        make_delivery(RF_FILE, RF_TEXT, 20),
    ]
    for batch in (
        initial_batch,
        [
            make_delivery(RADIO_FILE, TRUNCATED_RADIO_TEXT, 30),
            make_delivery(RF_FILE, "", 40),
        ],
    ):
        with store.load() as load:
            ingest(load, make_delivery_df(spark, *batch))
    compact_store(store)
    snapshot = store.snapshot()

    assert rollup_as_of(snapshot, "day", at(19)).isEmpty()
    assert collect_sorted_rows(rollup_as_of(snapshot, "hour", at(20))) == HOURLY_ROWS
    assert collect_sorted_rows(rollup_as_of(snapshot, "day", at(29))) == DAILY_ROWS
    assert collect_sorted_rows(rollup_as_of(snapshot, "hour", at(30))) == [
        TRUNCATED_ROLLUP_ROW
    ]
    with pytest.raises(ValueError, match="NeAlias"):
        export_and_read_report(store, str(tmp_path / "answers"), "day", "Slot")
    assert store.last_receipt() == snapshot.receipt


def test_report_request_reads_version_superseded_within_same_load(spark, tmp_path):
    files = [
        (RADIO_FILE, RADIO_TEXT, 0),
        (RF_FILE, RF_TEXT, 3000),
        (RADIO_FILE, TRUNCATED_RADIO_TEXT, 3001),
    ]
    tables = write_tables(
        tmp_path, landing_files=[make_delivery(*file) for file in files]
    )
    day = datetime(2020, 3, 12)
    next_day = datetime(2020, 3, 13)
    assert collect_sorted_rows(rollups.answer_report_requests(spark, tables)) == [
        *(
            (1, hour, alias, None, *measures)
            for hour, alias, _, *measures in HOURLY_ROWS
        ),
        (2, day, None, "T1", -35, -38, 8),
        (2, next_day, None, "T2", -60, None, None),
        (3, day, None, "T1", -35, -40.5, 5.5),
        (4, day, "A", None, -35, -40.5, 5.5),
    ]


def test_replay_loads_alternate_formats_once_and_leaves_invalid_rows_unchanged(store):
    # Synthetic rows with deliberately malformed fields.
    radio_rows = [
        radio_row(
            line_id=1, time_text="2024-03-10T02:30:00", object_address="1/2+3/1_A_B"
        ),
        radio_row(line_id=2, time_text="2024-03-10T00:00:00", level="-4 dBm dBm"),
        radio_row(line_id=3, time_text="30/02/2024 00:00", level="n/a"),
        radio_row(line_id=4, object_address="1/2"),
    ]
    rf_rows = [
        rf_row(line_id=1, time_text="10/03/2024 02:30", level="\N{MINUS SIGN}41.5 dBm"),
        rf_row(150, -50),
    ]
    add(store, "first", radio_rows, rf_rows)
    assert collect_sorted_rows(replay_quarantine(store)) == [
        ("radio", 1, "loaded", at(150), -40, 2, 2),
        ("radio", 2, "level", None, None, 0, 0),
        ("radio", 3, "time", None, None, 0, 0),
        ("radio", 4, "address", None, None, 0, 0),
        ("rf", 1, "loaded", at(150), -41.5, 1, 1),
    ]
    assert collect_sorted_rows(scan_table(store, "daily_rollup")) == [
        (at(0), "A", "T1", -41.5, -40, -1.5)
    ]
    quarantined_df = scan_table(store, "quarantined_rows").select(
        "line_id", "time_text", "max_rx_level"
    )
    assert collect_sorted_rows(quarantined_df) == [
        tuple(row[name] for name in quarantined_df.columns) for row in radio_rows[1:]
    ]

    receipt_before = store.last_receipt()
    assert (
        replay_quarantine(store).count() == 3 and store.last_receipt() == receipt_before
    )


def test_expired_day_rollups_are_unchanged_by_late_data_and_rebuilds(store):
    add(
        store,
        "first",
        [radio_row(-15), radio_row(0)],
        [rf_row(-15), rf_row(-15, ne_alias="")],
    )
    yesterday = date(2024, 3, 9)
    today = date(2024, 3, 10)
    assert collect_sorted_rows(expire_facts(store, today)) == [
        (yesterday, None, 1),
        (yesterday, "A", 2),
    ]
    receipt_before = store.last_receipt()
    assert (
        expire_facts(store, today).isEmpty() and store.last_receipt() == receipt_before
    )
    assert (
        sum(
            "_facts/" in folder
            for folder in find_unreferenced_folders(store.snapshot())
        )
        == 2
    )

    add(store, "late", [radio_row(-15, -1)], [rf_row(-15, -1), rf_row(0, -50)])
    with store.load() as load:
        rebuild_rollups(load, {str(yesterday), str(today)})
    assert scan_table(store, "set_aside_facts").count() == 2
    assert collect_sorted_rows(build_retention_report(store.snapshot())) == [
        (yesterday, None, 1, 0, 0, 0, None, None),
        (yesterday, "A", 2, 2, 0, 1, -42, -40),
        (today, "A", 0, 0, 2, 1, -50, -40),
    ]


def test_expiry_runs_between_initial_and_late_arriving_rows(spark, tmp_path):
    late_arrival = {"arrived_at": at(MINUTES_PER_DAY)}
    radio_rows = [radio_row(-60), radio_row(-60, -1, **late_arrival), radio_row(60)]
    tables = write_tables(
        tmp_path,
        radio_feed=radio_rows,
        rf_feed=[rf_row(-60), rf_row(60, **late_arrival)],
    )
    assert [
        row[2:] for row in collect_sorted_rows(rollups.expire_old_facts(spark, tables))
    ] == [
        (2, 1, 0, 1, -42, -40),
        (0, 0, 2, 1, -42, -40),
    ]
