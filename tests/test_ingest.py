"""End-to-end tests from landing files to rollups and reports, with hand-computed expected results."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from hopgauge.cli import main
from hopgauge.feeds import RF
from hopgauge.operators.deliveries import track_deliveries
from hopgauge.operators.pairing import join_feeds
from hopgauge.operators.reports import report
from hopgauge.operators.rollups import rollup
from hopgauge.plans.facts import BadInputError, scan_table
from hopgauge.plans.ingest import IngestOptions, backfill, ingest
from hopgauge.plans.reporting import build_report
from hopgauge.sinks.json_reports import read_json_report
from hopgauge.store import Store
from tests.building import (
    DAILY_ROWS,
    HOURLY_ROWS,
    RADIO_FILE,
    RADIO_TEXT,
    RF_FILE,
    RF_TEXT,
    make_delivery,
    make_delivery_df,
    write_landing_file,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

# Synthetic, deliberately malformed lines, keyed by quarantine reason.
BAD_LINES = {
    "field_count": "n,0,8,2020-03-12 00:15:00,A,T1,1/2/1_A_B,-3.0,-,surplus",
    "address": "n,0,9,2020-03-12 00:15:00,A,T1,1/2_A_B,-3.0,-",
    "time": "n,0,10,12/03/2020,A,T1,1/2/1_A_B,-3.0,-",
    "level": "n,0,11,2020-03-12 00:15:00,A,T1,1/2/1_A_B,NaN,-",
}
REJECTED_FILE = f"{RF.prefix}_20200314_001500.txt"
EMPTY_FILE = f"{RF.prefix}_empty.txt"


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Backfill a store through the CLI from a mix of valid, malformed and non-feed files."""
    root = tmp_path_factory.mktemp("site with spaces")
    landing_dir = root / "landing"
    write_landing_file(
        landing_dir / RADIO_FILE, RADIO_TEXT + "\n" + "\n".join(BAD_LINES.values())
    )
    write_landing_file(
        landing_dir / "sub" / RF_FILE,
        "\N{BYTE ORDER MARK}" + RF_TEXT.replace("\n", "\r\n"),
    )
    write_landing_file(
        landing_dir / "older" / RF_FILE, RF_TEXT.replace("-35.0", "-5.0"), days_old=1
    )
    write_landing_file(
        landing_dir / REJECTED_FILE,
        RF_TEXT.replace("Time", "TIME").encode() + b"\xff\xfe",
    )
    write_landing_file(landing_dir / EMPTY_FILE, "")
    write_landing_file(landing_dir / f"{RF.prefix}.csv", RF_TEXT)
    write_landing_file(landing_dir / "other.txt", RF_TEXT)
    main(
        [
            "backfill",
            str(landing_dir),
            str(root / "store"),
            "--staged",
            str(root / "staged"),
        ]
    )
    return SimpleNamespace(
        root=root, landing=landing_dir, store=Store(spark, str(root / "store"))
    )


def test_fact_row_counts(site):
    radio_df = scan_table(site.store, "radio_facts")
    rf_df = scan_table(site.store, "rf_facts")
    assert (radio_df.count(), rf_df.count(), join_feeds(rf_df, radio_df).count()) == (
        7,
        6,
        5,
    )


def test_rollups(site):
    assert collect_sorted_rows(scan_table(site.store, "hourly_rollup")) == HOURLY_ROWS
    assert collect_sorted_rows(scan_table(site.store, "daily_rollup")) == DAILY_ROWS


def test_swapping_rollup_measures_preserves_deviation(site):
    swapped_df = rollup(
        scan_table(site.store, "hourly_rollup"), "day", swap_measures=True
    )
    assert [row[3:] for row in collect_sorted_rows(swapped_df)] == [
        (b, a, deviation) for *_, a, b, deviation in DAILY_ROWS
    ]


def test_report_uses_max_stored_deviation_instead_of_recomputing_it(site):
    by_type_df = build_report(site.store.snapshot(), "day", "NeType", ["2020-03-12"])
    assert collect_sorted_rows(by_type_df) == [
        (datetime(2020, 3, 12), None, "T1", -35.0, -38.0, 8.0)
    ]


@pytest.mark.parametrize("by", ["nealias", "ne_alias", "Slot", "NeType; --"])
def test_report_rejects_unsupported_dimensions(site, by):
    with pytest.raises(ValueError, match="NeAlias"):
        report(scan_table(site.store, "daily_rollup"), by)


def test_export_writes_explicit_nulls_and_replaces_previous_export(spark, site):
    report_dir = site.root / "json" / "report_daily_by_type"
    for name in (
        "export-000000007/part-0.json",
        "export-000000007/_SUCCESS",
        "notes.txt",
    ):
        write_landing_file(report_dir / name, "{}")
    main(
        [
            "export",
            site.store.root.url,
            str(report_dir.parent),
            "--report",
            report_dir.name,
        ]
    )
    write_landing_file(report_dir / "export-000000009" / "unfinished.json", "{}")

    assert (report_dir / "notes.txt").read_text() == "{}" and list(
        report_dir.parent.iterdir()
    ) == [report_dir]
    current_export_df = read_json_report(spark, str(report_dir.parent), report_dir.name)
    records = [
        json.loads(line)
        for (line,) in collect_sorted_rows(current_export_df.select("json_text"))
    ]
    assert len(records) == 2
    non_null_fields = {
        "DateTime_Key": "2020-03-13T00:00:00",
        "NeType": "T2",
        "RFInputPower": -60.0,
    }
    assert (
        non_null_fields | dict.fromkeys(["NeAlias", "MaxRxLevel", "RSL_Deviation"])
        in records
    )


def test_bad_lines_are_quarantined_verbatim(site):
    quarantined_df = scan_table(site.store, "quarantined_lines")
    expected = [
        (line_no, *reason_and_text)
        for line_no, reason_and_text in enumerate(BAD_LINES.items(), 10)
    ]
    assert (
        collect_sorted_rows(quarantined_df.select("line_no", "reason", "line_text"))
        == expected
    )


def test_load_report_reconciles_line_counts(site):
    expected = [
        (RADIO_FILE, 11, 4, 1, 6, 7),
        (RF_FILE, 7, 0, 1, 6, 6),
        (RF_FILE, 7, 0, 1, 6, 6),
        (REJECTED_FILE, 8, 0, 0, 0, 0),
        (EMPTY_FILE, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        collect_sorted_rows(scan_table(site.store, "load_report").drop("delivery_id")),
        expected,
    )


def test_writes_staged_csv_files(site):
    staged_files = {
        path.name: path.read_text() for path in (site.root / "staged").iterdir()
    }
    assert set(staged_files) == {
        name.replace(".txt", ".csv") for name in (RADIO_FILE, RF_FILE)
    }
    lines = staged_files[RADIO_FILE.replace(".txt", ".csv")].splitlines()
    assert lines[0] == (
        "Network_SID,DateTime_Key,Time,NeAlias,NeType,Object,MaxRxLevel,FailureDescription,"
        "Link,TID,FarEndTID,Slot,Port"
    )
    reading = (
        "241933898,2020-03-12 00:30:00,2020-03-12 00:30:00,A,T1,1/2+3/1_A_B,-38.0,-"
    )
    assert lines[2:4] == [f"{reading},2+3/1,A,B,2,1", f"{reading},2+3/1,A,B,3,1"]


def test_backfill_is_idempotent(site):
    folders_before = site.store.last_receipt().folders
    assert backfill(site.store, str(site.landing)) == {"ledger": 0}
    assert site.store.last_receipt().folders == folders_before


@pytest.mark.parametrize(
    "text, complaint",
    [
        (RADIO_TEXT + BAD_LINES["time"], "time in line 9"),
        ("Time,NeAlias,NeType", "Object"),
    ],
    ids=["line", "header"],
)
def test_strict_load_fails_without_committing(spark, store, text, complaint):
    with pytest.raises(BadInputError, match=complaint), store.load() as load:
        ingest(
            load,
            make_delivery_df(spark, make_delivery(RADIO_FILE, text)),
            IngestOptions(strict=True),
        )
    assert store.last_receipt().number == 0


def test_out_of_order_or_rejected_delivery_does_not_overwrite_live_data(
    spark, store, tmp_path
):
    options = IngestOptions(staged_folder=str(tmp_path / "staged"), feeds=[RF])
    older = make_delivery(RF_FILE, RF_TEXT.replace("-35.0", "-5.0"), minutes=1)
    newer = make_delivery(RF_FILE, RF_TEXT, minutes=1)
    malformed = make_delivery(RF_FILE, RF_TEXT.replace(",", ";"), minutes=2)
    for batch in ([newer], [older, newer, malformed]):
        with store.load() as load:
            ingest(load, make_delivery_df(spark, *batch), options)

    facts_df = scan_table(store, "rf_facts")
    assert (
        collect_sorted_rows(facts_df.select("delivery_id"))
        == [(newer["delivery_id"],)] * 6
    )
    assert (
        "-35.0" in (tmp_path / "staged" / RF_FILE.replace(".txt", ".csv")).read_text()
    )
    ledger_df = track_deliveries(scan_table(store, "ledger")).select(
        "delivery_no", "status"
    )
    assert collect_sorted_rows(ledger_df) == [
        (1, "replaced"),
        (2, "live"),
        (3, "rejected"),
    ]


def test_backfill_parses_custom_time_format(store, tmp_path):
    write_landing_file(
        tmp_path / "in" / RF_FILE,
        "Object,Time,NeAlias,NeType\n1/2.1,10/03/2024 02:30,A,T1",
    )
    flags = ["--feed", "rf", "--time-format", "dd/MM/yyyy HH:mm"]
    main(["backfill", str(tmp_path / "in"), store.root.url, *flags])
    facts_df = scan_table(store, "rf_facts").select(
        "datetime_key", "rf_input_power", "slot"
    )
    assert collect_sorted_rows(facts_df) == [(datetime(2024, 3, 10, 2, 30), None, "2")]
