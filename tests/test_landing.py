"""Tests for listing, reading and versioning files in the landing directory."""

import random
import re
import time
from datetime import datetime

import pytest

from hopgauge.cli import main
from hopgauge.feeds import RF
from hopgauge.operators.deliveries import explode_data_lines, track_deliveries
from hopgauge.plans import ingest
from hopgauge.plans.facts import BadInputError, scan_table
from hopgauge.plans.history import build_version_log
from hopgauge.plans.ingest import IngestOptions, backfill
from hopgauge.queries import files, loading
from hopgauge.session import materialized
from hopgauge.sinks.staged_csv import read_staged_csv
from hopgauge.sources.landing import read_landing
from hopgauge.sources.replay import build_arrival_wave_filters, restore_files
from hopgauge.sources.tables import read_landing_files
from hopgauge.sources.text_files import CHUNK_BYTES, list_files, read_pieces
from hopgauge.store import Store
from hopgauge.streaming import batches
from hopgauge.streaming.drills import replay_with_restart, run_with_injected_failure
from hopgauge.streaming.landing import watch_landing
from tests.building import (
    HOURLY_ROWS,
    RADIO_FILE,
    RADIO_TEXT,
    RF_FILE,
    RF_TEXT,
    at,
    make_delivery,
    write_landing_file,
    write_tables,
)
from tests.comparing import assert_same_rows, sort_rows, collect_sorted_rows

BOM = "\N{BYTE ORDER MARK}"
# In UTF-16, these characters contain bytes that can be mistaken for a line terminator.
NEWLINE_BYTE_CHARS = [chr(0x0A0A), chr(0x0D00), chr(0x0100)]
ONE_RF_LINE = "\n".join(RF_TEXT.splitlines()[:2])


def test_chunked_read_preserves_line_numbers_of_large_file(spark, tmp_path):
    lines = ["header", *("" if i % 7 == 0 else f"{i:0400}" for i in range(25_000))]
    write_landing_file(tmp_path / RF_FILE, "\r\n".join(lines))
    assert (tmp_path / RF_FILE).stat().st_size > CHUNK_BYTES
    lines_df = explode_data_lines(read_landing(spark, str(tmp_path))).select(
        "line_no", "line_text"
    )
    assert collect_sorted_rows(lines_df) == [
        (line_no, line) for line_no, line in enumerate(lines[1:], 2) if line
    ]


@pytest.mark.parametrize("piece_bytes", [2, 14, 1000])
def test_line_splitting_is_independent_of_chunk_size_and_encoding(
    spark, tmp_path, piece_bytes
):
    rng, expected = random.Random(piece_bytes), []
    for file_no, encoding in enumerate(["UTF-8", "UTF-16LE", "UTF-16BE"] * 8):
        text = "".join(
            rng.choices([*"ab,é📡\r\n", "\r\n", *NEWLINE_BYTE_CHARS], k=file_no * 3)
        )
        write_landing_file(tmp_path / f"{file_no}.txt", (BOM + text).encode(encoding))
        lines = enumerate(re.split("\r\n|\r|\n", text)[1:], 2)
        expected += [
            (f"{file_no}.txt", encoding, line_no, line)
            for line_no, line in lines
            if line
        ]
    listing_df = materialized(list_files(spark, str(tmp_path)))
    lines_df = explode_data_lines(
        read_pieces(listing_df, str(tmp_path), piece_bytes=piece_bytes)
    )
    assert collect_sorted_rows(
        lines_df.select("path", "encoding", "line_no", "line_text")
    ) == sort_rows(expected)


def test_skips_hidden_files_and_files_changed_since_listing(spark, tmp_path):
    for name in ("same", "a/b/changed", "gone", ".hidden", "_uploads/half"):
        write_landing_file(tmp_path / name, "before")
    listing_df = materialized(list_files(spark, str(tmp_path)))
    assert listing_df.count() == 3
    write_landing_file(tmp_path / "a/b/changed", "after!")
    (tmp_path / "gone").unlink()
    assert collect_sorted_rows(
        read_pieces(listing_df, str(tmp_path)).select("path")
    ) == [("same",)]


def test_zero_byte_file_fails_a_strict_load_and_is_otherwise_rejected(store, tmp_path):
    write_landing_file(tmp_path / "in" / RF_FILE, "")
    with pytest.raises(BadInputError, match="lacks the columns Time"):
        main(["backfill", str(tmp_path / "in"), store.root.url, "--strict"])
    backfill(store, str(tmp_path / "in"))
    ledger_df = track_deliveries(scan_table(store, "ledger"))
    assert collect_sorted_rows(ledger_df.select("status")) == [("rejected",)]


def test_backfill_reads_only_new_feed_files_in_batches(store, tmp_path, monkeypatch):
    paths_per_batch = []

    def read_pieces_spy(listing_df, *args):
        paths_per_batch.append(collect_sorted_rows(listing_df.select("path")))
        return read_pieces(listing_df, *args)

    monkeypatch.setattr(ingest, "read_pieces", read_pieces_spy)
    for name, text in (
        (RADIO_FILE, RADIO_TEXT),
        (RF_FILE, RF_TEXT),
        ("other.txt", RF_TEXT),
    ):
        write_landing_file(tmp_path / "in" / name, text)
    for _ in range(2):
        backfill(
            store, str(tmp_path / "in"), IngestOptions(batch_files=1, piece_bytes=100)
        )
    assert paths_per_batch == [[(RADIO_FILE,)], [(RF_FILE,)]]
    assert collect_sorted_rows(scan_table(store, "hourly_rollup")) == HOURLY_ROWS
    assert collect_sorted_rows(scan_table(store, "ledger").select("n_lines")) == [
        (7,),
        (7,),
    ]


def test_backfill_and_restarted_watcher_reproduce_archive_ledger(spark, tmp_path):
    overlong_name = f"{RF.prefix}_{'ü' * 300}.txt"
    file_specs = [
        (RF_FILE, ""),
        (RADIO_FILE, ""),
        (RF_FILE, RF_TEXT),
        (RF_FILE, RF_TEXT),
    ]
    same_time_deliveries = [
        make_delivery(*spec)
        for spec in (*file_specs, (overlong_name, ONE_RF_LINE), (RF_FILE, ""))
    ]
    tables_dir = write_tables(tmp_path / "tables", landing_files=same_time_deliveries)
    archive_df = read_landing_files(spark, tables_dir)
    landing_dir = str(tmp_path / "landing")
    wave_filters = build_arrival_wave_filters([archive_df], "delivery_id")
    assert [archive_df.filter(wave_filter).count() for wave_filter in wave_filters] == [
        2,
        2,
        2,
    ]

    streaming_store, backfill_store = (
        Store(spark, str(tmp_path / name)) for name in ("watched", "filled")
    )
    assert replay_with_restart(streaming_store, archive_df, landing_dir)
    backfill(
        backfill_store,
        landing_dir,
        IngestOptions(staged_folder=str(tmp_path / "staged")),
    )

    expected_df = files.track_deliveries(spark, tables_dir)
    for store in (streaming_store, backfill_store):
        ledger_df = track_deliveries(scan_table(store, "ledger")).select(
            *expected_df.columns
        )
        assert collect_sorted_rows(ledger_df) == collect_sorted_rows(expected_df)
        assert scan_table(store, "rf_facts").count() == 7
    staged_counts_df = (
        read_staged_csv(spark, str(tmp_path / "staged")).groupBy("csv_name").count()
    )
    assert collect_sorted_rows(staged_counts_df) == [
        (RF_FILE[:-3] + "csv", 7),
        (overlong_name[:-3] + "csv", 2),
    ]


def test_watcher_ingests_old_files_and_recomputes_rollups_on_redelivery(
    store, tmp_path, monkeypatch
):
    def wait_for_load(load_number):
        deadline = time.monotonic() + 300
        while Store(store.spark, store.root.url).last_receipt().number < load_number:
            assert not watcher.awaitTermination(1) and time.monotonic() < deadline

    monkeypatch.setattr(batches, "POLL_INTERVAL", "1 second")
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir / RADIO_FILE, RADIO_TEXT, days_old=1)
    watcher = watch_landing(store, str(landing_dir))
    try:
        wait_for_load(1)
        assert scan_table(store, "hourly_rollup").isEmpty()
        write_landing_file(tmp_path / RF_FILE, RF_TEXT, days_old=30)
        (tmp_path / RF_FILE).rename(landing_dir / RF_FILE)
        wait_for_load(2)
    finally:
        watcher.stop()
    assert collect_sorted_rows(scan_table(store, "hourly_rollup")) == HOURLY_ROWS

    write_landing_file(
        landing_dir / "resent" / RADIO_FILE,
        "\n".join(RADIO_TEXT.splitlines()[:2]),
        days_old=30,
    )
    main(["watch", str(landing_dir), store.root.url, "--drain"])
    remaining_rows = [(datetime(2020, 3, 12), "A", "T1", -35.0, -40.5, 5.5)]
    assert collect_sorted_rows(scan_table(store, "hourly_rollup")) == remaining_rows
    assert collect_sorted_rows(scan_table(store, "daily_rollup")) == remaining_rows
    assert scan_table(store, "radio_facts").count() == 1


def test_each_overwrite_is_a_new_version_even_with_same_content_and_mtime(
    spark, tmp_path
):
    texts = [RF_TEXT, ONE_RF_LINE, ONE_RF_LINE, ""]
    versions = [
        make_delivery(RF_FILE, text) | {"modified_at": at(-9999)} for text in texts
    ]
    result_df = loading.reload_overwritten_files(
        spark, write_tables(tmp_path, landing_files=versions)
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [
            (RF_FILE, 1, "rf", "loaded", 6, 0, 6, -227.5 / 6),
            (RF_FILE, 2, "rf", "reloaded", 1, 6, 1, -35.0),
            (RF_FILE, 3, "rf", "reloaded", 1, 1, 1, -35.0),
            (RF_FILE, 4, "rf", "rejected", 0, 0, 1, -35.0),
        ],
    )


def test_restore_preserves_modification_time(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, landing_files=[make_delivery(RF_FILE, "") | {"modified_at": at(0)}]
    )
    restore_files(
        read_landing_files(spark, tables_dir), str(tmp_path / "in"), stamped=False
    )
    assert time.gmtime((tmp_path / "in" / RF_FILE).stat().st_mtime)[:4] == (
        2024,
        3,
        10,
        0,
    )


def test_csv_is_published_only_after_commit_and_recovers_from_interruption(
    store, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    landing_dir = str(tmp_path / "in")
    staged_dir = tmp_path / "staged"
    options = IngestOptions(str(staged_dir), [RF])
    write_landing_file(tmp_path / "in" / RF_FILE, RF_TEXT)
    assert run_with_injected_failure(
        store,
        lambda failing_store: watch_landing(failing_store, landing_dir, options, False),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "publish_drafts", raise_interrupt)
        backfill(store, landing_dir, options)
    assert not list(staged_dir.glob("*.csv"))

    assert backfill(store, landing_dir, options) == {"ledger": 0}
    assert [
        len(path.read_text().splitlines()) for path in staged_dir.glob("*.csv")
    ] == [7]


def test_extra_columns_of_utf_16_file_are_preserved_in_facts(store, tmp_path):
    header = "Time,NeAlias,NeType,Object,Temp,POSITION,NODENAME,Slot,Temp,,NeType"
    text = f"{BOM}{header}\r\n2024-03-10 00:00:00,Ünye,T1,1/2.1,21,x,,9,22,y,z\r\n"
    write_landing_file(tmp_path / "in" / RF_FILE, text.encode("UTF-16BE"))
    write_landing_file(tmp_path / "in" / "older" / RF_FILE, RF_TEXT, days_old=1)
    backfill(store, str(tmp_path / "in"))

    facts_df = scan_table(store, "rf_facts").select("ne_alias", "slot", "extras")
    assert collect_sorted_rows(facts_df) == [
        ("Ünye", "2", [("Temp", "21"), ("NODENAME", None), ("Slot", "9")])
    ]
    versions_df = build_version_log(store.snapshot()).select(
        "version_no", "action", "n_stored"
    )
    assert collect_sorted_rows(versions_df) == [(1, "overtaken", 0), (2, "loaded", 1)]
