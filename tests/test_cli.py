"""Tests for the CLI commands that process input tables, run in the order an operator would use."""

import json

import pyarrow.parquet as pq
import pytest

from hopgauge.cli import main
from hopgauge.queries.catalog import QUERIES
from tests.building import (
    RF_FILE,
    RF_TEXT,
    at,
    write_landing_file,
    radio_row,
    rf_row,
    write_tables,
)


def test_migrate_load_and_report(spark, tmp_path, capsys):
    legacy_row = {
        "datetime_key": at(600),
        "ne_alias": "A",
        "ne_type": "T1",
        "rf_input_power": -30.0,
    }
    tables_dir = write_tables(
        tmp_path / "tables",
        radio_feed=[radio_row()],
        rf_feed=[rf_row()],
        legacy_hourly=[legacy_row],
    )
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "report")
    main(["migrate", tables_dir, store_dir])
    main(["load", tables_dir, store_dir, "first"])
    main(["report", store_dir, "day", "NeAlias", "--output", output_dir])
    main(["show", store_dir, "hourly_rollup", "--date", "2024-03-10"])

    (record,) = pq.read_table(output_dir).to_pylist()
    assert tuple(record.values()) == (at(0), "A", None, -42, -30, -12)
    assert capsys.readouterr().out.count("2024-03-10") == 2


def test_report_prints_all_records_unless_preview_is_set(spark, tmp_path, capsys):
    minute_offsets = range(0, 30 * 60, 60)
    feed_rows = {
        "radio_feed": map(radio_row, minute_offsets),
        "rf_feed": map(rf_row, minute_offsets),
    }
    store_dir = str(tmp_path / "store")
    main(["load", write_tables(tmp_path / "tables", **feed_rows), store_dir, "first"])
    main(["report", store_dir, "hour", "NeType"])
    timestamps = [
        json.loads(line)["DateTime_Key"]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(timestamps) == [at(minutes).isoformat() for minutes in minute_offsets]

    main(["report", store_dir, "hour", "NeType", "--preview", "3"])
    assert capsys.readouterr().out.count("2024-03") == 3
    main(["expire", store_dir, "2024-03-11"])
    assert json.loads(capsys.readouterr().out)["n_expired"] == 48


def test_convert(spark, tmp_path):
    write_landing_file(
        tmp_path / "in" / RF_FILE, RF_TEXT.replace("Position", "POSITION")
    )
    main(["convert", str(tmp_path / "in"), str(tmp_path / "out"), "--feed", "rf"])
    (output_file,) = (tmp_path / "out").iterdir()
    assert output_file.read_text().splitlines()[:2] == [
        "Network_SID,DateTime_Key,NodeName,Time,NeAlias,NeType,Object,FarEndTID,RFInputPower,"
        "Slot,Port",
        "241933898,2020-03-12 00:15:00,n,2020-03-12 00:15:00,A,T1,1/2.1/1,B,-35.0,2,1",
    ]


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "decode_rf_addresses", write_tables(tmp_path, rf_feed=[rf_row()])])
    assert "1/2.1/1" in capsys.readouterr().out


def test_rejects_unknown_dimension(capsys):
    with pytest.raises(SystemExit):
        main(["report", "store", "day", "Slot"])
    assert "invalid choice" in capsys.readouterr().err
