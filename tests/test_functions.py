"""Table-driven tests for the row-level expressions."""

import itertools
from datetime import date, datetime

import pytest

from hopgauge.functions import clock, fields, files
from hopgauge.operators.cleaning import decode_radio, decode_rf
from hopgauge.queries import loading
from hopgauge.queries.sql import load_statement
from tests.building import make_df, radio_row, rf_row, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows

# Maps each address to its expected (link, TID, far-end TID, slots, port).
RADIO_ADDRESSES = {
    "1/2/1_A_B": ("2/1", "A", "B", ["2"], "1"),
    "1/2+3/1__A__B": ("2+3/1", "A", "B", ["2", "3"], "1"),
    "1/11.1/2_A_B": ("11/2", "A", "B", ["11"], "2"),
    "1/2.1+3.2/4_B": ("2+3/4", "", "B", ["2", "3"], "4"),
    "1/2/1": ("2/1", "", "1/2/1", ["2"], "1"),
    "1/2/1_A_X_B_": ("2/1", "X", "B", ["2"], "1"),
    "1/2/1_A.x_B": ("2/1", "A.x", "B", ["2"], "1"),
    "1/2/3/4_A_B": ("2/3", "A", "B", ["2"], "3"),
    "/1//2/3_A_B": ("2/3", "A", "B", ["2"], "3"),
    "1/2+/1_A_B": ("2+/1", "A", "B", ["2", ""], "1"),
    "1/2.1+/1_A_B": ("2/1", "A", "B", ["2"], "1"),
    "1/2+2/1_A_B": ("2+2/1", "A", "B", ["2", "2"], "1"),
    "1/2.1.5/3_A_B": ("2.1.5/3", "A", "B", ["2.1.5"], "3"),
    "1/2/3.4_A_B": ("2/3.4", "A", "B", ["2"], "3.4"),
    "1/2.1_A_B": ("1/2.1", "A", "B", ["1"], "2.1"),
    "LAN_A_B": ("LAN", "A", "B", ["LAN"], ""),
    "_A_B": ("", "", "B", [""], ""),
    "": ("", "", "", [""], ""),
    None: ("", "", "", [""], ""),
    "1/2_A_B": (None, "A", "B", [None], None),
}

# Maps each address to its expected (slot, port).
RF_ADDRESSES = {
    "1/11.1/2": ("11", "1"),
    "1/2.3": ("2", "3"),
    "1/2+3.1/1": ("2+3", "1"),
    "1/2.1_A_B": ("2", "1_A_B"),
    "1/2/1_A.x": ("1_A", "x"),
    "1/2..3": ("2", "3"),
    "1/2./3": ("2", "3"),
    "2.1": ("", "1"),
    "1/.1": ("", "1"),
    "1/2.": ("2", ""),
    ".1/2": ("", ""),
    "1/2+3/1": ("1/2+", ""),
    "1/2/1": ("1/2/1+", ""),
    "LAN": ("", ""),
    "": ("", ""),
    None: ("", ""),
}

DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

RULE_CASES = {
    "time": (
        clock.try_parse_time("x"),
        {
            "2024-03-10 02:30:00": DST_GAP_TIME,
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2023-02-29 00:00:00": None,
            "2024-03-10 24:00:00": None,
            "2024-03-10 02:30:00\n": None,
            "2024-03-10": None,
            None: None,
        },
    ),
    "time in another format": (
        clock.try_parse_time("x", "dd/MM/yyyy HH:mm"),
        {
            "10/03/2024 02:30": DST_GAP_TIME,
            "31/02/2024 02:30": None,
            "2024-03-10 02:30:00": None,
        },
    ),
    "quarter hour": (
        clock.floor_time(clock.parse_validated_time("x"), clock.QUARTER_HOUR),
        {
            "2024-03-10 02:44:59": DST_GAP_TIME,
            "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 45),
        },
    ),
    "level": (
        fields.try_parse_level("x"),
        {"-40.5": -40.5, "+03": 3.0}
        | dict.fromkeys(["NaN", "1d", "1e1", " 1", "1.", ".5", ""]),
    ),
    "unused port": (
        fields.is_unused_port("x"),
        {
            "----": True,
            "\xa0----\t": True,
            "-----": False,
            "\x1f----": False,
            None: False,
        },
    ),
    "fault": (
        fields.is_fault("x"),
        {
            "Link down": True,
            "\N{EN DASH}": True,
            "Loss-of-frame": False,
            "": False,
            None: False,
        },
    ),
    "surrogate key": (fields.network_sid("x", "'T1'"), {"A": 241933898}),
    "date in a name": (
        files.extract_file_date("x"),
        {"F_20240310_01.txt": date(2024, 3, 10), "F_20241310_01.txt": date(1970, 1, 1)},
    ),
    "escaped name": (
        files.escape_name("x"),
        {"../a:b": "%2E.%2Fa%3Ab", "a b+c.txt": "a b+c.txt"},
    ),
    "unescaped name": (
        files.unescape_name(files.escape_name("x")),
        {name: name for name in ["..", "50%+a b", "%2F", "é\\/:\0"]},
    ),
    "data lines": (
        files.count_data_lines("x"),
        {"": 0, "h": 0, "\na": 1, "h\r\n\ra\n \r": 2},
    ),
}


@pytest.mark.parametrize("rule", RULE_CASES)
def test_rule_returns_expected_values(spark, rule):
    expression, cases = RULE_CASES[rule]
    input_df = make_df(spark, "x string", [(text,) for text in cases])
    assert (
        dict(collect_sorted_rows(input_df.selectExpr("x", f"{expression} AS y")))
        == cases
    )


def test_decodes_radio_addresses(spark):
    addresses_df = make_df(
        spark, "object_address string", [(text,) for text in RADIO_ADDRESSES]
    )
    expected = [
        (address, link, tid, far_end, slot_no, slot, port)
        for address, (link, tid, far_end, slots, port) in RADIO_ADDRESSES.items()
        for slot_no, slot in enumerate(slots, 1)
    ]
    assert_same_rows(collect_sorted_rows(decode_radio(addresses_df)), expected)


def test_decodes_rf_addresses(spark):
    addresses_df = make_df(
        spark, "object_address string", [(text,) for text in RF_ADDRESSES]
    )
    expected = [(address, *parts) for address, parts in RF_ADDRESSES.items()]
    assert_same_rows(collect_sorted_rows(decode_rf(addresses_df)), expected)


@pytest.mark.parametrize(
    "query", [loading.decode_radio_addresses, loading.decode_rf_addresses]
)
def test_regex_decoding_matches_split_based_sql_for_all_short_addresses(
    spark, tmp_path, query
):
    addresses = [
        "".join(
            delimiter or str(position) for position, delimiter in enumerate(delimiters)
        )
        for length in range(8)
        for delimiters in itertools.product(["", "/", ".", "+", "_"], repeat=length)
    ]
    tables_dir = write_tables(
        tmp_path,
        radio_feed=(radio_row(object_address=address) for address in addresses),
        rf_feed=(rf_row(object_address=address) for address in addresses),
    )
    assert_matches_sql(
        query(spark, tables_dir), tables_dir, load_statement(query.__name__)
    )
