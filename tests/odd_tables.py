"""Sample tables extended with edge-case rows. All corrupt values and files are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hopgauge.feeds import HEADER_NAMES, RADIO, RF, Feed
from tests.building import SCHEMAS, at, make_delivery, radio_row, rf_row, write_tables

_EDGE_CASE_LEVELS = [
    "NaN",
    "n/a",
    "-41.5d",
    "\u221241",
    " -41",
    "-41.",
    ".5",
    "1e1",
    "-41\n",
    "+3",
    "-040.0",
]

_DIRTY_VALUES = {
    "time_text": [
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-03-10T01:00:00",
        "2024-3-10 01:00:00",
        "2024-03-10 01:00:00 ",
        "2024-03-10 01:00:00\n",
        "0000-01-01 00:00:00",
        "1969-12-31 23:52:10",
        "2000-01-01 00:00:00",
        "2024-02-29 23:45:00",
    ],
    "ne_alias": [
        "a",
        "A ",
        'Q"uo\\te',
        "\u03a9",
        "\uff21",
        "\U0001f4e1",
        "AT",
        "x" * 300,
    ],
    "ne_type": ["t1", "1", "T/2"],
    "node_name": ["mgr", " mgr"],
    "object_address": [
        "1/2_A_B",
        "1/2+2/1_A_B",
        "1/2+/1_B_A",
        "1/02/1_A_A",
        "1/2.1+3.1/2__\uff21__\U0001f4e1_",
        "1/2.2/1",
        "1/3.1",
        "1/2.",
        "2.1",
        "LAN",
    ],
    "max_rx_level": _EDGE_CASE_LEVELS,
    "rf_input_power": _EDGE_CASE_LEVELS,
    "mean_rx_level_1m": _EDGE_CASE_LEVELS,
    "far_end_tid": [
        "----",
        "\xa0----\t",
        "\u3000----\x85",
        "\x1f----",
        "-----",
        " ",
        " B",
        "b",
    ],
    "failure_description": ["Down", "DOWN", "Ä", "ä", "\u2013", " - ", "Low-margin"],
}

# Intervals between readings, in minutes, chosen to fall on both sides of every job threshold.
_TIME_STEPS_MINUTES = [15] * 30 + [0, 0, 0.5, 7.5, 8, 15.5, 30, 30.5, 60, 75, 75.5]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> str:
    """Write a copy of the tables in ``sample_dir`` with edge-case rows appended."""
    rng = random.Random(7)
    edge_case_rows = {
        "radio_feed": _generate_feed_rows(rng, RADIO),
        "rf_feed": _generate_feed_rows(rng, RF),
        "landing_files": _generate_deliveries(rng),
        "legacy_hourly": _generate_legacy_rows(rng),
    }
    tables = {
        name: [
            *pq.read_table(sample_dir / f"{name}.parquet").to_pylist(),
            *edge_case_rows[name],
        ]
        for name in SCHEMAS
    }
    return write_tables(output_dir, **tables)


def _generate_feed_rows(rng: random.Random, feed: Feed) -> Iterator[dict]:
    """Yield 2.5 days of rows for both ends of a link, with fades, faults, duplicates and dirty values."""
    make_row = radio_row if feed == RADIO else rf_row
    for alias, address in (("A", "1/2/1_A_B"), ("B", "1/2+3/1_B_A")):
        minutes, is_fading, is_down = -900.0, False, False
        while minutes < 2700:
            is_fading ^= rng.random() < (0.2 if is_fading else 0.05)
            is_down ^= rng.random() < (0.4 if is_down else 0.03)
            level = (-80 if is_fading or abs(minutes) < 40 else -40) + rng.randint(
                -9, 9
            ) / 10
            row = make_row(minutes, level, ne_alias=alias)
            row["source_file"] = f"{feed.prefix}_odd_{int(minutes // 600)}.txt"
            row["arrived_at"] += timedelta(
                seconds=rng.choice([0, 0, -400.5, 6900, 6900.5, 9e4])
            )
            if feed == RADIO:
                row |= {
                    "object_address": address,
                    "failure_description": "Down" * is_down or "-",
                }
            for column in feed.columns:
                if rng.random() < 0.06:
                    row[column] = rng.choice([None, "", *_DIRTY_VALUES.get(column, ())])
            yield row
            minutes += rng.choice(_TIME_STEPS_MINUTES)
            if rng.random() < 0.5:
                minutes = math.ceil(minutes / 15) * 15
    for column in feed.columns:
        yield from (
            make_row(150, **{column: value}) for value in _DIRTY_VALUES.get(column, ())
        )
    yield from (make_row(135, -30 - i % 3) for i in range(40))


def _generate_deliveries(rng: random.Random) -> Iterator[dict]:
    suffixes = [
        "_odd_0.txt",
        "_odd_1.txt",
        ".txt",
        "_20241399_.txt.txt",
        " 5%+a:b/../é[*].txt",
    ]
    for feed in (RADIO, RF):
        rows = itertools.cycle(list(_generate_feed_rows(rng, feed)))
        for suffix in suffixes:
            texts = [
                _make_file_text(rng, feed, list(itertools.islice(rows, 50)))
                for _ in range(2)
            ]
            header_only = texts[0].splitlines()[0]
            versions = [
                *texts,
                texts[1],
                texts[1] * 2,
                header_only,
                "",
                "\n" + texts[0],
                "\ufeff",
            ]
            for text in [texts[0], *rng.sample(versions, 3)]:
                yield make_delivery(
                    feed.prefix + suffix, text, rng.choice([3000, 3000, 4000.001])
                )
    for name in ("_hidden.txt", "..", f"{RF.prefix}.TXT", f" {RF.prefix}.txt"):
        yield make_delivery(
            name, "Time,NeAlias,NeType,Object\n2024-03-10 00:00:00,A,T1,1/2.1"
        )


def _make_file_text(rng: random.Random, feed: Feed, rows: list[dict]) -> str:
    columns = [c for c in feed.columns if c in feed.required or rng.random() < 0.9]
    header_columns = [(HEADER_NAMES[column], column) for column in columns]
    extra_columns = [
        ("POSITION", "ne_type"),
        ("TID", "ne_alias"),
        ("NeType", "ne_alias"),
        ("", "ne_type"),
    ]
    header_columns += rng.sample(extra_columns, 2)
    rng.shuffle(header_columns)
    lines = [
        ",".join(row.get(column) or "" for _, column in header_columns) for row in rows
    ]
    lines += ["", " ", lines[0], lines[1] + ",", lines[2][:9]]
    rng.shuffle(lines)
    header = rng.choice(["", "\ufeff"]) + ",".join(name for name, _ in header_columns)
    return header + "".join(rng.choice(["\n", "\r\n", "\r"]) + line for line in lines)


def _generate_legacy_rows(rng: random.Random) -> Iterator[dict]:
    values = [None, math.nan, -40.5, -38.0, 2.0]
    for _ in range(60):
        yield {
            "datetime_key": at(rng.choice([-60, 0, 120, 150])),
            "ne_alias": rng.choice(["A", "a", ""]),
            "ne_type": rng.choice([None, "", "T1"]),
            "rf_input_power": rng.choice(values),
            "max_rx_level": rng.choice(values),
            "rsl_deviation": rng.choice(values),
        }
