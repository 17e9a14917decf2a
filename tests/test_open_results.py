"""Tests for queries whose output is not fully specified: estimates, file counts and JSON format."""

import json
import math

from hopgauge.queries import loading, network, rollups, signal
from hopgauge.queries.sql import load_statement
from tests.building import radio_row, rf_row, write_tables
from tests.comparing import assert_matches_sql, query_sorted_rows, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def test_approx_percentiles_are_within_rank_error_tolerance(spark, tmp_path):
    rows = [rf_row(level=-(i * 7919 % 60_000) / 1000) for i in range(60_000)]
    rows += [
        rf_row(MINUTES_PER_DAY, level, ne_type=ne_type)
        for level in (-1, "NaN", None)
        for ne_type in ("", None)
    ]
    folder = write_tables(tmp_path, rf_feed=rows)
    exact = query_sorted_rows(folder, load_statement("partial/sorted_input_powers"))

    estimates = collect_sorted_rows(
        signal.approx_input_power_percentiles(spark, folder)
    )
    assert [row[:3] for row in estimates] == [
        (*key, len(powers)) for *key, powers in exact
    ]
    for row, (*_, powers) in zip(estimates, exact):
        for quantile, estimate in zip((0.01, 0.1, 0.5, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.002) * len(powers)), 1)
            max_rank = min(math.ceil((quantile + 0.002) * len(powers)) + 1, len(powers))
            assert powers[min_rank - 1] <= estimate <= powers[max_rank - 1]


def test_approx_active_ports_counts_distinct_ports_per_period(spark, tmp_path):
    rows = [
        rf_row(
            day * MINUTES_PER_DAY,
            ne_alias=f"N{port // 10}",
            object_address=f"1/{port % 10}.1",
        )
        for day in (-10, -9, 0, 1)
        for port in range(day * 300, day * 300 + 8000)
    ]
    rows += [
        rf_row(40 * MINUTES_PER_DAY, ne_alias=alias)
        for alias in ("A", "A", "a", "", None)
    ]
    folder = write_tables(tmp_path, rf_feed=rows)
    exact = query_sorted_rows(folder, load_statement("partial/exact_active_ports"))
    estimates = collect_sorted_rows(network.approx_active_ports(spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= 0.05 * expected[3]
        for actual, expected in zip(estimates, exact)
    )


def test_finds_frequent_elements_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = {"hot": 30_000, "notable": 205, "minor": 95} | {
        f"N{n}": 1 for n in range(69_700)
    }
    aliases = [alias for alias, count in counts.items() for _ in range(count)] + [
        "",
        None,
    ]
    rows = [radio_row(ne_alias=alias, failure_description="Down") for alias in aliases]
    folder = write_tables(tmp_path, radio_feed=[*rows, radio_row()])

    actual = collect_sorted_rows(signal.frequent_failing_elements(spark, folder))
    assert [(alias, total) for alias, _, total in actual] == [
        ("hot", 10**5),
        ("notable", 10**5),
    ]
    assert all(abs(estimate - counts[alias]) <= 100 for alias, estimate, _ in actual)


def test_compaction_preserves_all_facts(spark, odd_tables):
    result_df = loading.compact_fact_store(spark, odd_tables)
    contents_df = result_df.drop("files_before", "files_after")
    assert_matches_sql(
        contents_df, odd_tables, load_statement("partial/facts_per_date")
    )
    for n_loads, files_before, files_after in collect_sorted_rows(
        result_df.select("n_loads", "files_before", "files_after")
    ):
        assert files_before >= n_loads and files_after == 1


def test_exported_json_matches_report_rows(spark, odd_tables):
    result_df = rollups.export_reports_json(spark, odd_tables)
    assert_matches_sql(
        result_df.drop("json_text"), odd_tables, load_statement("partial/all_reports")
    )
    for _, timestamp, *values, json_text in collect_sorted_rows(result_df):
        assert list(json.loads(json_text).values()) == [timestamp.isoformat(), *values]
