"""Boundary tests for the audit and analysis queries, with hand-computed expected results."""

from datetime import date

import pytest

from hopgauge.feeds import RADIO, RF
from hopgauge.queries.catalog import QUERIES
from tests.building import RF_FILE, at, make_delivery, radio_row, rf_row, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60
TODAY = date(2024, 3, 10)
SERIES_KEY = ("A", "1/2/1_A_B")
HEADER = "Time,NeAlias,NeType,Object"
DOWN = {"failure_description": "Down"}


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name, expected, columns="*", radio=(), rf=(), files=()
    ):
        tables_dir = write_tables(
            tmp_path, radio_feed=radio, rf_feed=rf, landing_files=files
        )
        assert_same_rows(
            collect_sorted_rows(
                QUERIES[query_name](spark, tables_dir).select(*columns.split())
            ),
            expected,
        )

    return assert_query_result


def test_filter_audit_classifies_every_outcome(check):
    radio = [
        radio_row(failure_description=text) for text in ("-", "a-b", "", "\N{EN DASH}")
    ]
    rf = [rf_row(far_end_tid=text) for text in (None, "\xa0----\t", "-----", " ")]
    expected = [
        ("radio", outcome, 1, 0.25)
        for outcome in ("kept", "kept_with_text", "dropped_missing")
    ]
    expected += [("radio", "dropped", 1, 0.25), ("rf", "dropped", 1, 0.25)]
    expected += [("rf", "kept_missing", 1, 0.25), ("rf", "kept", 2, 0.5)]
    check("feed_filter_audit", expected, "feed outcome n_rows row_share", radio, rf)


def test_column_profile_counts_each_data_quality_issue(spark, tmp_path):
    rf = [
        rf_row(level=level)
        for level in (None, "", "-4", "-4", " -4", "\N{MINUS SIGN}4.25")
    ]
    profile_df = QUERIES["feed_column_profile"](
        spark, write_tables(tmp_path, rf_feed=rf)
    )
    (row,) = collect_sorted_rows(profile_df.filter("column_name = 'rf_input_power'"))
    assert row == ("rf", "rf_input_power", 6, 1, 1, 1, 4, 5, 2)


def test_arrival_is_late_when_truncated_latency_exceeds_two_hours(check):
    rf = [rf_row(arrived_at=at(seconds / 60)) for seconds in (-0.5, 0, 7200.9, 7201)]
    check("arrival_lateness", [("rf", None, TODAY, 4, 1, 0, 7201, 7201)], rf=rf)


def test_reporting_gaps_use_15_minute_buckets_and_span_midnight(check):
    radio = [radio_row(minutes) for minutes in (-16, 0, 29, 2 * MINUTES_PER_DAY)]
    expected = [(at(-15), at(0), 1), (at(30), at(2 * MINUTES_PER_DAY), 190)]
    check("reporting_gaps", expected, "gap_start gap_end n_missing", radio)


def test_unmatched_facts_report_first_applicable_reason(check):
    rf = [rf_row(line_id=1, ne_alias=""), rf_row(15, line_id=2), rf_row(line_id=5)]
    rf += [
        rf_row(line_id=3, object_address="1/9.1"),
        rf_row(line_id=4, object_address="1/2.9"),
    ]
    expected = list(enumerate(["null_key", "no_element", "no_slot", "no_port"], 1))
    check("unmatched_facts", expected, "line_id reason", [radio_row()], rf)


def test_join_coverage_counts_distinct_keys_and_all_joined_pairs(check):
    radio = map(radio_row, (0, 0, 15))
    rf = map(rf_row, (0, 0, 0, 30, 45))
    check("join_coverage_daily", [(TODAY, "A", 1, 1, 2, 6, 0.25)], "*", radio, rf)


def test_port_disagreement_is_not_reported_when_any_port_matches(check):
    rf = [
        *(rf_row(minutes, object_address="1/2.7") for minutes in (0, 0, 15, 30)),
        rf_row(30),
    ]
    expected = [("A", "2", "1", "7", 2, at(0), at(15))]
    check("port_rule_disagreements", expected, "*", map(radio_row, (0, 15, 30)), rf)


def test_nearest_time_match_has_450_second_tolerance_and_prefers_earlier_on_ties(check):
    radio = [
        radio_row(-7.5, line_id=1),
        radio_row(-7.5, line_id=2),
        radio_row(7.5, line_id=3),
    ]
    rf = [rf_row(minutes) for minutes in (0, 1, 15, 15 + 1 / 60)]
    expected = [(2, 450), (3, -390), (3, 450), (None, None)]
    check("match_nearest_time", expected, "radio_line_id skew_seconds", radio, rf)


def test_type_conflict_is_reported_even_when_another_row_matches(check):
    rf = [rf_row(ne_type=ne_type) for ne_type in ("T1", "t1", "t1", "")]
    check(
        "element_type_conflicts",
        [("A", "T1", "t1", 1, at(0), at(0))],
        "*",
        [radio_row()],
        rf,
    )


def test_far_end_conflicts_ignore_addresses_without_a_terminal(check):
    radio = [
        radio_row(0, object_address="1/2/1_"),
        radio_row(15, object_address="1/2/1_C"),
    ]
    expected = [("A", "2", "1", "C", "B", 1, at(15), at(15))]
    check("far_end_conflicts", expected, "*", radio, [rf_row(0), rf_row(15)])


def test_alias_variants_use_unicode_case_folding(check):
    radio = [radio_row(ne_alias=alias) for alias in ("Ünye", "Ünye", "ünye ", "Unye")]
    check("alias_spelling_variants", [("ünye ", "Ünye", 1, 0)], radio=radio)


def test_revision_can_lower_the_deviation(check):
    radio = [
        radio_row(0, -40.5),
        radio_row(15, -38, arrived_at=at(600)),
        radio_row(0, -50),
    ]
    expected = [(at(0), "A", "T1", at(5), at(600), 2, 3.0, 5.5)]
    check("rollup_revisions", expected, "*", radio, [rf_row(0, -35), rf_row(15, -41)])


def test_top_ten_elements_rank_by_absolute_deviation_then_alias(check):
    levels = {"z": -35} | {f"n{i:02}": -43 for i in range(11)}
    radio = [radio_row(0, level, ne_alias=alias) for alias, level in levels.items()]
    rf = [rf_row(ne_alias=alias) for alias in levels]
    expected = [(1, "z", -7), *((i + 2, f"n{i:02}", 1) for i in range(9))]
    check(
        "worst_deviation_elements",
        expected,
        "rank_no ne_alias rsl_deviation",
        radio,
        rf,
    )


def test_breach_ends_at_exactly_3_db_but_spans_midnight_and_sign_changes(check):
    levels = dict(zip(range(-60, 300, 60), (-33.2, -26.1, -33.2, -33.1, -34, -34)))
    radio = map(radio_row, levels, levels.values())
    rf = [rf_row(m, -30.1) for m in levels]
    check(
        "deviation_breach_episodes",
        [("A", "T1", at(-60), at(60), 3, 4.0)],
        "*",
        radio,
        rf,
    )


def test_day_over_day_change_compares_only_consecutive_days(check):
    minute_offsets = (-1, 0, 2 * MINUTES_PER_DAY)
    radio = map(radio_row, minute_offsets, (-40.3, -40.1, -45))
    rf = map(rf_row, minute_offsets)
    expected = [
        (at(-MINUTES_PER_DAY), None, None),
        (at(0), 0.2, -0.2),
        (at(2 * MINUTES_PER_DAY), None, None),
    ]
    check(
        "day_over_day_change",
        expected,
        "datetime_key rx_change deviation_change",
        radio,
        rf,
    )


def test_fade_starts_at_exactly_10_db_and_splits_on_gaps_over_15_minutes(check):
    levels = {-15: -40.3, 0: -45, 16: -41, 31: -40.2} | dict.fromkeys(
        range(100, 105), -30.3
    )
    expected = [
        (*SERIES_KEY, at(-15), at(0), 2, -30.3, -45),
        (*SERIES_KEY, at(16), at(16), 1, -30.3, -41),
    ]
    check("fade_events", expected, radio=map(radio_row, levels, levels.values()))


def test_99_percent_fade_margin_ignores_one_outlier_in_100_readings(check):
    radio = [radio_row(minutes, -40 if minutes else -70) for minutes in range(100)]
    check("link_fade_margins", [(*SERIES_KEY, 100, -40, 0, 0, 30)], radio=radio)


def test_interpolates_gaps_of_up_to_75_minutes(check):
    radio = [radio_row(-30, -40), radio_row(45, -50), radio_row(120.5, -60)]
    interpolated = [
        (at(-15), -42, True),
        (at(0), -44, True),
        (at(15), -46, True),
        (at(30), -48, True),
    ]
    observed = [(at(-30), -40, False), (at(45), -50, False), (at(120.5), -60, False)]
    check(
        "fill_short_gaps",
        interpolated + observed,
        "datetime_key level_dbm is_filled",
        radio,
    )


def test_anomaly_requires_24_readings_in_24_hours_and_absolute_z_score_above_4(check):
    cases = {
        "flagged": (MINUTES_PER_DAY, -42.1),
        "at four": (MINUTES_PER_DAY, -42),
        "one too few": (MINUTES_PER_DAY + 0.5, -60),
    }
    radio = [
        radio_row(m, ne_alias=alias)
        for alias in cases
        for m in range(0, MINUTES_PER_DAY, 60)
    ]
    radio += [
        radio_row(*last_reading, ne_alias=alias)
        for alias, last_reading in cases.items()
    ]
    expected = [
        ("flagged", SERIES_KEY[1], at(MINUTES_PER_DAY), -42.1, 24, -40.0, 0.5, -4.2)
    ]
    check("level_baseline_anomalies", expected, radio=radio)


def test_trend_requires_96_readings_per_month(check):
    radio = [radio_row(step * 144, -40 - step / 4) for step in range(96)]
    radio += [radio_row(30 * MINUTES_PER_DAY + step) for step in range(95)]
    check(
        "level_trend",
        [(*SERIES_KEY, date(2024, 3, 1), 96, -51.875, -2.5, -63.75)],
        radio=radio,
    )


def test_asymmetry_uses_only_timestamps_reported_by_both_ends(check):
    radio = [
        radio_row(0, -40),
        radio_row(0, -60),
        radio_row(15, -46),
        radio_row(30, -1),
    ]
    radio += [
        radio_row(minutes, -44, object_address="1/2/1_B_A") for minutes in (0, 15)
    ]
    check(
        "link_direction_asymmetry", [("A", "B", TODAY, 2, -43, -44, 3, 4)], radio=radio
    )


def test_input_power_is_floored_into_bins(check):
    rf = [
        *(rf_row(level=level) for level in (-41.2, -42, -42, -41)),
        rf_row(far_end_tid="----"),
    ]
    check("input_power_distribution", [("T1", -42, 3, 0.75), ("T1", -41, 1, 1)], rf=rf)


def test_single_fault_marks_period_unavailable(check):
    radio = [
        *map(radio_row, (0, 15, 30)),
        radio_row(**DOWN),
        radio_row(45, failure_description=""),
    ]
    check("availability_daily", [(TODAY, "A", 4, 1, 0.75, 1)], radio=radio)


def test_outage_spans_reporting_gaps_and_midnight(check):
    radio = [
        radio_row(-15, failure_description="First"),
        radio_row(2 * MINUTES_PER_DAY),
        radio_row(MINUTES_PER_DAY),
    ]
    radio += [
        radio_row(minutes, **DOWN)
        for minutes in (-15, MINUTES_PER_DAY, 3 * MINUTES_PER_DAY)
    ]
    expected = [
        (*SERIES_KEY, at(-15), 2, "First", at(2 * MINUTES_PER_DAY), 173_700),
        (*SERIES_KEY, at(3 * MINUTES_PER_DAY), 1, "Down", None, None),
    ]
    check("outage_episodes", expected, radio=radio)


def test_cause_ranking_lowercases_only_ascii_and_breaks_ties_by_code_point(check):
    radio = [
        radio_row(failure_description=text)
        for text in ("Down", "DOWN", "ä", "Ä", "a-b")
    ]
    expected = [("down", 2, 1, 0.5), ("Ä", 1, 2, 0.75), ("ä", 1, 3, 1)]
    check(
        "failure_cause_ranking",
        expected,
        "cause n_rows rank_no cumulative_share",
        radio,
    )


def test_element_directory_reports_surrogate_key_collisions(check):
    radio = [
        radio_row(ne_alias="AX", ne_type="B"),
        radio_row(ne_alias="", time_text="?"),
    ]
    expected = [("AX", 2, 1, 0, at(0)), ("A", 2, 0, 1, at(15)), (None, 1, 1, 0, None)]
    columns = "ne_alias n_sharing n_radio n_rf first_seen"
    check("element_directory", expected, columns, radio, [rf_row(15, ne_type="XB")])


def test_reverting_to_previous_type_starts_a_new_version(check):
    rf = [
        rf_row(MINUTES_PER_DAY, ne_type="T2", arrived_at=at(9 * MINUTES_PER_DAY)),
        *map(rf_row, (-15, 0, MINUTES_PER_DAY, 3 * MINUTES_PER_DAY)),
    ]
    expected = [
        ("A", 1, "T1", at(-15), at(MINUTES_PER_DAY), 2),
        ("A", 2, "T2", at(MINUTES_PER_DAY), at(3 * MINUTES_PER_DAY), 1),
        ("A", 3, "T1", at(3 * MINUTES_PER_DAY), None, 1),
    ]
    check("element_type_history", expected, rf=rf)


def test_far_end_changes_ignore_whitespace_and_unused_port_readings(check):
    far_ends = {-15: "B", 0: " B\t", 15: "----", 3 * MINUTES_PER_DAY: "b"}
    rf = [rf_row(minutes, far_end_tid=far_end) for minutes, far_end in far_ends.items()]
    check(
        "far_end_changes",
        [("A", "1/2.1/1", at(3 * MINUTES_PER_DAY), at(0), "B", "b")],
        rf=rf,
    )


def test_links_are_undirected_and_require_two_distinct_terminals(check):
    addresses = ["1_A_B", "1_A_B", "2__B__A", "1_C_A", "1_A_A", "A_B"]
    radio = [
        radio_row(minutes, object_address=address)
        for minutes, address in enumerate(addresses)
    ]
    expected = [
        ("A", "B", 2, 1, True, 2, at(0), at(2)),
        ("A", "C", 0, 1, False, 1, at(3), at(3)),
    ]
    check("link_inventory", expected, radio=radio)


def test_fades_cluster_only_within_the_same_hour(check):
    fades = {
        "1_A_B": (0, -50),
        "1_C_B": (59, -55),
        "1_C_D": (60, -51),
        "1_A_E": (0, -49.9),
    }
    radio = [
        radio_row(m, object_address=address) for address in fades for m in (200, 300)
    ]
    radio += [
        radio_row(*fade, object_address=address) for address, fade in fades.items()
    ]
    check(
        "fade_clusters", [(at(0), "A", 3, 2, 15), (at(60), "C", 2, 1, 11)], radio=radio
    )


def test_reordered_header_has_no_added_or_removed_columns(check):
    headers = ["a,b\n1,2", "\N{BYTE ORDER MARK}a,b\r", "b,a", "z,a,c", ""]
    expected = [("a,b", 2, True, "", ""), ("b,a", 1, False, "", "")]
    expected += [("z,a,c", 1, False, "c,z", "b")]
    columns = "header_line n_deliveries is_usual added_columns removed_columns"
    check(
        "header_drift",
        expected,
        columns,
        files=[make_delivery(RF_FILE, text) for text in headers],
    )


def test_redelivery_diff_counts_duplicate_lines_and_skips_rejected_versions(check):
    files = [
        make_delivery(RF_FILE, t)
        for t in (f"{HEADER}\nx\nx\ny", "", f"{HEADER},Z\r\nx\rx\n\nx")
    ]
    expected = [
        (files[2]["delivery_id"], RF_FILE, files[0]["delivery_id"], 2, 1, 1, True)
    ]
    check("redelivery_diff", expected, files=files)


def test_file_is_unpaired_if_its_counterpart_is_absent_or_rejected(check):
    files = [make_delivery(f"{feed.prefix}_1.txt", HEADER) for feed in (RADIO, RF)]
    files += [make_delivery(f"{RF.prefix}_2.txt", ""), make_delivery(RF_FILE, HEADER)]
    expected = [("_1.txt", "rejected", "present"), ("_2.txt", "absent", "rejected")]
    check("unpaired_files", expected, radio=[radio_row()], files=files)


def test_upsert_keeps_latest_arrival_even_with_invalid_level(check):
    radio = [
        radio_row(0, "n/a", arrived_at=at(MINUTES_PER_DAY)),
        radio_row(0, "-40"),
        radio_row(0, "-40.0"),
    ]
    radio += [radio_row(15, -41), radio_row(15, -42)]
    expected = [(None, 3, False), (-42, 2, True)]
    check(
        "upsert_latest_readings", expected, "max_rx_level n_versions is_conflict", radio
    )


def test_element_is_silent_when_lagging_either_feed_by_over_an_hour(check):
    radio = [
        radio_row(0, ne_alias="just in time"),
        radio_row(-1 / 60, ne_alias="silent"),
    ]
    expected = [("radio", "silent", at(-1 / 60), 3601)]
    check("stream_silent_elements", expected, "*", radio, [rf_row(60, level="n/a")])
