"""Tests that block-partitioned windows match a single pass over each sorted group."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgauge.operators.ordered import with_cumulative_aggregates
from hopgauge.operators.spans import merge_spans, split_at_midnight
from tests.building import at, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

GROUPS = [None, "a", "b"]

few_large_examples = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)


def grouped_rows_strategy(*value_strategies):
    row_strategy = st.tuples(st.sampled_from(GROUPS), *value_strategies)
    return st.lists(
        row_strategy, min_size=80, max_size=150, unique_by=lambda row: row[:2]
    )


@pytest.mark.parametrize("block", ["position DIV 7", None])
@few_large_examples
@given(rows=grouped_rows_strategy(st.integers(-99, 99), st.integers(-5, 5)))
def test_cumulative_aggregates_cover_preceding_rows(spark, block, rows):
    expected = []
    for group, position, amount in rows:
        preceding = [a for g, p, a in rows if g == group and p < position]
        total = sum(a for g, _, a in rows if g == group)
        cumulative = (sum(preceding), min(preceding)) if preceding else (None, None)
        expected.append((group, position, amount, *cumulative, total))

    result_df = with_cumulative_aggregates(
        make_df(spark, "name string, position bigint, amount bigint", rows),
        ["name"],
        ["position"],
        block,
        {"so_far": ("sum", "amount"), "lowest": ("min", "amount")},
        totals={"total": "so_far"},
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("gap_hours", [1, 30])
@few_large_examples
@given(
    rows=grouped_rows_strategy(
        st.integers(0, 900), st.sampled_from([0, 0, 0, 1, 5, 60])
    )
)
def test_merge_spans_matches_sequential_merge(spark, gap_hours, rows):
    spans = [
        (group, at(start * 60), at((start + hours) * 60), 1)
        for group, start, hours in rows
    ]
    expected = []
    for group in GROUPS:
        merged = []
        for _, start, end, _ in sorted(span for span in spans if span[0] == group):
            if merged and start - merged[-1][2] <= timedelta(hours=gap_hours):
                _, prev_start, prev_end, n = merged.pop()
                merged.append((group, prev_start, max(prev_end, end), n + 1))
            else:
                merged.append((group, start, end, 1))
        expected += merged

    ddl = "name string, started_at timestamp_ntz, ended_at timestamp_ntz, n bigint"
    daily_spans_df = split_at_midnight(make_df(spark, ddl, spans), ["name"], n="sum")
    assert_same_rows(
        collect_sorted_rows(
            merge_spans(daily_spans_df, ["name"], gap_hours * 3600, n="sum")
        ),
        expected,
    )
