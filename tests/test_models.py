"""Tests for model accuracy on held-out data and for leakage of future data."""

import itertools
import math
import random
import statistics

import pytest

from hopgauge.feeds import RADIO
from hopgauge.models import failure_risk
from hopgauge.queries.sql import load_statement
from tests.building import at, make_feed_df, radio_row
from tests.comparing import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def sample(sample_root):
    return str(sample_root / "sf0.01")


def test_risk_scores_do_not_depend_on_future_rows(spark):
    rng = random.Random(1)
    states = ["-"] * 8 + ["Down", "Low-margin"]
    rows = [
        radio_row(minutes, -rng.randint(40, 48), failure_description=rng.choice(states))
        for minutes in range(0, 2 * MINUTES_PER_DAY, 15)
    ]

    def compute_risk_scores(rows):
        examples_df = failure_risk.build_labelled_examples(
            make_feed_df(spark, RADIO, rows)
        )
        scored_df = failure_risk.fit_risk_model(
            examples_df, at(MINUTES_PER_DAY)
        ).with_risk(examples_df)
        return collect_sorted_rows(scored_df.select("datetime_key", "risk"))

    truncated_scores = compute_risk_scores(rows[: MINUTES_PER_DAY // 15 + 2])
    assert compute_risk_scores(rows)[: len(truncated_scores)] == truncated_scores
