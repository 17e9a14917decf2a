"""Predict the risk that a link end reports a fault within the next hour.

Faults tend to be preceded by a falling level and by warnings. Each feature is discretised into a
few bins, which are one-hot encoded for a logistic regression. Readings in the same bins have
identical feature vectors, so one aggregation reduces any amount of history to a few thousand
weighted examples.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.ordered import assign_overlapping_day_blocks
from hopgauge.operators.readings import SERIES_KEY, filter_series_rows
from hopgauge.session import checkpointed

HORIZON_SECONDS = clock.HOUR

# The upper bin edges for each feature. Nulls get a separate bin.
_BIN_EDGES = {
    "db_below_usual": (1, 2, 3, 4, 7, 16),
    "db_lost_lately": (-1, 1, 2, 3, 6),
    "minutes_since_warning": (1, 20, 50),
    "recent_fault_share": (0.001, 0.015, 0.04),
}
_N_BINS = {feature: len(edges) + 2 for feature, edges in _BIN_EDGES.items()}
_RECENT_READINGS = 4
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class RiskModel:
    """A logistic model whose log odds are the ``intercept`` plus one bin weight per feature."""

    intercept: float
    weights: dict[str, list[float]]

    def with_risk(self, examples: DataFrame) -> DataFrame:
        """Add a ``risk`` column with the predicted fault probability, from 0 to 1."""
        terms = [f"{self.intercept}D"] + [
            f"array({', '.join(f'{weight}D' for weight in weights)})[{feature}]"
            for feature, weights in self.weights.items()
        ]
        return examples.selectExpr(
            "*", f"1 / (1 + exp(-({' + '.join(terms)}))) AS risk"
        )


def build_labelled_examples(radio: DataFrame) -> DataFrame:
    """Return one row per reading, with each feature's bin index and the label ``will_fail``.

    Features look back to the start of the previous day and never use future data.
    """
    in_service = fields.is_in_service("failure_description")
    periods = (
        filter_series_rows(radio)
        .groupBy(*SERIES_KEY, "datetime_key")
        .agg(
            *named_columns(
                level=f"max(IF({in_service}, {fields.try_parse_level('max_rx_level')}, NULL))",
                has_warning=f"any({in_service} AND btrim(failure_description, ' -') <> '')",
                has_fault=f"any({fields.is_fault('failure_description')})",
            )
        )
    )
    window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, block ORDER BY datetime_key)"
    last_warning = f"max(IF(has_warning, datetime_key, NULL)) {window}"
    next_fault = f"lead(IF(has_fault, datetime_key, NULL)) IGNORE NULLS {window}"
    blocks = assign_overlapping_day_blocks(
        periods, look_back=clock.DAY, look_ahead=HORIZON_SECONDS
    )
    features = blocks.selectExpr(
        "*",
        f"avg(level) {window} - level AS db_below_usual",
        f"lag(level, {_RECENT_READINGS}) {window} - level AS db_lost_lately",
        f"{clock.seconds_between(last_warning, 'datetime_key')} / 60 AS minutes_since_warning",
        f"avg(int(has_fault)) {window} AS recent_fault_share",
        f"{clock.seconds_between('datetime_key', next_fault)} AS seconds_to_fault",
    )
    return features.filter("is_own AND level IS NOT NULL").selectExpr(
        *SERIES_KEY,
        "datetime_key",
        f"coalesce(seconds_to_fault <= {HORIZON_SECONDS}, false) AS will_fail",
        *(
            f"coalesce(1 + {' + '.join(f'int({feature} >= {edge})' for edge in edges)}, 0) AS {feature}"
            for feature, edges in _BIN_EDGES.items()
        ),
    )


def fit_risk_model(examples: DataFrame, cutoff: datetime) -> RiskModel:
    """Fit the model on the examples whose prediction horizon ends before ``cutoff``."""
    is_label_known = f"{clock.add_seconds('datetime_key', HORIZON_SECONDS)} < {clock.time_literal(cutoff)}"
    group_cols = ["will_fail", *_BIN_EDGES]
    # Binning bounds the number of groups. Sorting them makes the fit deterministic.
    bin_counts = examples.filter(is_label_known).groupBy(*group_cols).count()
    bin_counts = checkpointed(
        bin_counts.repartition(1).sortWithinPartitions(*group_cols)
    )
    n_positive, n_negative = bin_counts.selectExpr(
        "coalesce(sum(count) FILTER (WHERE will_fail), 0)",
        "coalesce(sum(count) FILTER (WHERE NOT will_fail), 0)",
    ).first()
    if not n_positive or not n_negative:
        return RiskModel(math.log((n_positive + 1) / (n_negative + 1)), {})

    one_hot = ", ".join(
        f"double({feature} = {i})" for feature, n in _N_BINS.items() for i in range(n)
    )
    training = bin_counts.select(
        array_to_vector(F.expr(f"array({one_hot})")).alias("features"),
        *named_columns(label="double(will_fail)", weight="count"),
    )
    lr_model = LogisticRegression(
        weightCol="weight", regParam=_L2_PENALTY, tol=1e-4
    ).fit(training)
    coefficients = iter(lr_model.coefficients.toArray().tolist())
    weights = {
        feature: list(itertools.islice(coefficients, n))
        for feature, n in _N_BINS.items()
    }
    return RiskModel(lr_model.intercept, weights)


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact area under the ROC curve. Binning bounds the number of distinct scores."""
    counts_by_risk = scored.groupBy("risk").agg(
        *named_columns(n_failed="count_if(will_fail)", n_fine="count_if(NOT will_fail)")
    )
    u_statistic = """aggregate(
        sort_array(collect_list(struct(risk, n_failed, n_fine))),
        struct(0D AS fine_below, 0D AS won),
        (total, step) -> struct(
          total.fine_below + step.n_fine,
          total.won + step.n_failed * (total.fine_below + step.n_fine / 2))).won"""
    return counts_by_risk.selectExpr(
        "coalesce(sum(n_failed + n_fine), 0) AS n_held_out",
        "coalesce(sum(n_failed), 0) AS n_faults_ahead",
        f"try_divide({u_statistic}, double(sum(n_failed)) * sum(n_fine)) AS area_under_roc",
    )
