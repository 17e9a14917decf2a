"""Impute a receive level from the input power of the same port.

The two differ by a hardware-specific offset. The model is each port's median offset, which is
robust to the placeholder levels reported while a unit is down.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.lookups import look_up_salted
from hopgauge.operators.pairing import PORT_KEY
from hopgauge.session import materialized


def fit_port_offsets(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each port's median offset from the ``with_input_power`` rows before ``cutoff``."""
    offset = fields.round_float_error("max_rx_level - rf_input_power")
    return (
        pairs.filter(
            f"datetime_key < {clock.time_literal(cutoff)} AND max_rx_level IS NOT NULL"
        )
        .groupBy(*PORT_KEY)
        .agg(
            *named_columns(
                port_offset=f"percentile_approx({offset}, 0.5)", ne_type="max(ne_type)"
            )
        )
    )


def impute_levels(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the level of each radio line whose level is null or is held out by ``cutoff``.

    A port with no history falls back to the mean offset of its element type, and then to zero.
    """
    port_offsets = materialized(fit_port_offsets(pairs, cutoff))
    mean_offset = fields.round_float_error("avg(port_offset)")
    type_offsets = port_offsets.groupBy("ne_type").agg(
        *named_columns(type_offset=mean_offset)
    )
    lines = (
        pairs.filter(
            f"max_rx_level IS NULL OR datetime_key >= {clock.time_literal(cutoff)}"
        )
        .groupBy("line_id", "datetime_key", "ne_alias", "max_rx_level")
        .agg(
            *named_columns(strongest="max(struct(rf_input_power, slot, port, ne_type))")
        )
        .selectExpr("*", "strongest.*")
    )
    lines = look_up_salted(
        lines, port_offsets.drop("ne_type"), PORT_KEY, "line_id", "left"
    )
    lines = look_up_salted(lines, type_offsets, ["ne_type"], "line_id", "left")
    return lines.selectExpr(
        "line_id AS radio_line_id",
        "datetime_key",
        "ne_alias",
        "rf_input_power",
        "max_rx_level AS actual_dbm",
        "rf_input_power + coalesce(port_offset, type_offset, 0) AS estimate_dbm",
    )


def evaluate_imputation(estimates: DataFrame) -> DataFrame:
    """Compute the median absolute error of the estimates and of the raw input power baseline."""
    return estimates.selectExpr(
        "count(actual_dbm) AS n_held_out",
        "percentile_approx(abs(estimate_dbm - actual_dbm), 0.5) AS median_error_db",
        "percentile_approx(abs(rf_input_power - actual_dbm), 0.5) AS naive_median_error_db",
    )
