"""Rollup reports grouped by network element or element type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import named_columns
from hopgauge.operators.rollups import MEASURE_COLUMNS

DIMENSIONS = {"NeAlias": "ne_alias", "NeType": "ne_type"}


def get_dimension_column(by: str) -> str:
    """Return the column name for a report dimension; raise ``ValueError`` if it is unknown."""
    if by not in DIMENSIONS:
        raise ValueError(f"a report is by 'NeAlias' or by 'NeType', not by {by!r}")
    return DIMENSIONS[by]


def report(rollup_df: DataFrame, by: str) -> DataFrame:
    """Return the maximum of each stored measure per time bucket and ``NeAlias`` or ``NeType``.

    The deviation is the group's maximum signed deviation. It is not recomputed from the
    reported peaks, which may come from different elements. NaN is treated as null.
    """
    max_aggs = named_columns(
        **{measure: f"max(nanvl({measure}, NULL))" for measure in MEASURE_COLUMNS}
    )
    return to_report_records(
        rollup_df.groupBy("datetime_key", get_dimension_column(by)).agg(*max_aggs), by
    )


def to_report_records(df: DataFrame, by: str) -> DataFrame:
    """Project rows onto the six-column report schema, setting the unused dimension to null."""
    dimension_column = get_dimension_column(by)
    dimension_exprs = (
        column if column == dimension_column else f"CAST(NULL AS STRING) AS {column}"
        for column in DIMENSIONS.values()
    )
    return df.selectExpr("datetime_key", *dimension_exprs, *MEASURE_COLUMNS)
