"""Pivot readings a multiple of 15 minutes apart into one row, so their key is shuffled only once.

A timestamp is split into ``quarter``, its 15-minute index within a time bucket of ``span`` seconds,
and ``start``, the timestamp minus that many quarter hours. Nothing is rounded: a reading that is
not aligned to a quarter hour simply has a different ``start``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hopgauge.functions import clock, with_pushdown_barrier, named_columns

QUARTERS = range(clock.HOUR // clock.QUARTER_HOUR)
QUARTER_BIT = "shiftleft(1L, quarter)"
RESTORE_DATETIME_SQL = (
    f"{clock.add_seconds('start', f'quarter * {clock.QUARTER_HOUR}')} AS datetime_key"
)


def split_datetime_key(rows: DataFrame, span: int = clock.HOUR) -> DataFrame:
    """Split ``datetime_key`` into ``quarter`` and ``start``; ``RESTORE_DATETIME_SQL`` undoes it."""
    quarter_sql = f"int(pmod({clock.to_epoch_seconds('datetime_key')}, {span}) DIV {clock.QUARTER_HOUR})"
    start_sql = clock.add_seconds("datetime_key", f"quarter * -{clock.QUARTER_HOUR}")
    return rows.selectExpr("*", with_pushdown_barrier(quarter=quarter_sql)).selectExpr(
        "* EXCEPT (datetime_key)", f"{start_sql} AS start"
    )


def _quarter_range(span: int) -> range:
    return range(span // clock.QUARTER_HOUR)


def pivot_peaks_by_quarter(
    rows: DataFrame,
    keys: Sequence[str],
    level_column: str,
    present: str,
    span: int = clock.HOUR,
) -> DataFrame:
    """Pivot to one row per ``start`` and group, with maxima in ``<level_column>_<quarter>``.

    ``present`` names a bitmask column marking each quarter that has a row, even with a null level.
    """
    peak_exprs = {
        f"{level_column}_{n}": f"max(IF(quarter = {n}, {level_column}, NULL))"
        for n in _quarter_range(span)
    }
    aggregates = named_columns(**{present: f"bit_or({QUARTER_BIT})"}, **peak_exprs)
    return split_datetime_key(rows, span).groupBy("start", *keys).agg(*aggregates)


def quarter_value_sql(column: str, span: int = clock.HOUR) -> str:
    """Return SQL that selects the value of a pivoted ``column`` for the row's ``quarter``."""
    return f"CASE quarter {' '.join(f'WHEN {n} THEN {column}_{n}' for n in _quarter_range(span))} END"


def unfold(
    rows: DataFrame,
    present: str,
    kept: Sequence[str],
    *folded: str,
    span: int = clock.HOUR,
) -> DataFrame:
    """Unpivot ``folded`` to one timestamped row per set bit in SQL ``present``, keeping ``kept``."""
    return (
        rows.selectExpr(
            "*", f"explode(sequence(0, {span // clock.QUARTER_HOUR - 1})) AS quarter"
        )
        .filter(f"bit_get({present}, quarter) = 1")
        .selectExpr(
            RESTORE_DATETIME_SQL,
            *kept,
            *(f"{quarter_value_sql(name, span)} AS {name}" for name in folded),
        )
    )


def unfold_hours(
    rows: DataFrame,
    present: str,
    kept: Sequence[str],
    *folded: str,
    span: int = clock.HOUR,
) -> DataFrame:
    """Unpivot like ``unfold``, but to one row per clock hour, with its maxima and a time in it."""

    def hourly_max_sql(name: str, first_quarter: int) -> str:
        quarters = (first_quarter + n for n in QUARTERS)
        value_exprs = (
            f"IF(bit_get(_present, {n}) = 1, {name}_{n}, NULL)" for n in quarters
        )
        return f"greatest({', '.join(value_exprs)})"

    first_quarters = _quarter_range(span)[:: len(QUARTERS)]
    stack_args = ", ".join(
        f"{n}, {', '.join(hourly_max_sql(name, n) for name in folded)}"
        for n in first_quarters
    )
    return (
        rows.selectExpr("*", f"{present} AS _present")
        .selectExpr(
            "*",
            f"stack({len(first_quarters)}, {stack_args}) AS (quarter, {', '.join(folded)})",
        )
        .filter(f"(shiftright(_present, quarter) & {2 ** len(QUARTERS) - 1}) <> 0")
        .selectExpr(RESTORE_DATETIME_SQL, *kept, *folded)
    )
