"""Definitions of the two telemetry feeds: file names, columns and the measured level."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from hopgauge.functions.clock import TIME_FORMAT

FILE_EXTENSION = ".txt"

# Maps column names to the header names used in feed files, staged CSVs and JSON reports.
HEADER_NAMES = {
    "network_sid": "Network_SID",
    "datetime_key": "DateTime_Key",
    "node_name": "NodeName",
    "unit_position": "Position",
    "id_log_num": "IdLogNum",
    "time_text": "Time",
    "ne_alias": "NeAlias",
    "ne_type": "NeType",
    "object_address": "Object",
    "max_rx_level": "MaxRxLevel",
    "rf_input_power": "RFInputPower",
    "mean_rx_level_1m": "MeanRxLevel1m",
    "failure_description": "FailureDescription",
    "link": "Link",
    "tid": "TID",
    "far_end_tid": "FarEndTID",
    "slot": "Slot",
    "port": "Port",
    "rsl_deviation": "RSL_Deviation",
}


@dataclass(frozen=True)
class Feed:
    """The schema and naming convention of one type of telemetry file.

    Attributes:
        name: The value of the ``feed`` column.
        prefix: The case-sensitive file name prefix.
        columns: The recognized raw columns.
        required: The columns a file must contain, or it is rejected.
        dropped: The columns removed during cleaning.
        decoded: The columns derived from the address during cleaning, in output order.
        level: The measurement column, in dBm.
        time_format: The Spark datetime pattern used to parse timestamps on load. Excluded from
            equality comparisons.
    """

    name: str
    prefix: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    dropped: tuple[str, ...]
    decoded: tuple[str, ...]
    level: str
    time_format: str = field(default=TIME_FORMAT, compare=False)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        """The columns of a cleaned row, in order."""
        retained_columns = (
            column for column in self.columns if column not in self.dropped
        )
        return ("network_sid", "datetime_key", *retained_columns, *self.decoded)


_SENDER_COLUMNS = ("node_name", "unit_position", "id_log_num")
_READING_COLUMNS = ("time_text", "ne_alias", "ne_type", "object_address")

RADIO = Feed(
    name="radio",
    prefix="SOEM1_TN_RADIO_LINK_POWER",
    columns=(
        *_SENDER_COLUMNS,
        *_READING_COLUMNS,
        "max_rx_level",
        "failure_description",
    ),
    required=(*_READING_COLUMNS, "failure_description"),
    dropped=("node_name", "unit_position", "id_log_num"),
    decoded=("link", "tid", "far_end_tid", "slot", "port"),
    level="max_rx_level",
)

RF = Feed(
    name="rf",
    prefix="SOEM1_TN_RFInputPower",
    columns=(
        *_SENDER_COLUMNS,
        *_READING_COLUMNS,
        "far_end_tid",
        "rf_input_power",
        "mean_rx_level_1m",
        "failure_description",
    ),
    required=_READING_COLUMNS,
    dropped=("unit_position", "mean_rx_level_1m", "id_log_num", "failure_description"),
    decoded=("slot", "port"),
    level="rf_input_power",
)

FEEDS = (RADIO, RF)


def case_by_feed(
    build_expr: Callable[[Feed], str], feeds: Sequence[Feed] = FEEDS
) -> str:
    """Build a SQL ``CASE`` on the ``feed`` column, with one ``build_expr`` branch per feed."""
    branches = " ".join(f"WHEN '{feed.name}' THEN {build_expr(feed)}" for feed in feeds)
    return f"CASE feed {branches} END"
