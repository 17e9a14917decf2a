"""Parsing and arithmetic for the network elements' timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone,
which shifts readings that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from hopgauge.functions import literal

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def time_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def is_valid_time(text: str, time_format: str = TIME_FORMAT) -> str:
    """Check whether ``text`` is a valid timestamp exactly matching ``time_format``; never null."""
    return f"({try_parse_time(text, time_format)} IS NOT NULL)"


def try_parse_time(text: str, time_format: str = TIME_FORMAT) -> str:
    """Parse ``text`` as a timestamp, or return null if it is malformed."""
    if time_format == TIME_FORMAT:
        return (
            f"IF({text} RLIKE r'{_TIME_PATTERN}', {parse_validated_time(text)}, NULL)"
        )
    return parse_validated_time(text, time_format)


def parse_validated_time(text: str, time_format: str = TIME_FORMAT) -> str:
    """Parse ``text`` as a timestamp, assuming it has already passed ``is_valid_time``."""
    if time_format == TIME_FORMAT:
        return f"try_cast({text} AS TIMESTAMP_NTZ)"
    as_utc = f"try_to_timestamp(concat({text}, ' Z'), {literal(time_format + ' X')})"
    return from_epoch_seconds(f"unix_seconds({as_utc})")


def to_epoch_seconds(timestamp: str) -> str:
    """Convert ``timestamp`` to whole seconds since 1970-01-01 00:00:00."""
    return seconds_between(_EPOCH, timestamp)


def to_epoch_hours(timestamp: str) -> str:
    """Convert ``timestamp`` to hours since the epoch, rounded down."""
    return f"int(floor({to_epoch_seconds(timestamp)} / {HOUR}))"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; the inverse of ``to_epoch_seconds``."""
    return add_seconds(_EPOCH, seconds)


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"CAST({end} - {start} AS BIGINT)"


def add_seconds(timestamp: str, seconds: str | int) -> str:
    """Add ``seconds`` to ``timestamp``."""
    return f"({timestamp} + CAST({seconds} AS INTERVAL SECOND))"


def floor_time(timestamp: str, step_seconds: int) -> str:
    """Round ``timestamp`` down to a multiple of ``step_seconds``, which must divide a day."""
    if step_seconds == DAY:
        return f"CAST({to_date(timestamp)} AS TIMESTAMP_NTZ)"
    return from_epoch_seconds(
        f"{to_epoch_seconds(timestamp)} - pmod({to_epoch_seconds(timestamp)}, {step_seconds})"
    )


def to_date(timestamp: str) -> str:
    """Return the calendar date of ``timestamp``."""
    return f"CAST({timestamp} AS DATE)"
