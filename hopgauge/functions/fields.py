"""Field-level SQL expressions for missing values, levels, fault descriptions and keys."""

import string

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel far-end value reported by an unconnected RF port.
UNUSED_FAR_END = "----"

_LEVEL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"


def empty_to_null(text: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({text}, '')"


def is_non_empty(*columns: str) -> str:
    """Check whether all ``columns`` are non-null and non-empty; never null."""
    return (
        "("
        + " AND ".join(f"{column} IS NOT NULL AND {column} <> ''" for column in columns)
        + ")"
    )


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips spaces."""
    return f"btrim({text}, '{WHITESPACE}')"


def is_valid_level(text: str) -> str:
    """Check whether ``text`` is a plain decimal. A cast would also accept ``NaN`` and ``1d``."""
    return f"({text} RLIKE r'{_LEVEL_PATTERN}')"


def try_parse_level(text: str) -> str:
    """Parse ``text`` as a double, or return null if it is not a plain decimal."""
    return f"IF({is_valid_level(text)}, {parse_validated_level(text)}, NULL)"


def parse_validated_level(text: str) -> str:
    """Parse ``text`` as a double, assuming it is missing or has passed ``is_valid_level``."""
    return f"try_cast({text} AS DOUBLE)"


def is_in_service(description: str) -> str:
    """Check whether a radio row is usable; never null.

    All-clear markers and warnings both contain a hyphen.
    """
    return f"({description} IS NOT NULL AND contains({description}, '-'))"


def is_fault(description: str) -> str:
    """Check whether a radio row reports a fault (non-empty text with no hyphen); never null."""
    return f"({is_non_empty(description)} AND NOT contains({description}, '-'))"


def is_unused_port(far_end: str) -> str:
    """Check whether an RF row comes from an unconnected port; never null."""
    sentinel = f"'{UNUSED_FAR_END}'"
    return f"(contains({far_end}, {sentinel}) AND {trim_whitespace(far_end)} <=> {sentinel})"


def network_sid(ne_alias: str, ne_type: str) -> str:
    """A 31-bit surrogate key of an element, alike in every run and in any engine with MD5.

    Keys can collide, so joins use the alias itself.
    """
    digest = f"md5(concat_ws('', {ne_alias}, {ne_type}))"
    return f"CAST(CAST(conv(left({digest}, 8), 16, 10) AS BIGINT) & {2**31 - 1} AS INT)"


def rsl_deviation(rx_level: str, input_power: str) -> str:
    """Compute the absolute receive level minus the absolute input power, in dB."""
    return f"(abs({rx_level}) - abs({input_power}))"


def round_float_error(value: str) -> str:
    """Round ``value`` to six decimals so floating-point error cannot affect threshold checks."""
    return f"round({value}, 6)"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
