"""A losslessly parseable chat template, implemented with built-in Spark functions only.

A conversation is formatted as ``<s>[SYS]rules[/SYS][INST]question[/INST][ANS]answer</s>``. Any
other role is formatted as ``[ROLE]name[/ROLE]text[END]``. Control strings inside a message are
escaped by inserting a backslash after their first character, even if there are already
backslashes there. This prevents turn injection, is reversible, and leaves ordinary text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from hopgauge.functions import literal, named_columns

_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_NAME_OPENS = "[ROLE]"
_NAME_CLOSES = "[/ROLE]"
_OTHER_CLOSES = "[END]"
_OPENING_TAGS = [
    *(opening_tag for opening_tag, _ in _ROLE_DELIMITERS.values()),
    _NAME_OPENS,
]
_CLOSING_TAGS = [
    *(closing_tag for _, closing_tag in _ROLE_DELIMITERS.values()),
    _OTHER_CLOSES,
]

CONTROL_STRINGS = (_BOS_TOKEN, *_OPENING_TAGS, _NAME_CLOSES, *_CLOSING_TAGS)


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _build_control_prefix_pattern(backslash_pattern: str) -> str:
    """Build a regex for a control string's first character, with ``backslash_pattern`` after it."""
    patterns = []
    for first_char in sorted({tag[0] for tag in CONTROL_STRINGS}):
        suffixes = _build_alternation_pattern(
            tag[1:] for tag in CONTROL_STRINGS if tag[0] == first_char
        )
        patterns.append(f"{re.escape(first_char)}(?={backslash_pattern}(?:{suffixes}))")
    return "|".join(patterns)


def escape(text: str) -> str:
    """Return a SQL expression that escapes every control string in ``text``."""
    pattern = _build_control_prefix_pattern(r"\\*")
    replacement = r"$0\\"
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def unescape(text: str) -> str:
    """Return a SQL expression that reverses ``escape``."""
    pattern = "(" + _build_control_prefix_pattern(r"\\+") + r")\\"
    return f"regexp_replace({text}, {literal(pattern)}, '$1')"


def format_turns(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each key's turns in ``position`` order into ``formatted``, with ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of one escaped
    assistant message. A null ``role`` or ``text`` is treated as an empty string.
    """

    def build_delimiter_expr(tag_index: int, otherwise: str) -> str:
        cases = (
            f"WHEN '{role}' THEN '{tags[tag_index]}'"
            for role, tags in _ROLE_DELIMITERS.items()
        )
        return f"CASE role {' '.join(cases)} ELSE {otherwise} END"

    role_name = escape("coalesce(role, '')")
    body = escape("coalesce(text, '')")
    opening = build_delimiter_expr(
        0, f"concat('{_NAME_OPENS}', {role_name}, '{_NAME_CLOSES}')"
    )
    closing = build_delimiter_expr(1, literal(_OTHER_CLOSES))
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY position ROWS UNBOUNDED PRECEDING"
    )
    end = f"{len(_BOS_TOKEN)} + sum(length(opening) + length(body) + length(closing)) OVER ({window_spec})"
    span = "struct(int(end - length(closing) - length(body)) AS start, length(body) AS length)"
    sorted_turns = "sort_array(collect_list(struct(end, concat(opening, body, closing) AS piece))).piece"
    return (
        turns.select(
            *keys,
            "position",
            "role",
            *named_columns(opening=opening, body=body, closing=closing),
        )
        .select("*", *named_columns(end=end))
        .groupBy(*keys)
        .agg(
            *named_columns(
                formatted=f"concat('{_BOS_TOKEN}', array_join({sorted_turns}, ''))",
                loss_spans=f"sort_array(collect_list({span}) FILTER (WHERE role = 'assistant'))",
            )
        )
    )


def parse_turns(formatted: str) -> str:
    """Return a SQL expression for an array of each turn's ``role`` and unescaped ``text``."""
    raw_turns = f"split(substring({formatted}, {len(_BOS_TOKEN) + 1}), {literal(_build_alternation_pattern(_CLOSING_TAGS))})"
    parts = f"split(turn, {literal(_build_alternation_pattern([*_OPENING_TAGS, _NAME_CLOSES]))})"
    cases = (
        f"WHEN startswith(turn, '{tags[0]}') THEN '{name}'"
        for name, tags in _ROLE_DELIMITERS.items()
    )
    role = f"CASE {' '.join(cases)} ELSE {unescape(f'get({parts}, 1)')} END"
    turn = f"struct({role} AS role, {unescape(f'element_at({parts}, -1)')} AS text)"
    return f"transform(array_remove({raw_turns}, ''), turn -> {turn})"


def extract_loss_text(formatted: str, spans: str) -> str:
    """Return a SQL expression that unescapes and concatenates the text under the loss mask."""
    span_text = unescape(f"substring({formatted}, span.start + 1, span.length)")
    return f"array_join(transform({spans}, span -> {span_text}), '')"
