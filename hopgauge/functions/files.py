"""SQL expressions for feed file names and contents."""

from hopgauge.feeds import FEEDS, FILE_EXTENSION
from hopgauge.functions import literal

IGNORED = "ignored"

_BYTE_ORDER_MARK = "\ufeff"

# Characters with special meaning in paths or URLs. "%" must come first to avoid double escaping.
_UNSAFE_IN_NAMES = "%/\\:\0"

# Names over the file system limit are wrapped into subfolders at a fixed character length.
_MAX_NAME_BYTES = 255
_NAME_WRAP_LENGTH = 60
_NAME_WRAP_SEPARATOR = "%/%"


def get_feed_name(file_name: str) -> str:
    """Return the name of the feed matching ``file_name``, or ``'ignored'`` if none matches."""
    branches = " ".join(
        f"WHEN startswith({file_name}, '{feed.prefix}') AND endswith({file_name}, '{FILE_EXTENSION}')"
        f" THEN '{feed.name}'"
        for feed in FEEDS
    )
    return f"CASE {branches} ELSE '{IGNORED}' END"


def get_file_stem(file_name: str) -> str:
    """Return a feed file's name without its extension."""
    return f"left({file_name}, length({file_name}) - {len(FILE_EXTENSION)})"


def extract_file_date(file_name: str) -> str:
    """Extract the ``_yyyyMMdd_`` date from a file name, defaulting to 1970-01-01.

    File metadata tables are partitioned by this date, so a lookup by name reads one partition.
    """
    digits = rf"regexp_extract({file_name}, r'_([12]\d{{7}})_', 1)"
    iso_date = f"regexp_replace({digits}, '(....)(..)(..)', '$1-$2-$3')"
    return f"coalesce(try_cast({iso_date} AS DATE), DATE '1970-01-01')"


def escape_name(name: str) -> str:
    """Percent-encode ``name`` to prevent path traversal, wrapping long names into subfolders."""
    for character in _UNSAFE_IN_NAMES:
        name = f"replace({name}, {literal(character)}, '%{ord(character):02X}')"
    name = rf"regexp_replace({name}, r'\A\.', '%2E')"
    wrapped = f"regexp_replace({name}, '(?s).{{{_NAME_WRAP_LENGTH}}}(?=.)', '$0{_NAME_WRAP_SEPARATOR}')"
    return f"IF(octet_length({name}) > {_MAX_NAME_BYTES}, {wrapped}, {name})"


def unwrap_name(path: str) -> str:
    """Remove the subfolder separators that ``escape_name`` inserts into long names."""
    return f"replace({path}, '{_NAME_WRAP_SEPARATOR}', '')"


def unescape_name(name: str) -> str:
    """Percent-decode a name from ``unwrap_name``. Names with invalid escapes are left unchanged."""
    return f"coalesce(try_url_decode(replace({name}, '+', '%2B')), {name})"


def extract_header_line(text: str) -> str:
    """Extract the first line of a file, stripping any byte-order mark."""
    first_line = f"substring_index(substring_index({text}, '\n', 1), '\r', 1)"
    return rf"regexp_replace({first_line}, r'\A{_BYTE_ORDER_MARK}', '')"


def split_lines(text: str) -> str:
    """Split file contents into an array of lines on CRLF, LF or CR."""
    return f"split(replace(replace({text}, '\r\n', '\n'), '\r', '\n'), '\n')"


def count_data_lines(text: str) -> str:
    """Count the non-empty lines after the header, which may itself be empty."""
    lines_with_padded_header = split_lines(f"concat('header', {text})")
    return f"(size(array_remove({lines_with_padded_header}, '')) - 1L)"
