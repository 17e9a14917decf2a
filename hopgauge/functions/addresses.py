"""SQL expressions for parsing equipment addresses.

Radio addresses usually have the form ``shelf/slots/port_terminal_farterminal`` and RF addresses
``shelf/slot.port/n``. The feeds parse the same string differently: ``1/11.1/2`` is port 2 in the
radio feed and port 1 in the RF feed. Missing parts are returned as ``''``.

Parsing uses regular expressions because chained ``split`` calls generate code too large for the
JVM to compile. Possessive quantifiers prevent backtracking.
"""

# Radio address formats, up to the first underscore. Addresses without a dot may repeat slashes.
_SHELF_AND_SLOT_ONLY_PATTERN = r"\A/*+[^/._]++/++[^/._]++/*+(?:_|\z)"
_UNDOTTED_SLOTS_AND_PORT_PATTERN = r"\A/*+[^/.]++/++([^/.]++)/++([^/.]++)[^.]*+\z"
_DOTTED_SLOTS_AND_PORT_PATTERN = r"\A(?=[^.]*+\.)[^/]*+/[^/]*+/[^/]*+\z"

_SECOND_SEGMENT_PATTERN = r"/([^/]*+)"
_REDUNDANT_PLUS_PATTERN = r"\A\++|\+(?=\+|\z)"
_SINGLE_DOT_SLOT_PATTERN = r"(\A|\+)([^+.]*+)\.[^+.]*+(?=\+|\z)"
_PENULTIMATE_TOKEN_PATTERN = r"[^_]_++([^_]++)_++[^_]++_*+\z"
_RF_PORT_PATTERN = r"\A\.*+[^.]++\.++/*+([^./]*+)"


def _extract(text: str, pattern: str) -> str:
    return f"regexp_extract({text}, r'{pattern}', 1)"


def is_undecodable(address: str) -> str:
    """Check whether a radio address has a shelf and a slot but no port segment."""
    return f"(coalesce({address}, '') RLIKE r'{_SHELF_AND_SLOT_ONLY_PATTERN}')"


def parse_radio_link(address: str) -> str:
    """Normalize a radio address to ``slots/port``, or return null if it is undecodable.

    In dotted addresses, each slot's dot suffix is stripped and empty slots are dropped. Addresses
    in an unrecognized format only have their terminal ids removed.
    """
    equipment = f"substring_index(coalesce({address}, ''), '_', 1)"
    slots = f"regexp_replace({_extract(equipment, _SECOND_SEGMENT_PATTERN)}, r'{_REDUNDANT_PLUS_PATTERN}', '')"
    normalized_slots = f"regexp_replace({slots}, r'{_SINGLE_DOT_SLOT_PATTERN}', '$1$2')"
    return f"""
        CASE
          WHEN contains({address}, '.') AND {equipment} RLIKE r'{_DOTTED_SLOTS_AND_PORT_PATTERN}'
            THEN concat({normalized_slots}, '/', substring_index({equipment}, '/', -1))
          WHEN NOT {is_undecodable(address)}
            THEN regexp_replace({equipment}, r'{_UNDOTTED_SLOTS_AND_PORT_PATTERN}', '$1/$2')
        END"""


def extract_link_slots(link: str) -> str:
    """Extract a link's slots as an array, preserving empty and duplicate entries."""
    return rf"split(substring_index({link}, '/', 1), r'\+')"


def extract_link_port(link: str) -> str:
    """Extract a link's port."""
    return _extract(link, _SECOND_SEGMENT_PATTERN)


def extract_near_terminal(address: str) -> str:
    """Extract the reporting terminal's id: the second-to-last token, given at least three."""
    return _extract(f"coalesce({address}, '')", _PENULTIMATE_TOKEN_PATTERN)


def extract_far_terminal(address: str) -> str:
    """Extract the far-end terminal's id: the last token of a radio address."""
    return f"substring_index(trim(TRAILING '_' FROM coalesce({address}, '')), '_', -1)"


def extract_rf_slot(address: str) -> str:
    """Extract the slot from an RF address.

    If the address has no dot, the result ends in ``+`` and therefore matches no radio slot.
    """
    before_dot = f"substring_index({address}, '.', 1)"
    return f"""
        CASE
          WHEN {address} IS NULL OR NOT contains({before_dot}, '/') THEN ''
          WHEN contains({address}, '.') THEN substring_index({before_dot}, '/', -1)
          ELSE concat(substring_index({address}, '+', 1), '+')
        END"""


def extract_rf_port(address: str) -> str:
    """Extract the port from an RF address: the text after the dot, up to the next dot or slash."""
    return _extract(f"coalesce({address}, '')", _RF_PORT_PATTERN)
