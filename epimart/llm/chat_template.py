"""Render and parse conversation turns with the chat template, using only Spark SQL.

    [SYS]Be brief.[/SYS][INST]Hello[/INST]<s>Hi.</s>[ROLE]tool[TEXT]42[/ROLE]

A marker inside a role or text is escaped by inserting a backslash after its first character.
Already escaped markers get another backslash, so escaping is reversible. Other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Opening and closing markers for each standard role.
MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# For any other role, the role name is written between `_ROLE` and `_TEXT`.
_ROLE, _TEXT, _END = "[ROLE]", "[TEXT]", "[/ROLE]"

CONTROL_STRINGS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _END,
)

_MARKER_PREFIX_PATTERN = r"([<\[])"
_MARKER_SUFFIX_PATTERN = (
    rf"(?=\\*(?:{'|'.join(re.escape(marker[1:]) for marker in CONTROL_STRINGS)}))"
)
_CLOSING_MARKER_PATTERN = "|".join(
    map(re.escape, [_END, *(close_marker for _, close_marker in MARKERS.values())])
)


def escape(text: Column) -> Column:
    """Escape every control string in `text`."""
    return F.regexp_replace(
        text, _MARKER_PREFIX_PATTERN + _MARKER_SUFFIX_PATTERN, r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return F.regexp_replace(
        text, _MARKER_PREFIX_PATTERN + r"\\" + _MARKER_SUFFIX_PATTERN, "$1"
    )


def render_turn(role: Column, text: Column) -> Column:
    """Escape a turn's text and wrap it in the markers for its role."""
    body = escape(text)
    standard_role_cases = (
        F.when(role == name, F.concat(F.lit(open_marker), body, F.lit(close_marker)))
        for name, (open_marker, close_marker) in MARKERS.items()
    )
    return F.coalesce(
        *standard_role_cases,
        F.concat(F.lit(_ROLE), escape(role), F.lit(_TEXT), body, F.lit(_END)),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of structs with `role` and `text` fields."""
    pieces = F.filter(
        F.split(formatted, _CLOSING_MARKER_PATTERN), lambda piece: piece != ""
    )
    return F.transform(pieces, _parse_turn)


def _parse_turn(piece: Column) -> Column:
    def build_turn(role: Column, body: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    def strip_prefix(open_marker: str) -> Column:
        return F.substr(piece, F.lit(len(open_marker) + 1))

    standard_role_cases = (
        F.when(
            piece.startswith(open_marker),
            build_turn(F.lit(name), strip_prefix(open_marker)),
        )
        for name, (open_marker, _) in MARKERS.items()
    )
    role = F.substring_index(strip_prefix(_ROLE), _TEXT, 1)
    body = F.substring_index(piece, _TEXT, -1)
    return F.coalesce(*standard_role_cases, build_turn(role, body))
