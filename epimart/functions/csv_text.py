"""Parse CSV text stored in a string column, where each value has its own header.

`from_csv` requires one schema for all rows, so it cannot parse downloads whose columns differ.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Matches a field and its leading comma. Possessive quantifiers keep matching linear on long fields.
_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def lines(body: Column) -> Column:
    """Split text on LF or CRLF into non-empty lines, removing a leading byte-order mark."""
    without_bom = F.when(
        body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    return F.array_remove(
        F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def first_line(body: Column) -> Column:
    """Return the first element of `lines` without scanning the rest of the text."""
    prefix = F.regexp_extract(body, rf"^{BYTE_ORDER_MARK}?(?:\r?\n)*+[^\n]*+\n?", 0)
    return F.get(lines(prefix), 0)


def fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Quoted fields may contain commas and doubled quotes."""
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)),
        _unquote,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    inner_length = F.length(field) - 2
    is_quoted = field.startswith('"') & field.endswith('"') & (inner_length >= 0)
    unquoted = F.replace(
        F.substr(field, F.lit(2), inner_length), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)
