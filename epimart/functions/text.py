"""Column expressions for cleaning raw strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Uppercase null placeholders that appear in place of a location code.
MISSING_CODES = ("", "NA", "N/A", "NAN", "NULL")


def strip(text: Column) -> Column:
    """Remove surrounding whitespace, including the tabs and non-breaking spaces that `trim` keeps."""
    # Fast path: nearly all values start and end with visible ASCII, and checking is far cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. Return null instead of an empty string if nothing matches."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def is_blank(text: Column) -> Column:
    """Check whether a value is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def normalize_code(text: Column) -> Column:
    """Strip and uppercase a location code, converting `MISSING_CODES` to null."""
    code = F.upper(strip(text))
    return F.when(~code.isin(*MISSING_CODES), code)
