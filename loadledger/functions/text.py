"""Text column expressions: Unicode white-space stripping and separator splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, in code point order:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators (U+001C..U+001F), space, next line (U+0085),
# no-break space (U+00A0), ogham space mark (U+1680), the eleven spaces
# U+2000..U+200A, line separator (U+2028), paragraph separator (U+2029),
# narrow no-break space (U+202F), medium mathematical space (U+205F) and
# ideographic space (U+3000).
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The funding group and the rate-card field names separate their parts
# with a space, a hyphen and a space.
PART_SEPARATOR = " - "


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space from both ends; inner characters stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def _literal_split(col: Column, sep: str, limit: int = -1) -> Column:
    # split() takes a regular expression; quote the separator so it is literal.
    return F.split(col, r"\Q" + sep + r"\E", limit)


def part_or_null(col: Column | str, index: int, sep: str = PART_SEPARATOR) -> Column:
    """The ``index``-th part (0-based) of a literal split, null when absent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(_literal_split(c, sep), index)


def after_first(col: Column | str, sep: str = PART_SEPARATOR) -> Column:
    """Everything after the first separator, later separators kept; null if none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(_literal_split(c, sep, 2), 1)


def reads_as_number(col: Column | str, value: float) -> Column:
    """True when the trimmed text parses as a number equal to ``value``.

    Text that is not a number (``'Any'``, ``'N/A'``) and nulls give false, so
    the result is never null.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = strip_ws(c.cast("string")).try_cast("double")
    return F.coalesce(parsed == F.lit(float(value)), F.lit(False))
