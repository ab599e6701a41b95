"""Field-of-education code expressions.

A field code is stored as an integer (10101) but read by people as six
zero-padded digits ("010101"), whose first two digits are the broad field and
first four the narrow field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.text import strip_ws


def padded_code(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("bigint").cast("string")
    # lpad also cuts longer text, which would merge two codes.
    return F.when(F.length(text) < 6, F.lpad(text, 6, "0")).otherwise(text)


def broad_code(col: Column | str) -> Column:
    return F.substring(padded_code(col), 1, 2)


def narrow_code(col: Column | str) -> Column:
    return F.substring(padded_code(col), 1, 4)


def code_from_text(col: Column | str) -> Column:
    """A code given as text (padded or not, maybe wrapped in spaces) as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(c).cast("bigint")
