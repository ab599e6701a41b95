"""Money, load and percentage expressions.

Load and money stay in DECIMAL so that pricing is exact: a load of
DECIMAL(18,10) times a rate of DECIMAL(12,2) is an exact DECIMAL(31,12).
Rounding happens once, when a value is stored, and always half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_TYPE = "decimal(18,10)"
RATE_TYPE = "decimal(12,2)"
STORED_LOAD_TYPE = "decimal(10,4)"
STORED_MONEY_TYPE = "decimal(12,2)"
# The load above which a line counts as an overload (strictly greater).
OVERLOAD_LIMIT = 3


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, scale: int, to_type: str | None = None) -> Column:
    """Round a decimal half up (Spark's ``round`` on decimals) and optionally cast."""
    rounded = F.round(_c(col), scale)
    return rounded.cast(to_type) if to_type else rounded


def stored_load(col: Column | str) -> Column:
    return round_half_up(col, 4, STORED_LOAD_TYPE)


def stored_money(col: Column | str) -> Column:
    return round_half_up(col, 2, STORED_MONEY_TYPE)


def pct_gap(delta: Column | str, base: Column | str) -> Column:
    """``delta / base * 100`` as a double, or 0 when the base is 0."""
    d = _c(delta).cast("double")
    b = _c(base).cast("double")
    return F.when(b == 0, F.lit(0.0)).otherwise(d / b * F.lit(100.0))


def flag_at(pct: Column | str, threshold: float | str | None) -> Column:
    """``abs(pct) >= threshold`` on the unrounded percentage.

    A blank or missing threshold counts as 0, which flags every row.
    """
    t = 0.0 if threshold is None or str(threshold).strip() == "" else float(threshold)
    return F.abs(_c(pct)) >= F.lit(t)


def overload_flag(load: Column | str, limit: float = OVERLOAD_LIMIT) -> Column:
    """1 when the load is strictly above ``limit``, else 0 (a null load gives 0)."""
    return F.when(_c(load) > F.lit(limit), F.lit(1)).otherwise(F.lit(0))
