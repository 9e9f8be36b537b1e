"""Numeric column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes NULL, everything else is unchanged."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Multiply by 10^digits, round half to even in binary, divide back.

    ``F.round`` rounds half up and ``F.bround`` rounds the decimal value, and
    both disagree with this on values such as 0.545 or 2.675.  ``rint`` on the
    scaled double matches the behaviour the model features were defined with.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def fill_missing(c: Column | str, value: float = 0.0) -> Column:
    """Replace NULL with a constant."""
    return F.coalesce(_col(c), F.lit(value))


def log1p_guarded(c: Column | str) -> Column:
    """ln(1 + x); NULL for NULL input and for x at or below -1."""
    x = _col(c)
    return F.when(x > F.lit(-1.0), F.log1p(x))


def clip(c: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp to [lower, upper]; NULL stays NULL."""
    x = _col(c)
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


def greatest_of(cols: list[Column]) -> Column:
    """``greatest`` that also accepts zero or one column; NULLs are skipped."""
    if not cols:
        return F.lit(None).cast("double")
    if len(cols) == 1:
        return cols[0]
    return F.greatest(*cols)
