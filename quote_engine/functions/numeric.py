"""Rate arithmetic in exact decimals.

Rates stay ``DECIMAL`` end to end: Spark's ``round`` on decimals rounds half
away from zero, and the percentage is computed from unrounded rates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quote_engine.schemas import REPORT_RATE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_rate(rate: Column | str, scale: int = 5) -> Column:
    """A rate rounded half away from zero to ``scale`` places (not banker's rounding)."""
    return F.round(_col(rate), scale).cast(REPORT_RATE if scale == 5 else f"decimal(38,{scale})")


def percent_change(current: Column | str, base: Column | str, scale: int = 3) -> Column:
    """``100 * (current - base) / base`` rounded half away from zero to ``scale`` places, exactly.

    Spark's decimal quotient keeps only as many places as its result type
    allows (as few as 6), and rounding that rounded quotient again can land on
    the wrong side of a half.  So the rounding is done in integers: with both
    rates scaled to whole numbers ``C`` and ``B``, the result in units of
    ``10^-scale`` percent is ``floor((2 * 10^(scale+2) * |C - B| + |B|) / (2 * |B|))``
    with the sign of ``(C - B) * B``.  The floor comes from an exact remainder,
    so the final division is exact.  Inputs are ``DECIMAL(20,10)`` or narrower;
    NULL when either side is NULL or the base is zero.
    """
    unit = Decimal(10) ** 10
    cur = (_col(current).cast("decimal(20,10)") * F.lit(unit)).cast("decimal(21,0)")
    bas = (_col(base).cast("decimal(20,10)") * F.lit(unit)).cast("decimal(21,0)")
    diff = F.abs(cur - bas).cast("decimal(22,0)")
    size = F.abs(bas).cast("decimal(21,0)")
    numerator = (F.lit(Decimal(2 * 10 ** (scale + 2))) * diff + size).cast("decimal(31,0)")
    denominator = (F.lit(Decimal(2)) * size).cast("decimal(22,0)")
    whole = ((numerator - numerator % denominator) / denominator).cast("decimal(32,0)")
    negative = (cur < bas) != (bas < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")
    return F.when(bas != 0, value)


def raw_percent_change(current: Column | str, base: Column | str) -> Column:
    """The unrounded ``100 * (current - base) / base`` as a decimal quotient (about 15 places)."""
    cur, bas = _col(current), _col(base)
    return F.try_divide(cur - bas, bas) * F.lit(100)


def format_change(pct: Column | str, missing: str = "N/A") -> Column:
    """Percentage text: the decimal as written (``-0.011``) followed by ``%``.

    A rounded value of zero prints ``0.000``, never ``-0.000``.  NULL becomes
    ``missing``.
    """
    return F.coalesce(F.concat(_col(pct).cast("string"), F.lit("%")), F.lit(missing))


def plain_decimal_text(value: Column | str, scale: int) -> Column:
    """A decimal as plain text with exactly ``scale`` places and no grouping."""
    return F.round(_col(value), scale).cast(f"decimal(38,{scale})").cast("string")
