"""Exact decimal arithmetic for reports that round half up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column | int | str) -> Column:
    if isinstance(c, int):
        return F.lit(Decimal(c)).cast("decimal(38,0)")
    if isinstance(c, str):
        c = F.col(c)
    return c.cast("decimal(38,0)")


def ratio_half_up(num: Column | str | int, den: Column | str | int, scale: int,
                  precision: int = 38) -> Column:
    """num / den rounded half away from zero to `scale` decimals, exactly.

    Both inputs are whole numbers. The quotient is formed as
    floor((2|n|*10^s + |d|) / (2|d|)), which needs no intermediate rounding,
    so results never depend on floating point. NULL when den is 0 or NULL.
    """
    n, d = _dec(num), _dec(den)
    top = F.abs(n) * F.lit(Decimal(2 * 10**scale)) + F.abs(d)
    bottom = F.abs(d) * F.lit(Decimal(2))
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed * F.lit(Decimal(1).scaleb(-scale)) if scale else signed
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def decimal_half_up(x: Column, scale: int, precision: int = 38) -> Column:
    """Round an exact decimal value half up to `scale` decimals."""
    return F.round(x, scale).cast(f"decimal({precision},{scale})")


def int_div(num: Column | str, den: Column | str | int) -> Column:
    """Integer division truncating toward zero, like the host's `/` on integers."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.lit(den) if isinstance(den, int) else (F.col(den) if isinstance(den, str) else den)
    # `%` in Spark keeps the sign of the dividend, so n - n % d is an exact
    # multiple of d and the quotient is whole: the cast loses nothing.
    return F.when(d != 0, ((n - n % d).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("bigint"))
