"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round x*10^d half to even on the double value, then divide by 10^d.

    ``bround`` rounds the decimal text instead, which differs at binary ties.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp splitting constant for doubles


def _split(a: Column) -> tuple[Column, Column]:
    c = F.lit(_SPLITTER) * a
    hi = c - (c - a)
    return hi, a - hi


def _product_error(a: Column, b: Column, p: Column) -> Column:
    """Exact rounding error of p = fl(a*b) (Dekker's two-product)."""
    ah, al = _split(a)
    bh, bl = _split(b)
    return ((ah * bh - p) + ah * bl + al * bh) + al * bl


def round_half_even_exact(col: Column, digits: int) -> Column:
    """Round the exact binary value of a double to ``digits`` decimals, ties to even.

    ``rint(x * 10^d)`` can misjudge values such as 0.35 whose product with
    10^d rounds onto a tie.  Near a tie, the sign of x*2*10^d - (2k+1) is
    decided exactly with an error-free product; elsewhere ``rint`` is exact.
    The result is the double nearest the rounded decimal.
    """
    scale = float(10 ** digits)
    y = col * F.lit(scale)
    k = F.floor(y).cast("double")
    near_tie = F.abs(y - (k + F.lit(0.5))) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(y))
    two_m = F.lit(2.0 * scale)
    p = col * two_m
    s = (p - (F.lit(2.0) * k + F.lit(1.0))) + _product_error(col, two_m, p)
    even_k = F.when(F.pmod(k, F.lit(2.0)) == 0, k).otherwise(k + 1)
    tie_rounded = F.when(s > 0, k + 1).when(s < 0, k).otherwise(even_k)
    n = F.when(near_tie, tie_rounded).otherwise(F.rint(y))
    return n / F.lit(scale)


def fixed_text(col: Column, digits: int) -> Column:
    """Text of a double with ``digits`` decimals, rounded half to even on its exact value."""
    return F.format_string(f"%.{digits}f", round_half_even_exact(col, digits))
