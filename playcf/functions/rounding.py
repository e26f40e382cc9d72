"""Half-even rounding that matches Spark's ``bround`` on doubles, without decimals on the hot path.

``bround`` rounds the double's shortest decimal form, so 1/32 = 0.03125
becomes 0.0312.  It goes through ``BigDecimal`` for every value, which is slow
when every term of a large join is rounded.  For a non-negative ``x`` with
``y = x * 10**places``, the decimal form and ``y`` differ by far less than
1e-6 units, so whenever ``y``'s fraction is not within 1e-6 of one half the
result is simply ``floor(y + 0.5)``; only near-ties take ``bround``.  Dividing
the rounded integer by ``10**places`` in double gives the nearest double to
the decimal result, which is what ``bround`` returns.

Sums of rounded terms are taken as sums of scaled 64-bit integers: exact,
independent of summation order, and cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractions this close to one half go through the exact decimal path.
_TIE_BAND = 1e-6
# Above this scaled magnitude the double path no longer has the precision it needs.
_FAST_LIMIT = 1e8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fast(x: Column, places: int) -> tuple[Column, Column]:
    y = x * F.lit(float(10**places))
    frac = y - F.floor(y)
    ok = (x >= 0) & (y < _FAST_LIMIT) & (F.abs(frac - F.lit(0.5)) > F.lit(_TIE_BAND))
    return ok, F.floor(y + F.lit(0.5))


def rounded_units(col: Column | str, places: int = 4) -> Column:
    """``round_half_even(col, places) * 10**places`` as an exact 64-bit integer."""
    x = _col(col)
    ok, fast = _fast(x, places)
    slow = F.round(F.bround(x, places) * F.lit(float(10**places)))
    return F.when(ok, fast).otherwise(slow).cast("long")


def round_half_even(col: Column | str, places: int = 4) -> Column:
    """Half-even rounding to ``places`` decimals, equal to ``F.bround`` on doubles."""
    x = _col(col)
    ok, fast = _fast(x, places)
    return F.when(ok, fast / F.lit(float(10**places))).otherwise(F.bround(x, places))


def exact_sum_of_rounded(col: Column | str, places: int = 4) -> Column:
    """Aggregate: sum of ``round_half_even(col, places)``, exact, as double."""
    return (F.sum(rounded_units(col, places)) / F.lit(float(10**places))).cast("double")
