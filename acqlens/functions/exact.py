"""Exact arithmetic for rounded ratios and money.

Rates, means and per-customer money figures are reported rounded half away
from zero.  Rounding a double (or a decimal quotient that Spark has already
rounded to six places) can land on the wrong side of a tie, and the result of
a floating-point sum depends on partitioning.  Every ratio here is therefore
computed from exact integers: counts, cents or tenths held as
``decimal(38,0)``, divided with integer division, and turned into a double
only at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(money: Column | str) -> Column:
    """A ``decimal(p,2)`` amount as whole cents (``decimal(38,0)``), exactly."""
    return (_col(money).cast(MONEY_SUM) * F.lit(100)).cast(WHOLE)


def rounded_quotient(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a long scaled by 10**places.

    Both arguments must be exact integers.  The result is NULL when either is
    NULL or ``den`` is 0.  Integer division of non-negative values is a floor,
    so ``(2|n|·10^k + |d|) div 2|d|`` is ``|n/d|·10^k`` rounded half up, and the
    sign is restored afterwards.
    """
    n = _col(num).cast(WHOLE)
    d = _col(den).cast(WHOLE)
    scale = 10 ** places
    safe_d = F.when(d != 0, F.abs(d))
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * scale) + safe_d, safe_d * F.lit(2))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def round_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are exact integers (counts, cents, tenths).  To round a
    money ratio, pass cents and scale the denominator: ``round_ratio(cents,
    n * 100, 2)`` is the per-unit amount in dollars.  NULL when ``den`` is 0.
    """
    return rounded_quotient(num, den, places).cast("double") / F.lit(float(10 ** places))


def pct(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 × part / whole`` rounded half away from zero, exactly."""
    return round_ratio(_col(part).cast(WHOLE) * F.lit(100), whole, places)


def money_double(amount: Column | str) -> Column:
    """An exact decimal amount (already at two places) as a double."""
    return _col(amount).cast("double")
