"""Column expressions for the warehouse's business rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acqlens.functions.exact import MONEY_SUM


def kept(exchange_flag: Column | str = "is_size_exchange") -> Column:
    """A kept order is one that is not a size exchange; a NULL flag is not kept."""
    flag = F.col(exchange_flag) if isinstance(exchange_flag, str) else exchange_flag
    return F.coalesce(flag == 0, F.lit(False))


def kept_amount(amount: str = "gross_revenue") -> Column:
    """The amount of a kept order, else 0, as an exact decimal."""
    return F.when(kept(), F.col(amount)).otherwise(F.lit(0)).cast(MONEY_SUM)


def kept_margin() -> Column:
    """Revenue minus cost of a kept order; NULL when the cost is unknown, 0 when not kept."""
    margin = (F.col("gross_revenue") - F.col("cogs")).cast(MONEY_SUM)
    return F.when(kept(), margin).otherwise(F.lit(0).cast(MONEY_SUM))


def month_of(date_col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "month")


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def hash32(text: Column) -> Column:
    """The first eight hex digits of the MD5 of ``text`` (UTF-8), read as an integer.

    Every engine computes MD5 the same way, so this gives a repeatable,
    partition-independent pseudo-random number in [0, 2^32).
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def yyyy_mm(date_col: Column | str, sep: str = "_") -> Column:
    """``yyyy<sep>MM`` of a date, with the month zero-padded."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(d, f"yyyy{sep}MM")
