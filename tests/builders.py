"""Small warehouse tables built inside the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from acqlens.sources import schemas as S


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def months(spark: SparkSession, first: str = "2024-01", count: int = 3) -> DataFrame:
    y, m = (int(p) for p in first.split("-"))
    rows = []
    for i in range(count):
        yy, mm = y + (m - 1 + i) // 12, (m - 1 + i) % 12 + 1
        start = dt.date(yy, mm, 1)
        end = (dt.date(yy + (mm // 12), mm % 12 + 1, 1) - dt.timedelta(days=1))
        rows.append((i + 1, start, end, yy, mm, f"{yy:04d}-{mm:02d}"))
    return spark.createDataFrame(rows, S.MONTHS)


def channels(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [(1, "Direct Mail", "direct_mail"), (2, "Paid Social", "paid_social"), (4, "Organic", "organic")]
    return spark.createDataFrame(rows, S.MARKETING_CHANNELS)


def customers(spark: SparkSession, rows) -> DataFrame:
    """Rows of (id, first_order_date, channel_id, month_id, code, subtype, campaign)."""
    return spark.createDataFrame(
        [(r[0], d(r[1]) if isinstance(r[1], str) else r[1], *r[2:]) for r in rows], S.CUSTOMERS
    )


def orders(spark: SparkSession, rows) -> DataFrame:
    """Rows of (order_id, customer_id, date, revenue, cogs, exchange, channel)."""
    return spark.createDataFrame(
        [(r[0], r[1], d(r[2]), money(r[3]), money(r[4]), r[5], r[6]) for r in rows], S.CUSTOMER_ORDERS
    )


def assignments(spark: SparkSession, rows) -> DataFrame:
    """Rows of (drop_id, drop_date, audience_type, customer_id, is_mailed)."""
    return spark.createDataFrame([(r[0], d(r[1]), *r[2:]) for r in rows], S.MAIL_ASSIGNMENTS)


def meta_spend(spark: SparkSession, rows) -> DataFrame:
    """Rows of (date, campaign_type, utm, spend, purchases)."""
    return spark.createDataFrame([(d(r[0]), r[1], r[2], money(r[3]), r[4]) for r in rows], S.META_SPEND)


def monthly_spend(spark: SparkSession, rows, month_labels=None, channel_names=None) -> DataFrame:
    """Rows of (month_id, channel_id, spend); labels and names filled from simple defaults."""
    out = []
    for month_id, channel_id, spend in rows:
        label = (month_labels or {}).get(month_id, f"2024-{month_id:02d}")
        name, code = (channel_names or {}).get(channel_id, (f"ch{channel_id}", f"c{channel_id}"))
        out.append((month_id, label, channel_id, name, code, money(spend)))
    return spark.createDataFrame(out, S.CHANNEL_MONTHLY_SPEND)


def drops(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(r[0], d(r[1]), r[2]) for r in rows], S.MAIL_DROPS)


def prospects(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(r[0], r[1], d(r[2])) for r in rows], S.PROSPECTS)


def rows_of(df: DataFrame, *cols) -> list[tuple]:
    sel = df.select(*cols) if cols else df
    return [tuple(r) for r in sel.collect()]
