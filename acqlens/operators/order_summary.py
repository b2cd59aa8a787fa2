"""Pre-aggregated views of the order history.

Orders are by far the largest table, and one customer id (a shared
guest-checkout account) can own a large share of them.  Joining raw orders to
customers would send all of that account's orders to one task.  Every analysis
therefore first reduces orders to one row per customer (or per customer and
day, or per customer and month) with a ``groupBy``; Spark combines map-side
before the shuffle, so a hot id costs one row per map task, and the joins that
follow see at most one row per key and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.functions.columns import kept, kept_amount, kept_margin, month_of
from acqlens.functions.exact import MONEY_SUM


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """One row per non-NULL ``customer_id`` that has orders.

    ``all_orders`` counts every row; the ``kept_*`` measures cover kept orders
    only (``is_size_exchange = 0``).  ``kept_margin`` skips orders whose cost is
    NULL, and ``kept_cogs`` sums the known costs.  Money is exact.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("all_orders"),
            F.count_if(kept()).alias("kept_orders"),
            F.sum(kept_amount("gross_revenue")).alias("kept_revenue"),
            F.sum(F.when(kept(), F.col("cogs")).cast(MONEY_SUM)).alias("kept_cogs"),
            F.sum(kept_margin()).alias("kept_margin"),
            F.min("order_date").alias("first_order_seen"),
            F.max(F.when(kept(), F.col("order_date"))).alias("last_kept_date"),
        )
    )


def kept_order_days(orders: DataFrame) -> DataFrame:
    """Kept orders summed per ``(customer_id, order_date)``.

    Columns: ``customer_id, order_date, kept_orders, kept_revenue,
    kept_margin, first_order_id``.  ``kept_margin`` skips NULL costs and
    ``first_order_id`` is the smallest order id of the day.
    """
    return (
        orders.where(kept() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("kept_orders"),
            F.sum(F.col("gross_revenue").cast(MONEY_SUM)).alias("kept_revenue"),
            F.sum((F.col("gross_revenue") - F.col("cogs")).cast(MONEY_SUM)).alias("kept_margin"),
            F.min("order_id").alias("first_order_id"),
        )
    )


def kept_order_months(orders: DataFrame) -> DataFrame:
    """Kept orders summed per ``(customer_id, order_month)``; ``order_month`` is a month start."""
    return (
        orders.where(kept() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("kept_orders"),
            F.sum(F.col("gross_revenue").cast(MONEY_SUM)).alias("kept_revenue"),
            F.sum((F.col("gross_revenue") - F.col("cogs")).cast(MONEY_SUM)).alias("kept_margin"),
        )
    )


def customer_rows(customers: DataFrame) -> DataFrame:
    """Per ``customer_id``: how many customers rows it has and its earliest first-order date."""
    return customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("id_rows"),
        F.min("first_order_date").alias("earliest_first_order"),
    )


def order_days(orders: DataFrame) -> DataFrame:
    """All orders summed per ``(customer_id, order_date)``, with both all-order and kept measures.

    One pass over orders from which both :func:`customer_totals_from_days` and
    :func:`kept_days_from_order_days` can be derived, so a job that needs both
    scans the order table once.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("all_orders"),
            F.count_if(kept()).alias("kept_orders"),
            F.sum(kept_amount("gross_revenue")).alias("kept_revenue"),
            F.sum(F.when(kept(), F.col("cogs")).cast(MONEY_SUM)).alias("kept_cogs"),
            F.sum(kept_margin()).alias("kept_margin"),
            F.min(F.when(kept(), F.col("order_id"))).alias("first_order_id"),
        )
    )


def customer_totals_from_days(days: DataFrame) -> DataFrame:
    """:func:`customer_order_totals` rebuilt from :func:`order_days`."""
    return days.groupBy("customer_id").agg(
        F.sum("all_orders").alias("all_orders"),
        F.sum("kept_orders").alias("kept_orders"),
        F.sum("kept_revenue").cast(MONEY_SUM).alias("kept_revenue"),
        F.sum("kept_cogs").cast(MONEY_SUM).alias("kept_cogs"),
        F.sum("kept_margin").cast(MONEY_SUM).alias("kept_margin"),
        F.min("order_date").alias("first_order_seen"),
        F.max(F.when(F.col("kept_orders") > 0, F.col("order_date"))).alias("last_kept_date"),
    )


def kept_days_from_order_days(days: DataFrame) -> DataFrame:
    """:func:`kept_order_days` rebuilt from :func:`order_days`."""
    return days.where(F.col("kept_orders") > 0).select(
        "customer_id", "order_date", "kept_orders", "kept_revenue", "kept_margin", "first_order_id"
    )
