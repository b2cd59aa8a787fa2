"""Declared schemas of the warehouse tables.

Types are declared, never inferred: inference would read a ``yyyy-MM`` label
as a timestamp, and money must stay an exact two-place decimal.  Every field
is nullable so that the quality checks can see bad rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY_TYPE = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


MONTHS = _schema(
    ("month_id", LongType()),
    ("month_start", DateType()),
    ("month_end", DateType()),
    ("year", LongType()),
    ("month_number", LongType()),
    ("month_label", StringType()),
)

MARKETING_CHANNELS = _schema(
    ("channel_id", LongType()),
    ("channel_name", StringType()),
    ("channel_code", StringType()),
)

MAIL_DROPS = _schema(
    ("drop_id", StringType()),
    ("drop_date", DateType()),
    ("audience_type", StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_order_date", DateType()),
    ("acquisition_channel_id", LongType()),
    ("acquisition_month_id", LongType()),
    ("acquisition_channel_code", StringType()),
    ("paid_social_subtype", StringType()),
    ("acquisition_utm_campaign", StringType()),
)

CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("gross_revenue", MONEY_TYPE),
    ("cogs", MONEY_TYPE),
    ("is_size_exchange", IntegerType()),
    ("order_channel_id", LongType()),
)

MAIL_ASSIGNMENTS = _schema(
    ("drop_id", StringType()),
    ("drop_date", DateType()),
    ("audience_type", StringType()),
    ("customer_id", LongType()),
    ("is_mailed", IntegerType()),
)

PROSPECTS = _schema(
    ("customer_id", LongType()),
    ("list_source", StringType()),
    ("added_date", DateType()),
)

META_SPEND = _schema(
    ("spend_date", DateType()),
    ("campaign_type", StringType()),
    ("utm_campaign", StringType()),
    ("spend", MONEY_TYPE),
    ("platform_reported_purchases", LongType()),
)

CHANNEL_MONTHLY_SPEND = _schema(
    ("month_id", LongType()),
    ("month_label", StringType()),
    ("channel_id", LongType()),
    ("channel_name", StringType()),
    ("channel_code", StringType()),
    ("spend", MONEY_TYPE),
)

MAIL_COSTS = _schema(("drop_id", StringType()), ("cost_per_piece", MONEY_TYPE))

#: Tables that a warehouse may lack; loading one from CSV does not expect them.
OPTIONAL_SCHEMAS: dict[str, StructType] = {"mail_costs": MAIL_COSTS}

TABLE_SCHEMAS: dict[str, StructType] = {
    "months": MONTHS,
    "marketing_channels": MARKETING_CHANNELS,
    "mail_drops": MAIL_DROPS,
    "channel_monthly_spend": CHANNEL_MONTHLY_SPEND,
    "customers": CUSTOMERS,
    "customer_orders": CUSTOMER_ORDERS,
    "mail_assignments": MAIL_ASSIGNMENTS,
    "prospects": PROSPECTS,
    "meta_spend": META_SPEND,
}
