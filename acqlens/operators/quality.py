"""Warehouse hygiene checks.

Three generic checks (duplicate keys, missing foreign keys, flag share) and
the six named checks of the nightly report built on them.  Each named check
returns one ``check_name, issue_count`` row; no check has a threshold or stops
a job.  Foreign-key checks reduce the child side to distinct values with
counts before the anti join, so a hot key (such as a guest account that owns
many orders) costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.functions.exact import pct
from acqlens.functions.plan_helpers import bounded_broadcast

LONG = "long"
PROSPECT_ID_FLOOR = 900_000_000_000_000_000


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples that occur in two or more rows, with their row counts; NULLs compare equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def duplicate_key_count(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Per (table, key): the number of distinct key tuples occurring in more than one row."""
    parts = [
        duplicate_key_values(df, keys).agg(F.count(F.lit(1)).alias("issue_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.col("issue_count").cast(LONG),
        )
        for name, df, keys in tables
    ]
    return _union(parts)


@dataclass(frozen=True)
class ForeignKey:
    """A child column that should reference a parent key."""

    child_table: str
    child: DataFrame
    child_column: str
    parent_table: str
    parent: DataFrame
    parent_column: str
    count_nulls: bool = True
    exempt_from: int | None = None
    parent_is_dimension: bool = True


def missing_foreign_key_rows(fk: ForeignKey) -> DataFrame:
    """Child values with no parent, and how many child rows carry each; NULL included when counted."""
    value = F.col(fk.child_column)
    child = fk.child
    if fk.exempt_from is not None:
        child = child.where(value.isNull() | (value < F.lit(fk.exempt_from)))
    if not fk.count_nulls:
        child = child.where(value.isNotNull())
    values = child.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    parent = fk.parent.select(F.col(fk.parent_column).alias("value")).where(F.col("value").isNotNull())
    parent = bounded_broadcast(parent.distinct()) if fk.parent_is_dimension else parent.distinct()
    return values.join(parent, "value", "left_anti")


def missing_foreign_key_count(keys: Sequence[ForeignKey]) -> DataFrame:
    """Per (child column, parent column): child rows whose value has no parent."""
    parts = [
        missing_foreign_key_rows(fk)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("issue_count"))
        .select(
            F.lit(f"{fk.child_table}.{fk.child_column}").alias("child"),
            F.lit(f"{fk.parent_table}.{fk.parent_column}").alias("parent"),
            F.col("issue_count").cast(LONG),
        )
        for fk in keys
    ]
    return _union(parts)


def flag_share_pct(flags: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (table, 0/1 flag): percent of non-NULL rows set, rows set, and rows with a NULL flag."""
    parts = [
        df.agg(
            F.sum(F.col(col)).alias("s"),
            F.count(F.col(col)).alias("c"),
            F.count_if(F.col(col) == 1).alias("flagged"),
            F.count_if(F.col(col).isNull()).alias("null_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(col).alias("flag_column"),
            pct("s", "c", 2).alias("share_pct"),
            F.col("flagged").cast(LONG),
            F.col("null_rows").cast(LONG),
        )
        for name, df, col in flags
    ]
    return _union(parts)


def _check(name: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(name).alias("check_name"), F.col("issue_count").cast("double"))


def _fk_issue(fk: ForeignKey) -> DataFrame:
    return missing_foreign_key_rows(fk).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("issue_count"))


def _customer_channel_fk(customers: DataFrame, channels: DataFrame) -> ForeignKey:
    return ForeignKey("customers", customers, "acquisition_channel_id", "marketing_channels", channels, "channel_id")


def _customer_month_fk(customers: DataFrame, months: DataFrame) -> ForeignKey:
    return ForeignKey("customers", customers, "acquisition_month_id", "months", months, "month_id")


def _order_channel_fk(orders: DataFrame, channels: DataFrame) -> ForeignKey:
    return ForeignKey("customer_orders", orders, "order_channel_id", "marketing_channels", channels, "channel_id")


def _order_customer_fk(orders: DataFrame, customers: DataFrame, floor: int) -> ForeignKey:
    return ForeignKey(
        "customer_orders",
        orders,
        "customer_id",
        "customers",
        customers,
        "customer_id",
        count_nulls=False,
        exempt_from=floor,
        parent_is_dimension=False,
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids occurring in more than one customers row (ids, not surplus rows)."""
    return _check(
        "duplicate_customers",
        duplicate_key_values(customers, ["customer_id"]).agg(F.count(F.lit(1)).alias("issue_count")),
    )


def orphan_orders(orders: DataFrame, customers: DataFrame, prospect_id_floor: int = PROSPECT_ID_FLOOR) -> DataFrame:
    """Orders whose non-NULL customer id is below the prospect range and has no customers row."""
    return _check("orphan_orders", _fk_issue(_order_customer_fk(orders, customers, prospect_id_floor)))


def size_exchange_order_share_pct(orders: DataFrame) -> DataFrame:
    """100 × mean exchange flag over orders with a flag (2 dp); NULL when none has one."""
    share = orders.agg(pct(F.sum("is_size_exchange"), F.count("is_size_exchange"), 2).alias("issue_count"))
    return _check("size_exchange_order_share_pct", share)


def customers_missing_channel_dim(customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Customers rows whose acquisition channel id is NULL or unknown."""
    return _check("customers_missing_channel_dim", _fk_issue(_customer_channel_fk(customers, channels)))


def orders_missing_channel_dim(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Orders whose order channel id is NULL or unknown."""
    return _check("orders_missing_channel_dim", _fk_issue(_order_channel_fk(orders, channels)))


def customers_missing_month_dim(customers: DataFrame, months: DataFrame) -> DataFrame:
    """Customers rows whose acquisition month id is NULL or unknown."""
    return _check("customers_missing_month_dim", _fk_issue(_customer_month_fk(customers, months)))


def data_quality_report(
    customers: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    months: DataFrame,
    prospect_id_floor: int = PROSPECT_ID_FLOOR,
) -> DataFrame:
    """The six hygiene checks stacked into one report; five counts and one percentage."""
    return _union(
        [
            duplicate_customers(customers),
            orphan_orders(orders, customers, prospect_id_floor),
            size_exchange_order_share_pct(orders),
            customers_missing_channel_dim(customers, channels),
            orders_missing_channel_dim(orders, channels),
            customers_missing_month_dim(customers, months),
        ]
    )


def standard_foreign_keys(
    customers: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    months: DataFrame,
    prospect_id_floor: int = PROSPECT_ID_FLOOR,
) -> list[ForeignKey]:
    """The warehouse's four audited references, in report order."""
    return [
        _customer_channel_fk(customers, channels),
        _customer_month_fk(customers, months),
        _order_channel_fk(orders, channels),
        _order_customer_fk(orders, customers, prospect_id_floor),
    ]


def quality_issue_details(
    customers: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    months: DataFrame,
    prospect_id_floor: int = PROSPECT_ID_FLOOR,
) -> DataFrame:
    """The rows behind each hygiene count, one row per check and distinct (record id, bad value).

    ``rows`` is how many input rows give that pair.  For the four reference
    checks the rows sum to the check's count; for duplicate customers the
    number of listed ids equals it.
    """
    dup = duplicate_key_values(customers, ["customer_id"]).select(
        F.lit("duplicate_customers").alias("check_name"),
        F.col("customer_id").alias("record_id"),
        F.lit(None).cast(LONG).alias("bad_value"),
        F.col("rows").cast(LONG),
    )

    def listing(name: str, fk: ForeignKey, record: str) -> DataFrame:
        rows = fk.child
        if fk.exempt_from is not None:
            rows = rows.where(F.col(fk.child_column).isNull() | (F.col(fk.child_column) < F.lit(fk.exempt_from)))
        if not fk.count_nulls:
            rows = rows.where(F.col(fk.child_column).isNotNull())
        rows = rows.select(F.col(record).alias("record_id"), F.col(fk.child_column).alias("bad_value"))
        if fk.parent_is_dimension:
            # Straight against the small parent, so that rows are not dealt by its few values.
            parent = bounded_broadcast(fk.parent.select(F.col(fk.parent_column).alias("bad_value")))
            bad_rows = rows.join(parent, "bad_value", "left_anti")
        else:
            bad = missing_foreign_key_rows(fk).select(F.col("value").alias("bad_value"))
            bad_rows = rows.join(bad, rows["bad_value"].eqNullSafe(bad["bad_value"]), "left_semi")
        return (
            bad_rows.groupBy("record_id", "bad_value")
            .agg(F.count(F.lit(1)).cast(LONG).alias("rows"))
            .select(F.lit(name).alias("check_name"), "record_id", "bad_value", "rows")
        )

    return _union(
        [
            dup,
            listing("orphan_orders", _order_customer_fk(orders, customers, prospect_id_floor), "order_id"),
            listing("customers_missing_channel_dim", _customer_channel_fk(customers, channels), "customer_id"),
            listing("orders_missing_channel_dim", _order_channel_fk(orders, channels), "order_id"),
            listing("customers_missing_month_dim", _customer_month_fk(customers, months), "customer_id"),
        ]
    )


def first_order_mismatch(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers rows whose stored first-order date disagrees with the earliest order of their id.

    Three rows: earliest order before the stored date, earliest order after it,
    and no orders at all.  Exchanges count as orders.
    """
    earliest = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("earliest_order"))
    )
    per_row = customers.select("customer_id", "first_order_date").join(earliest, "customer_id", "left")
    counts = per_row.agg(
        F.count_if(F.col("earliest_order") < F.col("first_order_date")).alias("order_before_first_order_date"),
        F.count_if(F.col("earliest_order") > F.col("first_order_date")).alias("no_order_on_first_order_date"),
        F.count_if(F.col("earliest_order").isNull()).alias("no_orders"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(name).cast(LONG).alias("issue_count"))
                    for name in ("order_before_first_order_date", "no_order_on_first_order_date", "no_orders")
                ]
            )
        ).alias("c")
    ).select("c.check_name", "c.issue_count")


# The campaign types (Paid Social subtypes) the warehouse recognises, in canonical spelling.
CANONICAL_SUBTYPES = ("buyer_file", "acquisition")


def _stack_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn one row of named counts into ``check_name, issue_count`` rows, in the given order."""
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast(LONG).alias("issue_count")) for n in names])
        ).alias("c")
    ).select("c.check_name", "c.issue_count")


def customer_attribute_audit(
    customers: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    drops: DataFrame,
    paid_channel_code: str = "paid_social",
    subtypes: Sequence[str] = CANONICAL_SUBTYPES,
) -> DataFrame:
    """Customers rows whose stored attributes disagree with each other or with the dimensions.

    One row per check, counting customers rows (repeats count again):

    - ``month_id_off_date``: the month id exists but its month does not hold the first-order date;
    - ``channel_code_mismatch``: the channel id exists but the stored code is NULL or not that channel's code;
    - ``paid_social_subtype_missing`` / ``_noncanonical`` / ``_unknown``: a Paid Social row whose
      subtype is NULL, differs from a known subtype only by case or spaces, or is something else;
    - ``subtype_on_other_channel``: a subtype on a row of another known channel;
    - ``campaign_missing``: no campaign tag;
    - ``campaign_tag_mismatch``: a tag that differs from the one derived from code, subtype and
      month, unless it names a mail drop (promoted prospects carry their drop id).
    """
    from acqlens.operators.prepare import campaign_tag_column

    m = bounded_broadcast(
        months.select(F.col("month_id").alias("acquisition_month_id"), "month_start", "month_end")
    )
    c = bounded_broadcast(
        channels.select(F.col("channel_id").alias("acquisition_channel_id"), F.col("channel_code").alias("dim_code"))
    )
    d = bounded_broadcast(drops.select(F.col("drop_id").alias("acquisition_utm_campaign")).distinct())
    rows = (
        customers.join(m, "acquisition_month_id", "left")
        .join(c, "acquisition_channel_id", "left")
        .join(d.withColumn("_names_drop", F.lit(True)), "acquisition_utm_campaign", "left")
    )
    subtype = F.col("paid_social_subtype")
    is_paid = F.col("dim_code") == paid_channel_code
    cleaned = F.lower(F.trim(subtype))
    derived = campaign_tag_column(F.col("acquisition_channel_code"), subtype, F.col("first_order_date"))
    names = [
        "month_id_off_date",
        "channel_code_mismatch",
        "paid_social_subtype_missing",
        "paid_social_subtype_noncanonical",
        "paid_social_subtype_unknown",
        "subtype_on_other_channel",
        "campaign_missing",
        "campaign_tag_mismatch",
    ]
    counts = rows.agg(
        F.count_if(
            F.col("month_start").isNotNull()
            & ~F.col("first_order_date").between(F.col("month_start"), F.col("month_end"))
        ).alias(names[0]),
        F.count_if(
            F.col("dim_code").isNotNull()
            & (F.col("acquisition_channel_code").isNull() | (F.col("acquisition_channel_code") != F.col("dim_code")))
        ).alias(names[1]),
        F.count_if(is_paid & subtype.isNull()).alias(names[2]),
        F.count_if(is_paid & ~subtype.isin(list(subtypes)) & cleaned.isin(list(subtypes))).alias(names[3]),
        F.count_if(is_paid & ~cleaned.isin(list(subtypes))).alias(names[4]),
        F.count_if(F.col("dim_code").isNotNull() & ~is_paid & subtype.isNotNull()).alias(names[5]),
        F.count_if(F.col("acquisition_utm_campaign").isNull()).alias(names[6]),
        F.count_if(
            F.col("acquisition_utm_campaign").isNotNull()
            & derived.isNotNull()
            & (F.col("acquisition_utm_campaign") != derived)
            & F.col("_names_drop").isNull()
        ).alias(names[7]),
    )
    return _stack_counts(counts, names)


def meta_spend_audit(meta_spend: DataFrame, types: Sequence[str] = CANONICAL_SUBTYPES) -> DataFrame:
    """Ad-platform spend rows that need attention before they are trusted.

    One row per check, counting meta_spend rows (repeats count again):

    - ``noncanonical_campaign_type``: a known type written with other case or spaces;
    - ``other_campaign_type``: a type that is not a known one even after trimming and lower-casing;
    - ``missing_tag`` / ``tag_mismatch``: no campaign tag, or one that is not exactly
      ``meta_<type>_<yyyy_MM>`` of the row's type and date (other case, suffixes);
    - ``null_spend``, ``zero_spend``, ``null_purchases``;
    - ``repeated_rows``: rows minus distinct rows (exact copies, NULLs equal).
    """
    ctype = F.col("campaign_type")
    cleaned = F.lower(F.trim(ctype))
    expected_tag = F.concat(F.lit("meta_"), ctype, F.lit("_"), F.date_format("spend_date", "yyyy_MM"))
    names = [
        "noncanonical_campaign_type",
        "other_campaign_type",
        "missing_tag",
        "tag_mismatch",
        "null_spend",
        "zero_spend",
        "null_purchases",
        "repeated_rows",
    ]
    copies = meta_spend.groupBy(*meta_spend.columns).agg(F.count(F.lit(1)).alias("n"))
    counts = copies.agg(
        F.sum(F.when(~ctype.isin(list(types)) & cleaned.isin(list(types)), F.col("n")).otherwise(0)).alias(names[0]),
        F.sum(F.when(~cleaned.isin(list(types)), F.col("n")).otherwise(0)).alias(names[1]),
        F.sum(F.when(F.col("utm_campaign").isNull(), F.col("n")).otherwise(0)).alias(names[2]),
        F.sum(
            F.when(F.col("utm_campaign").isNotNull() & (F.col("utm_campaign") != expected_tag), F.col("n")).otherwise(0)
        ).alias(names[3]),
        F.sum(F.when(F.col("spend").isNull(), F.col("n")).otherwise(0)).alias(names[4]),
        F.sum(F.when(F.col("spend") == 0, F.col("n")).otherwise(0)).alias(names[5]),
        F.sum(F.when(F.col("platform_reported_purchases").isNull(), F.col("n")).otherwise(0)).alias(names[6]),
        F.sum(F.col("n") - 1).alias(names[7]),
    )
    return _stack_counts(counts.na.fill(0), names)
