"""Customer-lifecycle analyses: LTV curves, retention, payback, rebuy timing, quantiles and campaign LTV.

Ages are whole calendar months from the cohort month to the order month, and
run from 0 to the last month of the calendar.  Orders are reduced per
``(customer_id, order_month)`` (or per day) before any join, so a hot account
contributes at most one row per month to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions.columns import kept, months_apart
from acqlens.functions.exact import MONEY_SUM, WHOLE, cents, money_double, pct, round_ratio
from acqlens.functions.plan_helpers import bounded_broadcast
from acqlens.operators.cohorts import _cell_spend, _resolved_customers
from acqlens.operators.order_summary import customer_order_totals, kept_order_days, kept_order_months

LONG = "long"


def _cohort_members(customers: DataFrame, months: DataFrame, channels: DataFrame) -> DataFrame:
    """Customers rows with resolved month and channel, counted per (id, cohort)."""
    m = bounded_broadcast(months.select("month_id", "month_label", "month_start"))
    c = bounded_broadcast(channels.select("channel_id", "channel_name"))
    return (
        customers.join(m, F.col("acquisition_month_id") == F.col("month_id"))
        .join(c, F.col("acquisition_channel_id") == F.col("channel_id"))
        .groupBy("customer_id", "month_label", "month_start", "channel_name")
        .agg(F.count(F.lit(1)).alias("k"))
    )


def _calendar_end(months: DataFrame) -> DataFrame:
    """The calendar's last month start: a global aggregate, so always exactly one row (safe to broadcast)."""
    return months.agg(F.max("month_start").alias("calendar_end"))


def _age_spine(cohorts: DataFrame, months: DataFrame) -> DataFrame:
    """Every cohort × age from 0 to the months between the cohort month and the calendar's last month."""
    return cohorts.crossJoin(F.broadcast(_calendar_end(months))).withColumn(
        "months_since_acquisition",
        F.explode(F.sequence(F.lit(0), months_apart("calendar_end", "month_start"))),
    ).drop("calendar_end")


def _with_age(df: DataFrame, months: DataFrame) -> DataFrame:
    """Attach the order's age in months and keep ages inside the calendar."""
    return (
        df.crossJoin(F.broadcast(_calendar_end(months)))
        .withColumn("months_since_acquisition", months_apart("order_month", "month_start"))
        .where(
            (F.col("months_since_acquisition") >= 0)
            & (F.col("months_since_acquisition") <= months_apart("calendar_end", "month_start"))
        )
        .drop("calendar_end")
    )


def cohort_ltv_curve(months: DataFrame, channels: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cumulative kept revenue per cohort member by months since acquisition, for every cohort and age."""
    members = _cohort_members(customers, months, channels)
    key = ["month_label", "month_start", "channel_name"]
    cohorts = members.groupBy(*key).agg(F.sum("k").alias("customers"))
    monthly = (
        _with_age(members.join(kept_order_months(orders), "customer_id"), months)
        .groupBy(*key, "months_since_acquisition")
        .agg(F.sum(F.col("k").cast(WHOLE) * cents("kept_revenue")).alias("rev_cents"))
    )
    w = Window.partitionBy(*key).orderBy("months_since_acquisition").rowsBetween(Window.unboundedPreceding, 0)
    curve = (
        _age_spine(cohorts, months)
        .join(monthly, [*key, "months_since_acquisition"], "left")
        .withColumn("cum_cents", F.sum(F.coalesce(F.col("rev_cents"), F.lit(0)).cast(WHOLE)).over(w))
    )
    return curve.select(
        F.col("month_label").alias("cohort_month"),
        F.col("channel_name").alias("acquisition_channel"),
        F.col("months_since_acquisition").cast("int"),
        F.col("customers").cast(LONG),
        (F.col("cum_cents").cast("double") / 100.0).alias("cumulative_revenue"),
        round_ratio("cum_cents", F.col("customers") * 100, 2).alias("avg_cumulative_ltv"),
    ).orderBy("cohort_month", "acquisition_channel", "months_since_acquisition")


def cohort_ltv_forecast(
    months: DataFrame, channels: DataFrame, customers: DataFrame, orders: DataFrame, horizon: int = 12
) -> DataFrame:
    """Revenue per customer that each cohort should reach at age ``horizon``, from how older cohorts of its channel grew.

    A channel's growth from one age to the next is measured over the cohorts that
    have reached the later age.  The forecast is NULL where a growth step that it needs is unknown.
    """
    cohort = ["cohort_month", "acquisition_channel"]
    age = "months_since_acquisition"
    curve = cohort_ltv_curve(months, channels, customers, orders).where(F.col(age) <= horizon)
    later = F.lead("cumulative_revenue").over(Window.partitionBy(*cohort).orderBy(age))
    growth = (
        curve.withColumn("later", later)
        .where(F.col("later").isNotNull())
        .groupBy(F.col("acquisition_channel").alias("channel"), F.col(age).alias("age"))
        .agg(F.try_divide(F.sum("later"), F.sum("cumulative_revenue")).alias("factor"))
    )
    latest = curve.groupBy(*cohort, "customers").agg(
        F.max(age).alias("observed_months"), F.max_by("cumulative_revenue", age).alias("revenue")
    )
    needed = (F.col("channel") == F.col("acquisition_channel")) & (F.col("age") >= F.col("observed_months"))
    steps = latest.join(growth, needed, "left").groupBy(*latest.columns)
    grown = steps.agg(F.count("factor").alias("known"), F.coalesce(F.product("factor"), F.lit(1.0)).alias("factor"))
    observed = F.col("revenue") / F.col("customers")
    return grown.select(
        *cohort,
        "customers",
        "observed_months",
        observed.alias("observed_ltv"),
        F.when(F.col("known") == horizon - F.col("observed_months"), observed * F.col("factor")).alias("forecast_ltv"),
    ).orderBy(*cohort)


def customer_rfm(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Scores from 1 to 5 of every buyer's recency, frequency and revenue among all buyers.

    A score is 1 plus the whole fifths of buyers with a strictly lower value.  The
    four borders between scores are found from counts per distinct value, which
    are added up cell by cell, so buyers are never sorted as a whole.
    """
    buyers = (
        orders.where(kept())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("gross_revenue").cast(MONEY_SUM)).alias("revenue"),
        )
        .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    measures = {
        "recency": F.unix_date("last_order_date").cast(LONG),
        "frequency": F.col("orders"),
        "monetary": cents("revenue").cast(LONG),
    }
    values = buyers.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])))
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.floor(F.col("value") / 10_000))
    whole = Window.partitionBy("measure")
    cells = (
        counts.groupBy("measure", "cell")
        .agg(F.sum("n").alias("cell_n"))
        .withColumn("below", F.sum("cell_n").over(whole.orderBy("cell")) - F.col("cell_n"))
        .withColumn("total", F.sum("cell_n").over(whole))
    )
    lower = F.col("below") + F.sum("n").over(Window.partitionBy("measure", "cell").orderBy("value")) - F.col("n")
    scored = counts.join(cells, ["measure", "cell"]).withColumn("score", F.floor(5 * lower / F.col("total")) + 1)
    reach = lambda m, s: F.min(F.when((F.col("measure") == m) & (F.col("score") >= s), F.col("value"))).alias(f"{m}_{s}")
    borders = scored.agg(*[reach(m, s) for m in measures for s in range(2, 6)])  # one row

    def score(m: str):
        return sum((F.coalesce((measures[m] >= F.col(f"{m}_{s}")).cast("int"), F.lit(0)) for s in range(2, 6)), F.lit(1))

    return buyers.join(F.broadcast(borders)).select(
        "customer_id",
        "last_order_date",
        "orders",
        money_double("revenue").alias("revenue"),
        *[score(m).cast("int").alias(f"{m}_score") for m in measures],
    )


def cohort_retention_matrix(
    months: DataFrame, channels: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Percent of each cohort's distinct customers who place a kept order in each month after acquisition."""
    key = ["month_label", "month_start", "channel_name"]
    members = _cohort_members(customers, months, channels).select("customer_id", *key)
    cohorts = members.groupBy(*key).agg(F.count(F.lit(1)).alias("customers"))
    active_months = kept_order_months(orders).select("customer_id", "order_month")
    active = (
        _with_age(members.join(active_months, "customer_id"), months)
        .groupBy(*key, "months_since_acquisition")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    matrix = _age_spine(cohorts, months).join(active, [*key, "months_since_acquisition"], "left")
    return matrix.select(
        F.col("month_label").alias("cohort_month"),
        F.col("channel_name").alias("acquisition_channel"),
        F.col("months_since_acquisition").cast("int"),
        F.col("customers").cast(LONG),
        F.coalesce(F.col("active_customers"), F.lit(0)).cast(LONG).alias("active_customers"),
        pct(F.coalesce(F.col("active_customers"), F.lit(0)), "customers", 1).alias("retention_pct"),
    ).orderBy("cohort_month", "acquisition_channel", "months_since_acquisition")


def cac_payback_months(
    months: DataFrame,
    channels: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    channel_monthly_spend: DataFrame,
) -> DataFrame:
    """Months until a paid cell's cumulative kept margin covers the month's channel spend.

    Cells need customers and positive spend.  The cumulative margin only
    changes in months with orders, so the first covering age is found among
    those months; NULL when the calendar ends first.
    """
    dims = bounded_broadcast(months.select("month_id", "month_label", "month_start"))
    chans = bounded_broadcast(channels.select("channel_id", "channel_name"))
    cell_rows = (
        _resolved_customers(customers, months, channels)
        .groupBy(
            F.col("acquisition_month_id").alias("month_id"),
            F.col("acquisition_channel_id").alias("channel_id"),
            "customer_id",
        )
        .agg(F.count(F.lit(1)).alias("k"))
    )
    cells = (
        cell_rows.groupBy("month_id", "channel_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(bounded_broadcast(_cell_spend(channel_monthly_spend)), ["month_id", "channel_id"])
        .where((F.col("n") > 0) & (F.col("spend_cents") > 0))
        .join(dims, "month_id")
        .join(chans, "channel_id")
    )
    margin = kept_order_months(orders).select("customer_id", "order_month", "kept_margin")
    by_age = (
        _with_age(cell_rows.join(dims, "month_id").join(margin, "customer_id"), months)
        .groupBy("month_id", "channel_id", "months_since_acquisition")
        .agg(F.sum(F.col("k").cast(WHOLE) * F.coalesce(cents("kept_margin"), F.lit(0))).alias("m_cents"))
    )
    w = Window.partitionBy("month_id", "channel_id").orderBy("months_since_acquisition").rowsBetween(
        Window.unboundedPreceding, 0
    )
    payback = (
        by_age.withColumn("cum_cents", F.sum("m_cents").over(w))
        .join(cells.select("month_id", "channel_id", "spend_cents"), ["month_id", "channel_id"])
        .where(F.col("cum_cents") >= F.col("spend_cents"))
        .groupBy("month_id", "channel_id")
        .agg(F.min("months_since_acquisition").alias("payback_months"))
    )
    return (
        cells.join(payback, ["month_id", "channel_id"], "left")
        .orderBy("month_id", "channel_id")
        .select(
            "month_label",
            "channel_id",
            "channel_name",
            F.col("n").cast(LONG).alias("customers_acquired"),
            (F.col("spend_cents").cast("double") / 100.0).alias("marketing_spend"),
            F.col("payback_months").cast("int"),
        )
    )


GAP_BUCKETS = [
    ("1-30", 1, 30),
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    ("91-180", 91, 180),
    ("181-365", 181, 365),
    ("366+", 366, None),
]


def _gap_bucket(gap) -> F.Column:
    expr = None
    for label, lo, hi in GAP_BUCKETS:
        cond = gap >= lo if hi is None else gap.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rebuy_timing(customers: DataFrame, channels: DataFrame, orders: DataFrame) -> DataFrame:
    """Distribution of days from first order to first kept repeat order, per channel name, in fixed buckets."""
    members = (
        customers.join(
            bounded_broadcast(channels.select("channel_id", "channel_name")),
            F.col("acquisition_channel_id") == F.col("channel_id"),
        )
        .select("customer_id", "channel_name", "first_order_date")
        .distinct()
    )
    days = kept_order_days(orders).select(F.col("customer_id").alias("o_id"), "order_date")
    repeat = (
        members.join(days, (F.col("customer_id") == F.col("o_id")) & (F.col("order_date") > F.col("first_order_date")))
        .groupBy("customer_id", "channel_name", "first_order_date")
        .agg(F.min("order_date").alias("next_order"))
        .withColumn("gap_bucket", _gap_bucket(F.datediff("next_order", "first_order_date")))
        .groupBy("channel_name", "gap_bucket")
        .agg(F.count(F.lit(1)).alias("rebuyers"))
    )
    labels = F.array(*[F.lit(label) for label, _, _ in GAP_BUCKETS])
    order = F.array_position(labels, F.col("gap_bucket"))
    spine = members.select("channel_name").distinct().withColumn("gap_bucket", F.explode(labels))
    out = spine.join(repeat, ["channel_name", "gap_bucket"], "left").withColumn(
        "rebuyers", F.coalesce(F.col("rebuyers"), F.lit(0))
    )
    total = F.sum("rebuyers").over(Window.partitionBy("channel_name"))
    return (
        out.withColumn("total", total)
        .orderBy("channel_name", order)
        .select(
            F.col("channel_name").alias("acquisition_channel"),
            "gap_bucket",
            F.col("rebuyers").cast(LONG),
            pct("rebuyers", "total", 1).alias("pct_of_rebuyers"),
        )
    )


def ltv_quantiles_by_channel(
    customers: DataFrame, channels: DataFrame, orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer kept LTV per channel name.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so no
    group is ever sorted whole; the returned values are actual LTVs within
    ``1/accuracy`` rank error.
    """
    members = (
        customers.join(
            bounded_broadcast(channels.select("channel_id", "channel_name")),
            F.col("acquisition_channel_id") == F.col("channel_id"),
        )
        .select("customer_id", "channel_name")
        .distinct()
    )
    ltv = customer_order_totals(orders).select("customer_id", "kept_revenue")
    values = members.join(ltv, "customer_id", "left").select(
        "channel_name", F.coalesce(F.col("kept_revenue"), F.lit(0)).cast("decimal(38,2)").alias("ltv")
    )
    q = values.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("ltv", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        F.col("channel_name").alias("acquisition_channel"),
        F.col("customers").cast(LONG),
        F.col("q")[0].cast("double").alias("ltv_p50"),
        F.col("q")[1].cast("double").alias("ltv_p90"),
        F.col("q")[2].cast("double").alias("ltv_p99"),
    ).orderBy("acquisition_channel")


def campaign_ltv(customers: DataFrame, channels: DataFrame, orders: DataFrame) -> DataFrame:
    """Per acquisition campaign tag (exact text; NULL is one group): customers, mean kept LTV and rebuy percent."""
    members = (
        customers.join(
            bounded_broadcast(channels.select("channel_id")),
            F.col("acquisition_channel_id") == F.col("channel_id"),
            "left_semi",
        )
        .groupBy("acquisition_utm_campaign", "customer_id")
        .agg(F.min("first_order_date").alias("earliest"))
    )
    totals = customer_order_totals(orders).select("customer_id", "kept_revenue", "last_kept_date")
    rebuyer = F.coalesce(F.col("last_kept_date") > F.col("earliest"), F.lit(False))
    per_campaign = (
        members.join(totals, "customer_id", "left")
        .groupBy("acquisition_utm_campaign")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.coalesce(cents("kept_revenue"), F.lit(0))).alias("ltv_cents"),
            F.count_if(rebuyer).alias("rebuyers"),
        )
    )
    return per_campaign.select(
        "acquisition_utm_campaign",
        F.col("customers").cast(LONG),
        round_ratio("ltv_cents", F.col("customers") * 100, 2).alias("avg_ltv"),
        pct("rebuyers", "customers", 1).alias("rebuy_pct"),
    )


def channel_ltv_cac_ratio(
    channels: DataFrame, customers: DataFrame, orders: DataFrame, channel_monthly_spend: DataFrame
) -> DataFrame:
    """Per channel row over the whole calendar: customers, margin per customer, CAC and margin-to-spend ratio."""
    rows = customers.groupBy(F.col("acquisition_channel_id").alias("channel_id"), "customer_id").agg(
        F.count(F.lit(1)).alias("k")
    )
    margin = customer_order_totals(orders).select("customer_id", "kept_margin")
    per_channel = (
        rows.join(margin, "customer_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("k").cast(WHOLE) * F.coalesce(cents("kept_margin"), F.lit(0))).alias("margin_cents"),
        )
    )
    spend = channel_monthly_spend.groupBy("channel_id").agg(F.sum(cents("spend")).alias("spend_cents"))
    out = (
        channels.select("channel_id", "channel_name")
        .join(per_channel, "channel_id", "left")
        .join(spend, "channel_id", "left")
        .select(
            "channel_id",
            "channel_name",
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
            F.coalesce(F.col("margin_cents"), F.lit(0)).cast(WHOLE).alias("mc"),
            F.coalesce(F.col("spend_cents"), F.lit(0)).cast(WHOLE).alias("sc"),
        )
    )
    return out.orderBy("channel_id").select(
        "channel_id",
        "channel_name",
        F.col("n").cast(LONG).alias("customers_acquired"),
        round_ratio("mc", F.col("n") * 100, 2).alias("margin_per_customer"),
        (F.col("sc").cast("double") / 100.0).alias("marketing_spend"),
        round_ratio("sc", F.col("n") * 100, 2).alias("cac"),
        round_ratio("mc", "sc", 2).alias("ltv_to_cac"),
    )
