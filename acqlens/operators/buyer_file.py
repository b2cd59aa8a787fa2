"""The file of buyers: how it grows and shrinks, each order's place in its customer's history, and whom to mail next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions.columns import kept, kept_amount
from acqlens.functions.exact import MONEY_SUM
from acqlens.functions.plan_helpers import bounded_broadcast
from acqlens.operators.order_summary import kept_order_months
from acqlens.operators.prepare import mail_audience


def buyer_file_flow(
    months: DataFrame, channels: DataFrame, customers: DataFrame, orders: DataFrame, active_months: int = 12
) -> DataFrame:
    """Per calendar month and acquisition channel: buyers at its start and end, won, reactivated and lapsed.

    A buyer is active in a month of a kept order and in the ``active_months - 1`` after it.  Each customer
    becomes a few events (won, back after a gap, lapsed), so nothing is multiplied by the months between
    them; the balance of a month is the sum of all events up to it.
    """
    buyers = customers.join(bounded_broadcast(channels), F.col("acquisition_channel_id") == F.col("channel_id"))
    buyers = buyers.select("customer_id", F.col("channel_name").alias("acquisition_channel")).distinct()
    number = lambda day: F.year(day) * 12 + F.month(day)
    bought = kept_order_months(orders).select("customer_id", number(F.col("order_month")).alias("month"))
    history = Window.partitionBy("customer_id").orderBy("month")
    since, until = F.col("month") - F.lag("month").over(history), F.lead("month").over(history) - F.col("month")
    bought = bought.select("customer_id", "month", since.alias("since"), until.alias("until"))
    event = lambda month, kind: F.struct(month.alias("month"), F.lit(kind).alias("kind"))
    events = F.array(
        F.when(F.col("since").isNull(), event(F.col("month"), "new")).when(F.col("since") > active_months, event(F.col("month"), "back")),
        F.when(F.coalesce(F.col("until") > active_months, F.lit(True)), event(F.col("month") + active_months, "lapsed")),
    )
    per_month = (
        bought.select("customer_id", F.explode(F.array_compact(events)).alias("e"))
        .join(buyers, "customer_id")
        .groupBy("acquisition_channel", F.col("e.month").alias("month"))
        .agg(*[F.count_if(F.col("e.kind") == k).alias(k) for k in ("new", "back", "lapsed")])
    )
    grid = bounded_broadcast(months.select("month_id", "month_label", number(F.col("month_start")).alias("at")))
    grid = buyers.select("acquisition_channel").distinct().join(grid)
    net = F.col("new") + F.col("back") - F.col("lapsed")
    in_month = F.col("month") == F.col("at")
    total = lambda amount, when: F.coalesce(F.sum(F.when(when, amount)), F.lit(0))
    # Both sides are bounded by the calendar and the channels.
    return (
        grid.join(per_month.withColumnRenamed("acquisition_channel", "c"), (F.col("c") == F.col("acquisition_channel")) & (F.col("month") <= F.col("at")), "left")
        .groupBy("month_id", "month_label", "acquisition_channel")
        .agg(
            total(net, ~in_month).alias("opening_buyers"),
            total(F.col("new"), in_month).alias("new_buyers"),
            total(F.col("back"), in_month).alias("reactivated_buyers"),
            total(F.col("lapsed"), in_month).alias("lapsed_buyers"),
            total(net, F.lit(True)).alias("closing_buyers"),
        )
        .orderBy("month_id", "acquisition_channel")
    )


def order_facts(
    orders: DataFrame, customers: DataFrame, channels: DataFrame, months: DataFrame, assignments: DataFrame, window_days: int = 45
) -> DataFrame:
    """Each order with its channels, cohort, place in its customer's history, margin and the mail drop behind it.

    ``orders`` and ``customers`` have one row per id.  History is summed per customer and day first; an order
    then meets only its own day, so an account with very many orders is spread over its days.
    Numbers, gaps and revenue to date cover kept orders of known or unknown customers, and are NULL for others.
    """
    is_kept = kept().cast("long")
    days = orders.where("customer_id is not null").groupBy("customer_id", "order_date")
    days = days.agg(F.sum(is_kept).alias("n"), F.sum(kept_amount()).alias("amount"))
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "customer_id",
        "order_date",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("orders_before"),
        F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("revenue_before"),
        F.max(F.when(F.col("n") > 0, F.col("order_date"))).over(before).alias("last_before"),
    )
    mailed = assignments.where("is_mailed = 1 and customer_id is not null").groupBy("customer_id")
    mailed = mailed.agg(F.collect_set(F.struct("drop_date", "drop_id")).alias("drops"))
    age = lambda d: F.datediff("order_date", d["drop_date"])
    # The latest drop in reach, then the id that sorts first.
    reached = F.filter("drops", lambda d: age(d).between(0, window_days))
    nearest = F.array_min(F.transform(reached, lambda d: F.struct(age(d).alias("age"), d["drop_id"].alias("drop_id"))))
    known_months = bounded_broadcast(months.select(F.col("month_id").alias("acquisition_month_id"), F.col("month_label").alias("cohort_month")))
    names = lambda key, name: bounded_broadcast(channels.select(F.col("channel_id").alias(key), F.col("channel_name").alias(name)))
    cohorts = (
        customers.select("customer_id", "acquisition_channel_id", "acquisition_month_id")
        .join(names("acquisition_channel_id", "acquisition_channel"), "acquisition_channel_id", "left")
        .join(known_months, "acquisition_month_id", "left")
        .select("customer_id", "acquisition_channel", "cohort_month")
    )
    days = days.join(cohorts, "customer_id", "left").join(mailed, "customer_id", "left")
    days = days.withColumn("drop_id", nearest["drop_id"]).drop("drops")
    same_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = orders.join(days, ["customer_id", "order_date"], "left")
    rows = rows.withColumn("place", F.sum(is_kept).over(same_day)).withColumn("day_revenue", F.sum(kept_amount()).over(same_day))
    rows = rows.join(names("order_channel_id", "order_channel"), "order_channel_id", "left")
    counted = kept() & F.col("customer_id").isNotNull()
    gap = F.when(F.col("place") > 1, 0).otherwise(F.datediff("order_date", "last_before"))
    return rows.select(
        "order_id",
        "customer_id",
        "order_date",
        "is_size_exchange",
        "gross_revenue",
        "order_channel",
        "acquisition_channel",
        "cohort_month",
        (F.col("gross_revenue") - F.col("cogs")).cast("decimal(28,2)").alias("margin"),
        F.when(counted, F.col("orders_before") + F.col("place")).alias("order_number"),
        F.when(counted, gap).alias("days_since_previous"),
        F.when(counted, F.col("revenue_before") + F.col("day_revenue")).cast("decimal(28,2)").alias("revenue_to_date"),
        F.when(counted, F.col("drop_id")).alias("mail_drop_id"),
    )


def _segment(date: Column) -> tuple[Column, Column]:
    """Recency and repeat_buyer on ``date``, as aggregates over a person's order days; NULL without an earlier order."""
    earlier = F.col("order_date") < date
    days = F.datediff(date, F.max(F.when(earlier, F.col("order_date"))))
    recency = F.when(days <= 90, "1-90").when(days <= 180, "91-180").when(days <= 365, "181-365").when(days > 365, "366+")
    several = F.min(F.when(earlier, F.col("least_id"))) < F.max(F.when(earlier, F.col("greatest_id")))
    return recency.alias("recency"), several.cast("int").alias("repeat_buyer")


def next_mail_selection(
    customers: DataFrame,
    orders: DataFrame,
    assignments: DataFrame,
    drops: DataFrame,
    costs: DataFrame,
    next_drop_date: str = "2026-01-01",
    window_days: int = 45,
) -> DataFrame:
    """Whom the next buyer-file drop should mail: customers whose segment earned more by mail than a piece costs.

    A segment is the time since the latest kept order, and whether there were several.  What mail earns is the
    mean margin of mailed people in past drops less that of held-out people of the same segment.
    Orders are summed per customer and day before they meet the mailings.
    """
    days = (
        orders.where(kept() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.min("order_id").alias("least_id"),
            F.max("order_id").alias("greatest_id"),
            F.sum((F.col("gross_revenue") - F.col("cogs")).cast(MONEY_SUM)).alias("margin"),
        )
    )
    mailings = assignments.where("audience_type = 'buyer_file'").select("drop_id", "drop_date", "customer_id", "is_mailed").distinct()
    answered = F.col("order_date").between(F.col("drop_date"), F.date_add("drop_date", window_days))
    results = mailings.join(days, "customer_id").groupBy(*mailings.columns)
    results = results.agg(*_segment(F.col("drop_date")), F.coalesce(F.sum(F.when(answered, F.col("margin"))), F.lit(0)).alias("margin"))
    # NULL where a segment had nobody in that arm.
    in_arm = lambda arm, value: F.when(F.col("is_mailed") == arm, value)
    mean = lambda arm: F.sum(in_arm(arm, F.col("margin"))).cast("double") / F.nullif(F.count(in_arm(arm, F.lit(1))), F.lit(0))
    worth = results.where("recency is not null").groupBy("recency", "repeat_buyer")
    worth = worth.agg((mean(1) - mean(0)).alias("expected_margin"))  # eight segments
    priced = drops.where("audience_type = 'buyer_file'").join(costs.where("cost_per_piece is not null"), "drop_id")
    price = priced.orderBy(F.desc("drop_date"), "drop_id").limit(1).select(F.col("cost_per_piece").cast("double").alias("piece_cost"))
    date = F.lit(next_drop_date).cast("date")
    upcoming = customers.sparkSession.range(1).select(F.lit("next").alias("drop_id"), date.alias("drop_date"), F.lit("buyer_file").alias("audience_type"))
    audience = mail_audience(upcoming, customers, customers.select("customer_id").where("false")).select("customer_id")
    people = audience.join(days, "customer_id").groupBy("customer_id").agg(*_segment(date))
    chosen = people.join(F.broadcast(worth), ["recency", "repeat_buyer"]).join(F.broadcast(price))
    return chosen.where("expected_margin > piece_cost").select("customer_id", "recency", "repeat_buyer", "expected_margin", "piece_cost")
