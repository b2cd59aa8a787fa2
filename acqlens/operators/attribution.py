"""Crediting orders and conversions to the mailings and channel visits that came before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions.columns import kept
from acqlens.functions.exact import MONEY_SUM, money_double
from acqlens.functions.plan_helpers import bounded_broadcast
from acqlens.operators.experiments import orders_in_windows

DAY = 86_400_000_000  # microseconds


def mail_matchback(assignments: DataFrame, orders: DataFrame, window_days: int = 45) -> DataFrame:
    """Kept orders per latest mail drop that reached their customer and per channel the order was booked to.

    An order counts for one drop at most: the latest within ``window_days``, then
    the one whose id sorts first.  Orders are summed per customer, day and channel
    and meet a customer's few drops as one list, so no order is multiplied.
    """
    drops = (
        assignments.where("is_mailed = 1 and customer_id is not null")
        .groupBy("customer_id")
        .agg(F.collect_set(F.struct("drop_date", "drop_id")).alias("drops"))
    )
    days = (
        orders_in_windows(orders, assignments, window_days)
        .where(kept())
        .groupBy("customer_id", "order_date", "order_channel_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("gross_revenue").cast(MONEY_SUM)).alias("revenue"))
    )
    age = lambda d: F.datediff("order_date", d["drop_date"])
    reached = F.filter("drops", lambda d: age(d).between(0, window_days))
    latest = F.array_max(F.transform("reached", lambda d: d["drop_date"]))
    matched = (
        days.join(drops, "customer_id")
        .withColumn("reached", reached)
        .where(F.size("reached") > 0)
        .withColumn("drop_date", latest)
        .withColumn("drop_id", F.array_min(F.filter("reached", lambda d: d["drop_date"] == F.col("drop_date")))["drop_id"])
    )
    key = ["drop_id", "drop_date", "order_channel_id"]
    people = matched.groupBy(*key, "customer_id").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    return (
        people.groupBy(*key)
        .agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
        .withColumn("revenue", money_double("revenue"))
        .orderBy("drop_date", "drop_id", "order_channel_id")
    )


def _micros(df: DataFrame, column: str) -> Column:
    """A timestamp as microseconds, so that a day is always 24 hours long."""
    if dict(df.dtypes)[column] == "timestamp_ntz":
        return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', {column})")
    return F.unix_micros(column)


def multi_touch_attribution(
    sessions: DataFrame, conversions: DataFrame, channels: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Conversions per channel by first touch, last touch and equal shares of the sessions before them.

    ``sessions`` has user_id, ts, session_id and channel_id, ``conversions`` user_id and
    ts.  A path is all sessions of the user in the ``lookback_days`` before the conversion.

    Time is cut into slices as long as the lookback.  A conversion needs its own
    slice and the one before, so each session is entered in two slices, and a busy
    user is spread over as many tasks as there are slices.  Within a slice a conversion
    counts the sessions behind it, and a session sums the shares of the conversions
    ahead of it; pairs of the two are never formed.
    """
    span = lookback_days * DAY
    names = bounded_broadcast(channels.select("channel_id", "channel_name"))
    at = _micros(sessions, "ts")
    visits = (
        sessions.where("user_id is not null and ts is not null")
        .join(bounded_broadcast(channels.select("channel_id").distinct()), "channel_id", "left_semi")
        .select("user_id", at.alias("at"), F.struct(at.alias("at"), "session_id", "channel_id").alias("visit"))
        .withColumn("slice", F.explode(F.array(F.floor(F.col("at") / span), F.floor(F.col("at") / span) + 1)))
    )
    goals = (
        conversions.where("user_id is not null and ts is not null")
        .select("user_id", _micros(conversions, "ts").alias("at"))
        .withColumn("slice", F.floor(F.col("at") / span))
    )
    by_time = Window.partitionBy("user_id", "slice").orderBy("at")
    behind, ahead = by_time.rangeBetween(-span, -1), by_time.rangeBetween(1, span)
    is_goal = F.col("visit").isNull()
    paths = (
        visits.unionByName(goals, allowMissingColumns=True)
        .withColumn("touches", F.count("visit").over(behind))
        .withColumn("first", F.when(is_goal, F.min("visit").over(behind)["channel_id"]))
        .withColumn("last", F.when(is_goal, F.max("visit").over(behind)["channel_id"]))
        .withColumn("share", F.when(is_goal & (F.col("touches") > 0), 1.0 / F.col("touches")))
        .withColumn("credit", F.when(~is_goal, F.sum("share").over(ahead)))
    )
    entry = lambda channel, first, last, credit: F.struct(
        channel.alias("channel_id"), F.lit(first).alias("first"), F.lit(last).alias("last"), credit.alias("credit")
    )
    none = F.lit(0.0)
    entries = F.array(
        entry(F.col("first"), 1, 0, none), entry(F.col("last"), 0, 1, none), entry(F.col("visit")["channel_id"], 0, 0, F.col("credit"))
    )
    totals = (
        paths.select(F.inline(entries))
        .where("channel_id is not null")
        .groupBy("channel_id")
        .agg(F.sum("first").alias("first"), F.sum("last").alias("last"), F.sum("credit").alias("credit"))
    )
    return names.join(totals, "channel_id", "left").select(
        "channel_id",
        "channel_name",
        F.coalesce("first", F.lit(0)).cast("long").alias("first_touch"),
        F.coalesce("last", F.lit(0)).cast("long").alias("last_touch"),
        F.coalesce("credit", none).alias("linear"),
    )
