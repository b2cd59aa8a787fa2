"""One test per easy-to-get-wrong rule, on tiny tables made up for each test."""

from __future__ import annotations

from pyspark.sql import functions as F

from acqlens.functions.plan_helpers import heavy_keys, salted_join
from acqlens.operators import quality as qa

from . import builders as B


def _one_customer(spark, fod="2024-01-10", channel=1, month=1, subtype=None, cid=1):
    code = {1: "direct_mail", 2: "paid_social", 4: "organic"}[channel]
    return B.customers(spark, [(cid, fod, channel, month, code, subtype, None)])


def test_orphan_check_skips_null_ids_and_channel_check_counts_nulls(spark):
    cust = B.customers(spark, [(1, "2024-01-01", None, 1, None, None, None)])
    orders = B.orders(spark, [(1, None, "2024-01-01", 1, 0, 0, 1)])
    assert B.rows_of(qa.orphan_orders(orders, cust)) == [("orphan_orders", 0.0)]
    assert B.rows_of(qa.customers_missing_channel_dim(cust, B.channels(spark))) == [("customers_missing_channel_dim", 1.0)]


def test_empty_orders(spark):
    cust = _one_customer(spark)
    empty = B.orders(spark, [])
    report = dict(B.rows_of(qa.data_quality_report(cust, empty, B.channels(spark), B.months(spark))))
    assert report["orphan_orders"] == 0.0
    assert report["orders_missing_channel_dim"] == 0.0
    assert report["size_exchange_order_share_pct"] is None


def test_buckets_of_a_hot_key_follow_its_rows(spark):
    wide = spark.range(4000).select(F.when(F.col("id") < 3000, 1).when(F.col("id") < 3400, 2).otherwise(F.col("id")).alias("k"), "id")
    narrow = spark.range(1, 3500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    heavy = heavy_keys(wide, "k", max_keys=20, min_rows=100)
    assert heavy == {1: 3000, 2: 400}
    joined = salted_join(narrow, wide, "k", heavy, "id", buckets=4, bucket_rows=100)
    assert sorted(joined.collect()) == sorted(narrow.join(wide, "k").collect())
