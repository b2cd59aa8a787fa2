"""Relations that must hold between analyses, checked on the sample with NULLs and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acqlens.operators import quality as qa
from acqlens.plans import catalog
from acqlens.sources.warehouse import Warehouse

from .conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return data_dir("odd")


def test_issue_details_add_up_to_the_checks(spark, odd):
    report = dict(map(tuple, catalog.data_quality_report(spark, odd).collect()))
    details = catalog.quality_issue_details(spark, odd)
    sums = {r[0]: r[1] for r in details.groupBy("check_name").agg(F.sum("rows")).collect()}
    counts = {r[0]: r[1] for r in details.groupBy("check_name").count().collect()}
    for check in ("orphan_orders", "customers_missing_channel_dim", "orders_missing_channel_dim", "customers_missing_month_dim"):
        assert sums.get(check, 0) == report[check], check
    assert counts.get("duplicate_customers", 0) == report["duplicate_customers"]


def test_generic_checks_agree_with_the_named_ones(spark, odd):
    report = dict(map(tuple, catalog.data_quality_report(spark, odd).collect()))
    fk = {r[0]: r[2] for r in catalog.missing_foreign_key_count(spark, odd).collect()}
    assert fk["customers.acquisition_channel_id"] == report["customers_missing_channel_dim"]
    assert fk["customers.acquisition_month_id"] == report["customers_missing_month_dim"]
    assert fk["customer_orders.order_channel_id"] == report["orders_missing_channel_dim"]
    assert fk["customer_orders.customer_id"] == report["orphan_orders"]
    flags = {r[0]: r[2] for r in catalog.flag_share_pct(spark, odd).collect()}
    assert flags["customer_orders"] == report["size_exchange_order_share_pct"]
    dup = {r[0]: r[2] for r in catalog.duplicate_key_count(spark, odd).collect()}
    assert dup["customers"] == report["duplicate_customers"]


def test_acquisition_shares_sum_to_one_hundred(spark, odd):
    mix = catalog.acquisition_mix(spark, odd)
    spine = catalog.cohort_spine(spark, odd)
    assert mix.count() == spine.count() == spark.read.parquet(f"{odd}/months.parquet").count() * spark.read.parquet(
        f"{odd}/marketing_channels.parquet"
    ).count()
    totals = mix.groupBy("month_id").agg(F.sum("customers_acquired").alias("t"), F.sum("share_pct").alias("s"))
    for t, s in totals.select("t", "s").collect():
        if t:
            assert abs(s - 100.0) <= 0.05 * 9


def test_ltv_curves_never_decrease(spark, odd):
    curve = catalog.cohort_ltv_curve(spark, odd).collect()
    last = {}
    for r in curve:
        key = (r.cohort_month, r.acquisition_channel)
        if key in last:
            assert r.cumulative_revenue >= last[key] - 1e-9
        last[key] = r.cumulative_revenue


def test_arm_sizes_add_up_and_spine_sums_match_summary(spark, odd):
    arms = catalog.arm_summary(spark, odd).agg(F.sum("customers")).first()[0]
    assert arms == catalog.conversion_window(spark, odd).count()
    spine_total = catalog.cohort_spine(spark, odd).agg(F.sum("customers_acquired")).first()[0]
    wh = Warehouse(spark, odd)
    resolved = (
        wh.customers.join(wh.months.select(F.col("month_id").alias("acquisition_month_id")), "acquisition_month_id", "left_semi")
        .join(wh.channels.select(F.col("channel_id").alias("acquisition_channel_id")), "acquisition_channel_id", "left_semi")
        .count()
    )
    assert spine_total == resolved
    summary_total = catalog.channel_acquisition_summary(spark, odd).agg(F.sum("customers_acquired")).first()[0]
    assert summary_total == wh.customers.count() - qa.customers_missing_channel_dim(wh.customers, wh.channels).first()[1]
