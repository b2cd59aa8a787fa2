"""Every analysis as a function of a Spark session and a warehouse folder.

Each function reads the tables it needs from ``<warehouse_dir>/<table>.parquet``
(see :class:`acqlens.sources.warehouse.Warehouse`) and returns a lazy
DataFrame with the analysis's default parameters.  Results are not collected;
some analyses first run small jobs that check table sizes or read drop dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acqlens.operators import attribution as at
from acqlens.operators import buyer_file as bf
from acqlens.operators import channels as ch
from acqlens.operators import cohorts as co
from acqlens.operators import experiments as ex
from acqlens.operators import lifecycle as lc
from acqlens.operators import paid_social as ps
from acqlens.operators import prepare as pr
from acqlens.operators import purchase_forecast as pf
from acqlens.operators import quality as qa
from acqlens.plans import clean
from acqlens.sources.warehouse import Warehouse


def _wh(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_dir)


# Cohorts -----------------------------------------------------------------


def cohort_ltv(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.cohort_ltv(w.months, w.channels, w.customers, w.orders)


def buyer_file_health(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.buyer_file_health(w.customers, w.channels, w.orders)


def customer_value(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.customer_value(w.orders, w.customers)


def cohort_rebuy_rate(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.cohort_rebuy_rate(w.customers, w.channels, w.orders)


def trailing_benchmark(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The trailing three-cohort benchmark applied to each channel's rebuy rates."""
    w = _wh(spark, warehouse_dir)
    rates = co.cohort_rebuy_rate(w.customers, w.channels, w.orders)
    return co.trailing_benchmark(
        rates, "rebuy_rate_pct", "acquisition_channel", "cohort_month", out="prior_3_cohort_avg_rebuy_pct"
    )


def cohort_spine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.cohort_spine(w.months, w.channels, w.customers)


def cohort_margin(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.cohort_margin(w.months, w.channels, w.customers, w.orders)


def acquisition_economics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.acquisition_economics(w.months, w.channels, w.customers, w.orders, w.channel_monthly_spend)


def first_order_economics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.first_order_economics(w.months, w.channels, w.customers, w.orders, w.channel_monthly_spend)


def acquisition_mix(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.acquisition_mix(w.months, w.channels, w.customers)


def approx_cohort_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return co.approx_cohort_customers(w.customers, w.channels)


# Lifecycle ---------------------------------------------------------------


def cohort_ltv_curve(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.cohort_ltv_curve(w.months, w.channels, w.customers, w.orders)


def cohort_retention_matrix(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.cohort_retention_matrix(w.months, w.channels, w.customers, w.orders)


def cac_payback_months(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.cac_payback_months(w.months, w.channels, w.customers, w.orders, w.channel_monthly_spend)


def rebuy_timing(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.rebuy_timing(w.customers, w.channels, w.orders)


def ltv_quantiles_by_channel(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.ltv_quantiles_by_channel(w.customers, w.channels, w.orders)


def campaign_ltv(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.campaign_ltv(w.customers, w.channels, w.orders)


def channel_ltv_cac_ratio(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.channel_ltv_cac_ratio(w.channels, w.customers, w.orders, w.channel_monthly_spend)


# Channels ----------------------------------------------------------------


def channel_acquisition_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ch.channel_acquisition_summary(w.channels, w.customers)


def first_customers_per_channel(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ch.first_customers_per_channel(w.customers, w.channels)


def channel_margin(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ch.channel_margin(w.customers, w.channels, w.orders)


def monthly_spend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return ch.monthly_spend(_wh(spark, warehouse_dir).channel_monthly_spend)


def paid_monthly_spend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return ch.paid_monthly_spend(_wh(spark, warehouse_dir).channel_monthly_spend)


# Paid Social -------------------------------------------------------------


def paid_social_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ps.paid_social_audit(w.customers, w.channels, w.orders, w.meta_spend)


def segment_orders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ps.segment_orders(w.customers, w.channels, w.orders)


def new_vs_existing(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ps.new_vs_existing(w.customers, w.channels, w.orders)


def campaign_spend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return ps.campaign_spend(_wh(spark, warehouse_dir).meta_spend)


def paid_social_spend_reconcile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ps.paid_social_spend_reconcile(w.meta_spend, w.channel_monthly_spend, w.months, w.channels)


def platform_purchase_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ps.platform_purchase_audit(w.meta_spend, w.months, w.customers, w.channels, w.orders)


def monthly_bucket_roas(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ps.monthly_bucket_roas(w.meta_spend, w.months, w.customers, w.channels, w.orders)


# Mail experiments --------------------------------------------------------


def holdout_incrementality(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ex.holdout_incrementality(w.mail_assignments, w.orders)


def conversion_window(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ex.conversion_window(w.mail_assignments, w.orders)


def arm_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ex.arm_summary(w.mail_assignments, w.orders)


def holdout_incremental_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ex.holdout_incremental_totals(w.mail_assignments, w.orders)


def holdout_lift_significance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ex.holdout_lift_significance(w.mail_assignments, w.orders)


def holdout_balance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return ex.holdout_balance(_wh(spark, warehouse_dir).mail_assignments)


def prospect_list_response(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ex.prospect_list_response(w.prospects, w.mail_assignments, w.orders)


# Quality -----------------------------------------------------------------


def data_quality_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.data_quality_report(w.customers, w.orders, w.channels, w.months)


def duplicate_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return qa.duplicate_customers(_wh(spark, warehouse_dir).customers)


def orphan_orders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.orphan_orders(w.orders, w.customers)


def size_exchange_order_share_pct(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return qa.size_exchange_order_share_pct(_wh(spark, warehouse_dir).orders)


def customers_missing_channel_dim(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.customers_missing_channel_dim(w.customers, w.channels)


def orders_missing_channel_dim(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.orders_missing_channel_dim(w.orders, w.channels)


def customers_missing_month_dim(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.customers_missing_month_dim(w.customers, w.months)


def duplicate_key_count(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.duplicate_key_count(
        [
            ("customers", w.customers, ["customer_id"]),
            ("customer_orders", w.orders, ["order_id"]),
            ("mail_assignments", w.mail_assignments, ["drop_id", "customer_id"]),
            ("meta_spend", w.meta_spend, ["spend_date", "campaign_type"]),
        ]
    )


def missing_foreign_key_count(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.missing_foreign_key_count(qa.standard_foreign_keys(w.customers, w.orders, w.channels, w.months))


def flag_share_pct(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.flag_share_pct(
        [
            ("customer_orders", w.orders, "is_size_exchange"),
            ("mail_assignments", w.mail_assignments, "is_mailed"),
        ]
    )


def quality_issue_details(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.quality_issue_details(w.customers, w.orders, w.channels, w.months)


def customer_attribute_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.customer_attribute_audit(w.customers, w.months, w.channels, w.mail_drops)


def meta_spend_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return qa.meta_spend_audit(_wh(spark, warehouse_dir).meta_spend)


def first_order_mismatch(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return qa.first_order_mismatch(w.customers, w.orders)


# Preparation -------------------------------------------------------------


def month_dimension(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The calendar spanning the order history."""
    return pr.order_calendar(_wh(spark, warehouse_dir).orders)


def daily_spend_grid(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return pr.daily_spend_grid(_wh(spark, warehouse_dir).meta_spend)


def assign_cohort(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return pr.assign_cohort(w.customers, w.months, w.channels)


def campaign_tag(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return pr.campaign_tag(_wh(spark, warehouse_dir).customers)


def mail_audience(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return pr.mail_audience(w.mail_drops, w.customers, w.prospects)


def holdout_assignment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return pr.holdout_assignment(pr.mail_audience(w.mail_drops, w.customers, w.prospects))


def promote_prospects(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return pr.promote_prospects(w.mail_assignments, w.orders, w.customers, w.months, w.channels)


def monthly_spend_grid(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return pr.monthly_spend_grid(w.channel_monthly_spend, w.months, w.channels)


# Mailing and forecasts ---------------------------------------------------


def mail_roi(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return ex.mail_roi(w.mail_assignments, w.orders, w.mail_costs)


def mail_matchback(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return at.mail_matchback(w.mail_assignments, w.orders)


def customer_rfm(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.customer_rfm(w.customers, w.orders)


def customer_purchase_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return pf.customer_purchase_forecast(w.customers, w.orders)


def cohort_ltv_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return lc.cohort_ltv_forecast(w.months, w.channels, w.customers, w.orders)


# Jobs that write tables ---------------------------------------------------

REPORTS_DATABASE = "acqlens_reports"


def report_refresh(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Refresh the twelve report tables in the ``acqlens_reports`` database; returns the manifest."""
    from acqlens.plans.jobs import report_refresh as refresh

    return refresh(_wh(spark, warehouse_dir), database=REPORTS_DATABASE)


# Buyer file ----------------------------------------------------------------


def buyer_file_flow(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return bf.buyer_file_flow(w.months, w.channels, w.customers, w.orders)


def order_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One enriched row per order, from orders and customers with one row per id."""
    w = _wh(spark, warehouse_dir)
    orders, customers = (clean.clean_rows(w.table(t), clean.KEYS[t]) for t in ("customer_orders", "customers"))
    return bf.order_facts(orders, customers, w.channels, w.months, w.mail_assignments)


def next_mail_selection(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    w = _wh(spark, warehouse_dir)
    return bf.next_mail_selection(w.customers, w.orders, w.mail_assignments, w.mail_drops, w.mail_costs)
