"""Jobs that write tables: the nightly report refresh, preparation and publication.

Each job replaces what it owns whole (a table, or one partition per mail drop),
so rerunning it, or rerunning it after a stop midway, leaves the same tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens import __version__
from acqlens.functions.plan_helpers import partitions_for
from acqlens.operators import buyer_file as bf
from acqlens.operators import channels as ch
from acqlens.operators import cohorts as co
from acqlens.operators import experiments as ex
from acqlens.operators import paid_social as ps
from acqlens.operators import prepare as pr
from acqlens.operators import quality as qa
from acqlens.operators.order_summary import customer_totals_from_days, kept_days_from_order_days, order_days
from acqlens.plans.clean import KEYS, clean_rows
from acqlens.sources.csv_io import csv_export
from acqlens.sources.tables import row_count_manifest, stored_table, table_properties, table_replace
from acqlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class OrderFacts:
    """Order summaries shared by several reports: per customer, and kept orders per customer and day."""

    totals: DataFrame
    kept_days: DataFrame

    @staticmethod
    def build(orders: DataFrame) -> OrderFacts:
        """Summarise orders in one pass, cut to a checkpoint when the session names a checkpoint folder.

        The per-(customer, day) summary and the per-customer totals derived from
        it are written once to the shared checkpoint folder, so the reports that
        follow read them instead of rescanning orders, and a lost executor costs
        a re-read rather than a recomputation.
        """
        parts = partitions_for(orders.sparkSession, orders.count())
        days = order_days(orders.repartition(parts, "customer_id", "order_date"))
        reliable = bool(orders.sparkSession.sparkContext.getCheckpointDir())
        if reliable:
            days = days.checkpoint(eager=True)
        totals = customer_totals_from_days(days.repartition(parts, "customer_id"))
        if reliable:
            totals = totals.checkpoint(eager=True)
        return OrderFacts(totals, kept_days_from_order_days(days))


Report = Callable[[Warehouse, OrderFacts], DataFrame]

REPORTS: dict[str, Report] = {
    "cohort_ltv": lambda w, f: co.cohort_ltv(w.months, w.channels, w.customers, None, totals=f.totals),
    "buyer_file_health": lambda w, f: co.buyer_file_health(w.customers, w.channels, None, totals=f.totals),
    "paid_social_audit": lambda w, f: ps.paid_social_audit(w.customers, w.channels, None, w.meta_spend, days=f.kept_days),
    "holdout_incrementality": lambda w, f: ex.holdout_incrementality(w.mail_assignments, None, days=f.kept_days),
    "channel_acquisition_summary": lambda w, f: ch.channel_acquisition_summary(w.channels, w.customers),
    "first_customers_per_channel": lambda w, f: ch.first_customers_per_channel(w.customers, w.channels),
    "data_quality_report": lambda w, f: qa.data_quality_report(w.customers, w.orders, w.channels, w.months),
    "cohort_spine": lambda w, f: co.cohort_spine(w.months, w.channels, w.customers),
    "channel_margin": lambda w, f: ch.channel_margin(w.customers, w.channels, None, totals=f.totals),
    "monthly_spend": lambda w, f: ch.monthly_spend(w.channel_monthly_spend),
    "paid_monthly_spend": lambda w, f: ch.paid_monthly_spend(w.channel_monthly_spend),
    "acquisition_economics": lambda w, f: co.acquisition_economics(
        w.months, w.channels, w.customers, None, w.channel_monthly_spend, totals=f.totals
    ),
}


#: Warehouse tables that each report reads.
REPORT_INPUTS: dict[str, tuple[str, ...]] = {
    "cohort_ltv": ("months", "marketing_channels", "customers", "customer_orders"),
    "buyer_file_health": ("marketing_channels", "customers", "customer_orders"),
    "paid_social_audit": ("marketing_channels", "customers", "customer_orders", "meta_spend"),
    "holdout_incrementality": ("mail_assignments", "customer_orders"),
    "channel_acquisition_summary": ("marketing_channels", "customers"),
    "first_customers_per_channel": ("marketing_channels", "customers"),
    "data_quality_report": ("months", "marketing_channels", "customers", "customer_orders"),
    "cohort_spine": ("months", "marketing_channels", "customers"),
    "channel_margin": ("marketing_channels", "customers", "customer_orders"),
    "monthly_spend": ("channel_monthly_spend",),
    "paid_monthly_spend": ("channel_monthly_spend",),
    "acquisition_economics": ("months", "marketing_channels", "customers", "customer_orders", "channel_monthly_spend"),
}
#: Report property that holds the state of its inputs when it was computed.
INPUTS = "inputs"


def report_state(warehouse: Warehouse, tables: tuple[str, ...], known: dict[str, str]) -> str:
    """A hash of the library's version and of the files behind ``tables``; ``known`` remembers each table's."""
    for table in tables:
        if table not in known:
            known[table] = warehouse.fingerprint(table)
    return hashlib.sha256("|".join([__version__, *(f"{t}={known[t]}" for t in tables)]).encode()).hexdigest()


def report_refresh(
    warehouse: Warehouse,
    database: str | None = None,
    location: str | None = None,
    reports: dict[str, Report] = REPORTS,
) -> DataFrame:
    """Compute every report whose inputs changed, publish each under its name, and return ``report, row_count``.

    Each report keeps a hash of the files that it was computed from.  Where they are the same
    as before, the report stands as it is, so a rerun on unchanged data computes nothing.  Otherwise
    orders are summarised once and shared by the reports that need them.
    Reports run one after another; an error in any of them fails the job
    instead of being skipped.  ``location`` places the reports' files under one
    folder (``<location>/<report>``); otherwise they live in the session's
    warehouse.  A report without an entry in :data:`REPORT_INPUTS` is always computed.
    The manifest counts the rows of the published reports.
    """
    spark = warehouse.spark
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {report: f"{database}.{report}" if database else report for report in reports}
    known: dict[str, str] = {}
    states = {r: report_state(warehouse, REPORT_INPUTS[r], known) for r in reports if r in REPORT_INPUTS}
    stale = [r for r in reports if r not in states or table_properties(spark, names[r]).get(INPUTS) != states[r]]
    facts = None
    for report in stale:
        if facts is None and "customer_orders" in REPORT_INPUTS.get(report, ("customer_orders",)):
            facts = OrderFacts.build(warehouse.orders)
        path = f"{location.rstrip('/')}/{report}" if location else None
        state = {INPUTS: states[report]} if report in states else None
        table_replace(reports[report](warehouse, facts), names[report], path, properties=state)
    manifest = row_count_manifest(spark, list(names.values()), label="report")
    return manifest.withColumn("report", F.element_at(F.split("report", r"\."), -1))


PREPARE_STEPS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "month_dimension": lambda w: pr.order_calendar(w.orders),
    "daily_spend_grid": lambda w: pr.daily_spend_grid(w.meta_spend),
    "assign_cohort": lambda w: pr.assign_cohort(w.customers, w.months, w.channels),
    "campaign_tag": lambda w: pr.campaign_tag(w.customers),
    "mail_audience": lambda w: pr.mail_audience(w.mail_drops, w.customers, w.prospects),
    "holdout_assignment": lambda w: pr.holdout_assignment(pr.mail_audience(w.mail_drops, w.customers, w.prospects)),
    "promote_prospects": lambda w: pr.promote_prospects(
        w.mail_assignments, w.orders, w.customers, w.months, w.channels
    ),
    "monthly_spend_grid": lambda w: pr.monthly_spend_grid(w.channel_monthly_spend, w.months, w.channels),
}


def warehouse_prepare(
    spark: SparkSession,
    raw: Warehouse,
    csv_dir: str,
    database: str | None = None,
    location: str | None = None,
    steps: dict[str, Callable[[Warehouse], DataFrame]] = PREPARE_STEPS,
) -> DataFrame:
    """Run the eight preparation steps over the raw tables; write each as a table and as CSV.

    The steps are the calendar from the order history, the daily spend grid,
    re-resolved cohort ids, rebuilt campaign tags, the mail audiences, their
    holdout assignments, the prospects promoted by their responses, and the
    monthly spend grid.  Each result replaces a table of the step's name and
    is exported as headered CSV to ``<csv_dir>/<step>`` (replacing that
    folder's content), with its columns in order.  A failing step fails the
    job.  Returns ``table_name, row_count``, counted from the written tables.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for step, build in steps.items():
        name = f"{database}.{step}" if database else step
        path = f"{location.rstrip('/')}/{step}" if location else None
        table = table_replace(build(raw), name, path)
        csv_export(table, f"{csv_dir.rstrip('/')}/{step}")
        names.append(name)
    manifest = row_count_manifest(spark, names, label="table_name")
    return manifest.withColumn("table_name", F.element_at(F.split("table_name", r"\."), -1))


def promote_prospects_merge(
    spark: SparkSession,
    customers_table: str,
    assignments: DataFrame,
    orders: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    window_days: int = 45,
) -> DataFrame:
    """Insert newly converted mail prospects into the customers table; existing rows stay untouched.

    The new rows are computed against the table's current ids, so only absent
    ids are inserted, once each.  The insert is an append committed by one job:
    after a stop midway either nothing or everything was added, and a rerun adds
    nothing further because promoted ids are then customers.
    """
    current = spark.table(customers_table)
    new_rows = pr.promote_prospects(assignments, orders, current, months, channels, window_days)
    new_rows.select(*current.columns).write.mode("append").insertInto(stored_table(spark, customers_table))
    return spark.table(customers_table).select(*pr.CUSTOMER_COLUMNS)


def holdout_assignment_publish(
    spark: SparkSession,
    assignments_table: str,
    drops: DataFrame,
    customers: DataFrame,
    prospects: DataFrame,
    cap: int = 400,
    mailed_share: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Replace each drop's assignments in a table partitioned by ``drop_id``; other drops stay as they were.

    Dynamic partition overwrite replaces exactly the partitions written, and a
    drop whose audience is empty has its old partition dropped, so every drop
    of ``drops`` ends up with exactly its new assignment.
    """
    fresh = pr.holdout_assignment(pr.mail_audience(drops, customers, prospects), cap, mailed_share, seed)
    if spark.sparkContext.getCheckpointDir():
        fresh = fresh.checkpoint()  # at most ``cap`` rows a drop, read twice below
    stored = stored_table(spark, assignments_table)
    columns = spark.table(stored).columns
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        fresh.select(*columns).write.mode("overwrite").insertInto(stored)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    written = spark.table(stored).select("drop_id").distinct()
    empty = drops.select("drop_id").distinct().join(fresh.select("drop_id").distinct(), "drop_id", "left_anti")
    for row in empty.join(written, "drop_id").collect():
        literal = row.drop_id.replace("'", "''")
        spark.sql(f"ALTER TABLE {stored} DROP IF EXISTS PARTITION (drop_id = '{literal}')")
    return spark.table(assignments_table).select(*pr.ASSIGNMENT_COLUMNS)


def create_assignments_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store an assignments DataFrame as a table partitioned by ``drop_id``, ready for publication."""
    return table_replace(df.select(*pr.ASSIGNMENT_COLUMNS), name, path, partition_by=["drop_id"])


def publish_order_facts(warehouse: Warehouse, name: str, path: str | None = None) -> DataFrame:
    """Publish one enriched row per clean order as ``name``, for BI tools; a rerun gives the same table."""
    orders, customers = (clean_rows(warehouse.table(t), KEYS[t]) for t in ("customer_orders", "customers"))
    facts = bf.order_facts(orders, customers, warehouse.channels, warehouse.months, warehouse.mail_assignments)
    return table_replace(facts, name, path)
