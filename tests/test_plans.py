"""The physical plans have the shape the analyses are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from acqlens.functions import plan_helpers
from acqlens.plans import catalog
from acqlens.plans.jobs import OrderFacts

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_no_python_in_any_batch_plan(spark):
    path = data_dir("sf0.001")
    names = [n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))]
    skip = {"report_refresh", "warehouse_prepare", "Warehouse", "DataFrame", "SparkSession"}
    for name in names:
        if name in skip or name[0].isupper():
            continue
        plan = _plan(getattr(catalog, name)(spark, path))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_cohort_ltv_prunes_columns_and_broadcasts_dimensions(spark):
    plan = _plan(catalog.cohort_ltv(spark, data_dir("sf0.001")))
    orders_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "order_date" in line]
    assert orders_scan and all("order_channel_id" not in line for line in orders_scan)
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_holdout_band_join_is_keyed_on_customer(spark):
    plan = _plan(catalog.holdout_incrementality(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(catalog.paid_monthly_spend(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(spend), GreaterThan(spend,0" in plan


def test_rows_with_unknown_dimension_ids_are_found_without_dealing_rows_by_dimension_id(spark):
    plan = _plan(catalog.quality_issue_details(spark, data_dir("sf0.001")))
    dealt = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert dealt and not any("hashpartitioning(order_channel_id" in line or "hashpartitioning(bad_value" in line for line in dealt)


def test_new_vs_existing_sums_orders_before_the_join(spark):
    plan = _plan(catalog.new_vs_existing(spark, data_dir("sf0.001")))
    dealt = [line for line in plan.splitlines() if "hashpartitioning(customer_id" in line and "order_date" in line]
    assert dealt


def _assigned_buyers(spark, people: int):
    """Assignments to one drop, every fourth person held out, and an order of each person a day later."""
    ids = spark.range(people)
    assignments = ids.selectExpr(
        "'D1' drop_id", "DATE'2024-03-01' drop_date", "'buyer' audience_type", "id customer_id", "int(id % 4 > 0) is_mailed"
    )
    orders = ids.selectExpr(
        "id order_id", "id customer_id", "DATE'2024-03-02' order_date", "CAST(10 AS DECIMAL(18,2)) gross_revenue",
        "CAST(4 AS DECIMAL(18,2)) cogs", "0 is_size_exchange", "1L order_channel_id",
    )
    return assignments, orders


def _join_is_dealt_by_person(df, parts: int) -> bool:
    return len(re.findall(rf"hashpartitioning\(customer_id#\d+L?, {parts}\), REPARTITION_BY_NUM", _plan(df))) >= 2


def test_order_summaries_hold_a_level_number_of_orders_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(plan_helpers, "TASK_ROWS", 100)
    totals = OrderFacts.build(_assigned_buyers(spark, 4000)[1]).totals
    assert totals.count() == 4000 and totals.rdd.getNumPartitions() == 40
