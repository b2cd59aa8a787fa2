"""Erasing customers keeps every order and leaves no trace of the people."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from acqlens.plans import erasure
from acqlens.sources.tables import table_replace
from acqlens.sources.warehouse import Warehouse

from .conftest import data_dir


def test_erasure_keeps_orders_and_forgets_people(spark, scratch_dir):
    given = Warehouse(spark, data_dir("odd"))
    spark.sql(f"CREATE DATABASE erased LOCATION '{scratch_dir}/tables'")
    for table in (*erasure.PERSONAL, *erasure.ANONYMISED):
        table_replace(given.table(table), f"erased.{table}")  # an earlier version that names everybody
    wh = Warehouse(spark, database="erased")
    asked = given.customers.select("customer_id").union(given.prospects.select("customer_id")).where("customer_id % 100 = 7")
    requests = [r.customer_id for r in asked.union(asked).distinct().collect()]
    assert requests
    expected = {}
    for table in erasure.PERSONAL:
        rows = given.table(table)
        gone = rows.where(F.col("customer_id").isin(requests)).count()
        expected[table] = (rows.count(), gone, 0, rows.count() - gone)
    orders = given.orders.count()
    expected["customer_orders"] = (orders, 0, given.orders.where(F.col("customer_id").isin(requests)).count(), orders)

    first = {r[0]: tuple(r)[1:] for r in erasure.customer_erasure(wh, asked, "erased").collect()}
    assert first == expected
    assert wh.orders.agg(F.sum("gross_revenue")).first() == given.orders.agg(F.sum("gross_revenue")).first()
    files = glob.glob(os.path.join(scratch_dir, "tables", "**", "*.parquet"), recursive=True)
    stored = spark.read.schema("customer_id long").parquet(*files)
    assert files and stored.where(F.col("customer_id").isin(requests)).count() == 0
    assert erasure.earlier_versions(spark, "erased.customers") == []

    again = {r[0]: tuple(r)[1:] for r in erasure.customer_erasure(wh, asked, "erased").collect()}
    assert again == {t: (kept, 0, 0, kept) for t, (_, _, _, kept) in expected.items()}


def test_failed_erasure_changes_nothing(spark, scratch_dir):
    given = Warehouse(spark, data_dir("odd"))
    spark.sql(f"CREATE DATABASE half_erased LOCATION '{scratch_dir}/tables'")
    people = given.customers.select("customer_id")
    erasure.customer_erasure(given, people.limit(0), "half_erased")
    before = spark.table("half_erased.customers").count()
    broken = Warehouse(spark, given.root, instead={"customer_orders": given.orders.where(F.raise_error(F.lit("stopped")).isNull())})
    with pytest.raises(Exception, match="stopped"):
        erasure.customer_erasure(broken, people, "half_erased")
    assert spark.table("half_erased.customers").count() == before > 0
