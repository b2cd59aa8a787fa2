"""Table-writing jobs: reruns leave the same tables."""

from __future__ import annotations

import os
from acqlens.plans import jobs
from acqlens.sources.schemas import TABLE_SCHEMAS
from acqlens.sources.tables import stored_table, table_replace
from acqlens.sources.warehouse import Warehouse

from .compare import assert_same_rows
from .conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_refresh_writes_twelve_tables_and_reruns_cleanly(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    first = dict(map(tuple, jobs.report_refresh(wh, database="reports_test").collect()))
    assert len(first) == 12
    second = dict(map(tuple, jobs.report_refresh(wh, database="reports_test").collect()))
    assert first == second
    assert spark.table("reports_test.cohort_ltv").count() == first["cohort_ltv"]


def test_refresh_computes_only_reports_whose_inputs_changed(spark, scratch_dir):
    source = Warehouse(spark, data_dir("sf0.001"))
    for table in TABLE_SCHEMAS:
        source.table(table).write.parquet(f"{scratch_dir}/{table}.parquet")
    wh = Warehouse(spark, scratch_dir)
    stored = lambda: {r: stored_table(spark, f"reports_twice.{r}") for r in jobs.REPORTS}
    first = sorted(map(tuple, jobs.report_refresh(wh, database="reports_twice").collect()))
    before = stored()
    assert sorted(map(tuple, jobs.report_refresh(wh, database="reports_twice").collect())) == first
    assert stored() == before
    source.meta_spend.limit(5).write.mode("append").parquet(f"{scratch_dir}/meta_spend.parquet")
    jobs.report_refresh(wh, database="reports_twice")
    assert {r for r, version in stored().items() if version != before[r]} == {"paid_social_audit"}


def test_report_tables_equal_stand_alone_analyses(spark):
    from acqlens.plans import catalog

    path = data_dir("odd")
    wh = Warehouse(spark, path)
    jobs.report_refresh(wh, database="reports_odd")
    for name in jobs.REPORTS:
        table = spark.table(f"reports_odd.{name}")
        alone = getattr(catalog, name)(spark, path)
        assert table.columns == alone.columns, name
        assert_same_rows(_rows(table), _rows(alone), table.columns)
