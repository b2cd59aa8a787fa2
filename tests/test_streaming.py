"""Streaming analyses end equal to their batch versions, across stops, restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from acqlens.sources.schemas import CUSTOMER_ORDERS, META_SPEND
from acqlens.sources.warehouse import Warehouse
from acqlens.streaming import incremental
from acqlens.streaming.ingest import file_stream, order_stream_ingest

from . import builders as b
from .compare import assert_same_rows
from .conftest import data_dir


def _deliver(df, folder, parts, files_per_part=2):
    """Append ``df`` to ``folder`` in ``parts`` consecutive slices of its stored order, one slice per call."""
    numbered = df.withColumn("_seq", F.monotonically_increasing_id())
    bounds = numbered.agg(F.min("_seq"), F.max("_seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for i in range(parts):
        piece = numbered.where((F.col("_seq") >= lo + i * step) & (F.col("_seq") < lo + (i + 1) * step))
        piece.repartitionByRange(files_per_part, "_seq").drop("_seq").write.mode("append").parquet(folder)
        yield i


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_restarts_without_loss_or_duplication(spark, scratch_dir):
    orders = Warehouse(spark, data_dir("odd")).orders
    source, target, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "target", "ckpt"))
    for _ in _deliver(orders, source, 3):
        order_stream_ingest(file_stream(spark, source, CUSTOMER_ORDERS, max_files_per_trigger=1), target, ckpt).awaitTermination()
    # A restart with nothing new arriving changes nothing.
    order_stream_ingest(file_stream(spark, source, CUSTOMER_ORDERS), target, ckpt).awaitTermination()
    got = spark.read.schema(CUSTOMER_ORDERS).parquet(target)
    assert_same_rows(_rows(got), _rows(orders), got.columns)


def test_file_without_a_column_fails_its_batch(spark, scratch_dir):
    orders = Warehouse(spark, data_dir("odd")).orders
    source, target, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "target", "ckpt"))
    orders.write.parquet(source)
    ingest = lambda: order_stream_ingest(file_stream(spark, source), target, ckpt).awaitTermination()
    ingest()
    for column in CUSTOMER_ORDERS.names:
        missing = os.path.join(scratch_dir, column)
        orders.limit(3).drop(column).write.parquet(missing)
        with pytest.raises(StreamingQueryException, match=f"no column {column}"):
            query = file_stream(spark, missing).writeStream.format("noop").trigger(availableNow=True)
            query.option("checkpointLocation", f"{missing}-ckpt").start().awaitTermination()
    assert spark.read.parquet(target).count() == orders.count()


def test_customers_are_matched_with_cohorts_once_for_all_batches(spark, scratch_dir, monkeypatch):
    seen = []
    members = incremental.cohort_members
    monkeypatch.setattr(incremental, "cohort_members", lambda *tables: seen.append(1) or members(*tables))
    months = spark.sql("SELECT 1 month_id, '2024-01' month_label, DATE'2024-01-01' month_start")
    channels = spark.sql("SELECT 1 channel_id, 'Mail' channel_name")
    customers = b.customers(spark, [(i, "2024-01-01", 1, 1, "direct_mail", None, None) for i in (1, 2, None)])
    source, result = (os.path.join(scratch_dir, name) for name in ("src", "result"))
    for i in range(3):
        b.orders(spark, [(i, 1, f"2024-01-0{i + 1}", 10, 4, 0, 1)]).coalesce(1).write.mode("append").parquet(source)
    stream = file_stream(spark, source, CUSTOMER_ORDERS, max_files_per_trigger=1)
    folders = os.path.join(scratch_dir, "state"), result, os.path.join(scratch_dir, "ckpt")
    query = incremental.streaming_cohort_ltv(stream, months, channels, customers, *folders)
    query.awaitTermination()
    (row,) = spark.read.parquet(result).collect()
    assert (row.customers, row.avg_ltv, row.avg_orders, row.pct_rebuy) == (3, 30.0, 3.0, 33.3)
    assert query.lastProgress.batchId == 2 and len(seen) == 1


def test_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    wh = Warehouse(spark, data_dir("sf0.001"))
    from acqlens.operators.order_summary import kept_order_days

    store = incremental.IncrementalState(spark, os.path.join(scratch_dir, "state"), incremental.merge_order_days, 5)
    part = kept_order_days(wh.orders)
    store.write_partial(part, 0)
    store.write_partial(part, 0)  # the same batch written again after a failure
    merged = store.state(0)
    assert merged.agg(F.sum("kept_orders")).first()[0] == wh.orders.where("customer_id IS NOT NULL AND is_size_exchange = 0").count()


def test_state_survives_a_changed_compaction_interval(spark, scratch_dir):
    wh = Warehouse(spark, data_dir("sf0.001"))
    from acqlens.operators.order_summary import kept_order_days

    state_dir = os.path.join(scratch_dir, "state")
    part = kept_order_days(wh.orders)
    first = incremental.IncrementalState(spark, state_dir, incremental.merge_order_days, compact_every=2)
    for batch_id in range(3):
        first.write_partial(part, batch_id)
        first.state(batch_id)
    # Restarted with another interval: the snapshot it would look for does not exist.
    second = incremental.IncrementalState(spark, state_dir, incremental.merge_order_days, compact_every=3)
    second.write_partial(part, 3)
    merged = second.state(3)
    total = wh.orders.where("customer_id IS NOT NULL AND is_size_exchange = 0").count()
    assert merged.agg(F.sum("kept_orders")).first()[0] == 4 * total


def test_streaming_quality_counts_equal_batch(spark, scratch_dir):
    from acqlens.operators import quality as qa

    wh = Warehouse(spark, data_dir("odd"))
    source = os.path.join(scratch_dir, "src")
    result = os.path.join(scratch_dir, "result")
    for _ in _deliver(wh.orders, source, 2):
        incremental.streaming_quality_counts(
            file_stream(spark, source, CUSTOMER_ORDERS, max_files_per_trigger=1),
            wh.customers,
            wh.channels,
            os.path.join(scratch_dir, "state"),
            result,
            os.path.join(scratch_dir, "ckpt"),
            compact_every=2,
        ).awaitTermination()
    got = dict(map(tuple, spark.read.parquet(result).collect()))
    report = dict(map(tuple, qa.data_quality_report(wh.customers, wh.orders, wh.channels, wh.months).collect()))
    assert got == {k: report[k] for k in ("orphan_orders", "size_exchange_order_share_pct", "orders_missing_channel_dim")}


def test_ingest_into_a_named_table(spark, scratch_dir):
    orders = Warehouse(spark, data_dir("sf0.001")).orders
    source, ckpt = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ckpt")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS ingest_test LOCATION '{scratch_dir}/db'")
    for _ in _deliver(orders, source, 2):
        order_stream_ingest(
            file_stream(spark, source, CUSTOMER_ORDERS), "ingest_test.orders", ckpt, as_table=True
        ).awaitTermination()
    got = spark.table("ingest_test.orders")
    assert got.schema == CUSTOMER_ORDERS
    assert_same_rows(_rows(got), _rows(orders), got.columns)
