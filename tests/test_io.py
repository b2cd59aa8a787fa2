"""CSV source and sink, table replacement and warehouse loading."""

from __future__ import annotations

import os
import random

import pytest
from acqlens.sources.schemas import CUSTOMERS, MONTHS
from acqlens.sources.tables import store_version, table_replace

from . import builders as B


def test_table_replace_is_idempotent(spark, scratch_dir):
    df = B.months(spark, "2024-01", 3)
    table_replace(df, "months_copy_a", os.path.join(scratch_dir, "t"))
    again = table_replace(df, "months_copy_a", os.path.join(scratch_dir, "t"))
    assert again.count() == 3


def test_failed_replacement_keeps_the_old_table(spark):
    table_replace(spark.range(5), "kept_table")
    broken = spark.range(3).selectExpr("raise_error('made up failure') as id")
    with pytest.raises(Exception, match="made up failure"):
        table_replace(broken, "kept_table")
    assert spark.table("kept_table").count() == 5
    assert table_replace(spark.table("kept_table").where("id > 1"), "kept_table").count() == 3


def test_replacement_does_not_mind_files_of_another_session(spark, scratch_dir):
    table_replace(spark.range(5), "shared_table", f"{scratch_dir}/t")
    spark.sql("DROP VIEW shared_table")  # as in a new session whose catalog knows nothing
    assert table_replace(spark.range(4), "shared_table", f"{scratch_dir}/t").count() == 4


def test_readers_never_miss_a_table_while_it_is_replaced(spark):
    import threading

    table_replace(spark.range(1, 2), "polled_table")
    sums, done = [], threading.Event()

    def poll():
        while not done.is_set():
            sums.append(spark.table("polled_table").agg({"id": "sum"}).first()[0])

    reader = threading.Thread(target=poll)
    reader.start()
    for i in range(2, 22):  # each version has other rows, and every third another column
        df = spark.range(i, i + 1)
        table_replace(df.selectExpr("id", "id AS more") if i % 3 == 0 else df, "polled_table")
    done.set()
    reader.join()
    assert len(sums) > 5 and sums == sorted(sums) and set(sums) <= set(range(1, 22))
    versions = [t.name for t in spark.catalog.listTables() if t.name.startswith("polled_table_")]
    assert len(versions) == 2  # the present one, and the last for queries under way


def test_a_stop_before_the_switch_keeps_the_old_rows(spark):
    table_replace(spark.range(3), "stopped_table")
    store_version(spark.range(9), "stopped_table")  # complete, but the run ends here
    assert spark.table("stopped_table").count() == 3
    assert table_replace(spark.range(4), "stopped_table").count() == 4


def test_a_plain_table_is_taken_over(spark):
    spark.range(3).write.saveAsTable("plain_table")
    assert table_replace(spark.table("plain_table").where("id > 0"), "plain_table").count() == 2
    assert table_replace(spark.range(7), "plain_table").count() == 7
