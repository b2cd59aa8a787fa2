"""Named tables: create-or-replace, and loading the warehouse from CSV."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acqlens.sources.csv_io import csv_ingest
from acqlens.sources.schemas import TABLE_SCHEMAS


#: View property that names the stored table behind a published name.
VERSION = "stored_as"

# Stored versions that this process wrote, by published name, oldest first.  Only these are ever removed.
_WRITTEN: dict[str, list[str]] = {}


#: Tables that one job writes at the same time.
WRITTEN_AT_ONCE = 4


def run_together(spark: SparkSession, work: Mapping[str, Callable[[], Any]]) -> dict[str, Any]:
    """Call every function of ``work``, a few at a time, and return their results by name.

    Tasks of one table then use the cores that another leaves idle while it is planned, committed or at
    its last tasks.  After a failure nothing further begins, and it is raised once what runs has ended.
    """
    with ThreadPoolExecutor(WRITTEN_AT_ONCE) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(call)) for name, call in work.items()}
        wait(running.values(), return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    for call in running.values():
        if not call.cancelled() and call.exception():
            raise call.exception()
    return {name: call.result() for name, call in running.items()}


def table_replace(
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace ``name`` with the rows of ``df``; rerunning leaves the same table.

    The rows become a stored version of their own, and ``name`` is a view of it.  Once the version is
    complete, the view moves to it in one step of the catalog.  Readers find the earlier rows or the new
    ones at any time, and a run that fails or stops changes nothing that they see and never blocks the next one.

    ``path`` chooses the folder below which versions lie; without it they lie in the database's
    folder.  ``bucket_by = (n, column)`` hash-buckets and sorts the rows by that column into ``n`` buckets,
    so later aggregations and joins on it reuse the layout instead of shuffling.  ``properties`` are kept with the name.
    """
    version = store_version(df, name, path, partition_by, bucket_by)
    return publish_version(df.sparkSession, name, version, properties)


def store_version(
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> str:
    """Write ``df`` as a new stored version of ``name``, which nobody reads yet, and return the version's own name."""
    suffix = uuid4().hex[:12]
    version = f"{qualified(df.sparkSession, name)}_{suffix}"
    writer = df.write.format("parquet")
    if path:
        writer = writer.option("path", f"{path.rstrip('/')}/{suffix}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, column = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    writer.saveAsTable(version)
    return version


def publish_version(
    spark: SparkSession, name: str, version: str, properties: Mapping[str, str] | None = None, keep: int = 1
) -> DataFrame:
    """Let ``name`` show the stored ``version``, and drop earlier versions that this process wrote, except the last ``keep``.

    The versions kept serve queries that began before the switch.  Versions of other runs stay until their
    owner drops them.  A plain table called ``name`` is renamed out of the way first, once.
    """
    name = qualified(spark, name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_{uuid4().hex[:12]}")
    told = {**(properties or {}), VERSION: version}
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in told.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS SELECT * FROM {version}")
    written = _WRITTEN.setdefault(name, [])
    if version not in written:
        written.append(version)
    while len(written) > keep + 1:
        spark.sql(f"DROP TABLE IF EXISTS {written.pop(0)}")
    return spark.table(name)


def qualified(spark: SparkSession, name: str) -> str:
    """``name`` with its database."""
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties kept with a published name; empty if there is no such name."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def stored_table(spark: SparkSession, name: str) -> str:
    """The stored table that ``name`` shows, for appending rows or replacing partitions; a plain table is its own."""
    return table_properties(spark, name).get(VERSION, name)


def row_count_manifest(spark: SparkSession, names: list[str], label: str = "table") -> DataFrame:
    """One row per table name with its row count, counted by Spark."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# The large tables keyed by customer: bucketing them alike co-locates their joins.
CUSTOMER_KEYED = ("customers", "customer_orders", "mail_assignments", "prospects")


def warehouse_load(
    spark: SparkSession,
    csv_dir: str,
    schemas: Mapping[str, StructType] = TABLE_SCHEMAS,
    database: str | None = None,
    suffix: str = ".csv",
    customer_buckets: int | None = None,
) -> DataFrame:
    """Load every warehouse table from ``<csv_dir>/<table><suffix>`` with its declared schema.

    Every file is parsed once, into a stored version that nobody reads yet: a missing or unknown column, or a value
    that does not fit its column, fails the load with the table named, before any name is touched.  Only
    then does each name move to its new version, so a rerun is idempotent.  With
    ``customer_buckets`` the customer-keyed tables are bucketed by
    ``customer_id`` into that many buckets.  Returns ``table_name, row_count``.
    """

    def load(table: str, name: str) -> str:
        bucket = (customer_buckets, "customer_id") if customer_buckets and table in CUSTOMER_KEYED else None
        try:
            df = csv_ingest(spark, f"{csv_dir.rstrip('/')}/{table}{suffix}", schemas[table], complete=True)
            return store_version(df, name, bucket_by=bucket)
        except Exception as err:
            raise ValueError(f"warehouse load failed on table {table}: {err}") from err

    names = {f"{database}.{table}" if database else table: table for table in schemas}
    versions = run_together(spark, {name: partial(load, table, name) for name, table in names.items()})
    for name, version in versions.items():
        publish_version(spark, name, version)
    manifest = row_count_manifest(spark, list(versions), label="table_name")
    return manifest.withColumn("table_name", F.element_at(F.split("table_name", r"\."), -1))
