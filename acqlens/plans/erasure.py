"""Erase people from the warehouse tables while order counts and revenue stay."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.functions.plan_helpers import bounded_broadcast
from acqlens.sources.tables import publish_version, qualified, store_version, table_properties, VERSION
from acqlens.sources.warehouse import Warehouse

#: Tables that lose every row of an erased person.
PERSONAL = ("customers", "mail_assignments", "prospects")
#: Tables that keep their rows, without the person's id.
ANONYMISED = ("customer_orders",)


def erased(df: DataFrame, people: DataFrame) -> DataFrame:
    """``df`` without the rows of ``people`` (customer_id, distinct)."""
    return df.join(people, "customer_id", "left_anti").select(df.columns)


def anonymised(df: DataFrame, people: DataFrame) -> DataFrame:
    """``df`` with customer_id NULL where it is one of ``people`` (customer_id, distinct)."""
    found = people.select(F.col("customer_id").alias("_erased"))
    joined = df.join(found, F.col("customer_id") == F.col("_erased"), "left")
    return joined.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id"))).select(df.columns)


def customer_erasure(wh: Warehouse, requests: DataFrame, database: str) -> DataFrame:
    """Write the tables that name customers to ``database`` without the people in ``requests`` (customer_id).

    Customers, mail assignments and prospects lose the people's rows.  Orders stay, with
    customer_id NULL.  All tables are written before the first name moves to its new version, so a failed run changes nothing
    that readers see, and a rerun gives the same tables.  ``wh`` may read the same database.

    Earlier versions that this process wrote are deleted with their files.  Those of other
    processes may still hold the people: :func:`earlier_versions` lists them for their owner to drop.

    Returns input_rows, removed_rows, anonymised_rows and output_rows per table.
    """
    spark = wh.spark
    people = bounded_broadcast(requests.select("customer_id").where("customer_id is not null").distinct())
    stored, counts = {}, []
    size = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("customer_id").isNull()).alias("nameless")]
    for table in (*PERSONAL, *ANONYMISED):
        given = wh.table(table)
        change = anonymised if table in ANONYMISED else erased
        stored[table] = store_version(change(given, people), f"{database}.{table}")
        before, after = given.agg(*size).first(), spark.table(stored[table]).agg(*size).first()
        counts.append((table, before.rows, before.rows - after.rows, after.nameless - before.nameless, after.rows))
    for table, version in stored.items():
        publish_version(spark, f"{database}.{table}", version, keep=0)
    columns = "table_name string, input_rows long, removed_rows long, anonymised_rows long, output_rows long"
    return spark.createDataFrame(counts, columns)


def earlier_versions(spark: SparkSession, name: str) -> list[str]:
    """Stored versions of the published ``name`` other than the one it shows."""
    database, table = qualified(spark, name).split(".")
    shown = table_properties(spark, name).get(VERSION)
    names = [r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect()]
    versions = [f"{database}.{n}" for n in names if re.fullmatch(rf"{re.escape(table)}_[0-9a-f]{{12}}", n)]
    return sorted(v for v in versions if v != shown)
