"""Access to the warehouse tables stored as one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.sources.schemas import OPTIONAL_SCHEMAS, TABLE_SCHEMAS
from acqlens.sources.tables import stored_table


class Warehouse:
    """The marketing warehouse: one Parquet dataset per table under a folder, or named tables.

    With ``root`` each table is read from ``<root>/<table>.parquet``; with
    ``database`` from the catalog table ``<database>.<table>`` (for instance as
    loaded by :func:`acqlens.sources.tables.warehouse_load`, whose large tables
    can be bucketed by ``customer_id`` so that per-customer aggregates and joins
    need no shuffle).  ``instead`` gives some tables as DataFrames.  Tables are read lazily with their declared columns, so
    only the columns a query uses are scanned and its filters reach the reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        suffix: str = ".parquet",
        database: str | None = None,
        instead: Mapping[str, DataFrame] | None = None,
    ):
        if (root is None) == (database is None):
            raise ValueError("give exactly one of root and database")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.suffix = suffix
        self.database = database
        self.instead = dict(instead or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name in self.instead:
            return self.instead[name]
        schema = TABLE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
        if self.database:
            return self.spark.table(f"{self.database}.{name}").select(*[f.name for f in schema.fields])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def fingerprint(self, name: str) -> str:
        """A short text that changes when a file of the table does: by its name, size or time of change."""
        stored = self.spark.table(stored_table(self.spark, f"{self.database}.{name}")) if self.database else self.table(name)
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = stored.select(file.alias("file")).groupBy("file").agg(F.count("*").alias("n"))
        total = F.sum(F.xxhash64("file", "n").cast("decimal(38,0)"))
        return str(files.agg(total).first()[0])

    @property
    def months(self) -> DataFrame:
        return self.table("months")

    @property
    def channels(self) -> DataFrame:
        return self.table("marketing_channels")

    @property
    def mail_drops(self) -> DataFrame:
        return self.table("mail_drops")

    @property
    def channel_monthly_spend(self) -> DataFrame:
        return self.table("channel_monthly_spend")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("customer_orders")

    @property
    def mail_assignments(self) -> DataFrame:
        return self.table("mail_assignments")

    @property
    def mail_costs(self) -> DataFrame:
        return self.table("mail_costs")

    @property
    def prospects(self) -> DataFrame:
        return self.table("prospects")

    @property
    def meta_spend(self) -> DataFrame:
        return self.table("meta_spend")
