"""Exactly-once ingestion of arriving order files into an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from acqlens.sources.csv_io import CSV_OPTIONS
from acqlens.sources.schemas import CUSTOMER_ORDERS


# Spark's Parquet reader fills a column that a file lacks with the column's default.  These
# defaults are values that no table holds, so a missing column can be told from a NULL.
_ABSENT = {
    "bigint": "-9223372036854775806L",
    "int": "-2147483646",
    "date": "DATE'0001-02-03'",
    "decimal(18,2)": "CAST(-9999999999999998.76 AS DECIMAL(18,2))",
    "string": "'\ufffe absent \ufffe'",
}


def _marking_absent(schema: StructType) -> StructType:
    """``schema`` whose columns read as their value in ``_ABSENT`` where a file lacks them."""

    def marked(field: StructField) -> StructField:
        absent = _ABSENT.get(field.dataType.simpleString())
        if absent is None:
            return field
        return StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": absent, "CURRENT_DEFAULT": absent})

    return StructType([marked(f) for f in schema.fields])


def _refusing_absent(stream: DataFrame, schema: StructType) -> DataFrame:
    """``stream`` that fails on a row whose file lacked a column."""
    columns = []
    for field in schema.fields:
        value, absent = F.col(field.name), F.expr(_ABSENT.get(field.dataType.simpleString(), "NULL"))
        failure = F.raise_error(F.lit(f"an arriving file has no column {field.name}")).cast(field.dataType)
        columns.append(F.when(value == absent, failure).otherwise(value).alias(field.name, metadata={}))
    return stream.select(*columns)


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType = CUSTOMER_ORDERS,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files arriving in ``source_dir``, read with a declared schema.

    A row that does not fit the schema fails its batch: CSV is read in
    ``FAILFAST`` mode, and Parquet files must have every column with its type
    (columns of types that the warehouse tables do not use may be absent).
    """
    parquet = fmt == "parquet"
    reader = spark.readStream.schema(_marking_absent(schema) if parquet else schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source_dir)
    return _refusing_absent(stream, schema) if parquet else stream


def order_stream_ingest(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, as_table: bool = False
):
    """Append every arriving row to a Parquet target, exactly once.

    ``target`` is a folder, or with ``as_table`` the name of a catalog table
    (created on first use).  The file sink records each committed batch in its
    own log and the source offsets live in ``checkpoint``, so after a stop at
    any point a restart neither loses nor duplicates rows.  Rows are never
    dropped for lateness: there is no watermark.  Returns the started query.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.toTable(target) if as_table else writer.start(target)
