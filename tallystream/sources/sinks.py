"""Sinks: text folders and tables, with the schema checked before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row of a one-column string DataFrame.

    The folder is replaced: it holds exactly these lines after the write.
    """
    (col,) = lines.columns
    lines.select(F.col(col).cast("string").alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", name)


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def ensure_table(
    spark: SparkSession, table: str, schema: StructType, location: str | None = None
) -> None:
    """Create ``table`` as a Parquet table if it does not exist, else check it.

    An existing table must already have ``schema``'s column names and types,
    in order, because rows are inserted by position.
    """
    if spark.catalog.tableExists(table):
        have = [(f.name.lower(), f.dataType) for f in spark.table(table).schema]
        want = [(f.name.lower(), f.dataType) for f in schema]
        if have != want:
            raise ValueError(f"table {table} has schema {have}, expected {want}")
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet{where}")


def replace_rows(
    df: DataFrame, table: str, schema: StructType, location: str | None = None
) -> None:
    """Create ``table`` if missing, then replace all of its rows with ``df``."""
    ensure_table(df.sparkSession, table, schema, location)
    _conform(df, schema).write.insertInto(table, overwrite=True)


def append_rows(
    df: DataFrame, table: str, schema: StructType, location: str | None = None
) -> None:
    """Append ``df`` to ``table`` (created if missing); rows already there stay."""
    ensure_table(df.sparkSession, table, schema, location)
    _conform(df, schema).write.insertInto(table)
