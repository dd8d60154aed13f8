"""Declared schemas of the raw inputs and readers that apply them.

Reading with a declared schema skips inference, fails fast on a drifted file
and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "array<string>": ArrayType(StringType()),
}


def columns(spec: str) -> StructType:
    """Schema from ``"name type, name type"`` with the simple types above.

    Unlike ``StructType.fromDDL`` it needs no running session, so module-level
    result schemas can be declared at import time.
    """
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append((name, _SIMPLE_TYPES[kind]))
    return _schema(*fields)


SCHEMAS: dict[str, StructType] = {
    "ticks": _schema(
        ("tick_id", LongType()),
        ("key", StringType()),
        ("event_time", TimestampType()),
        ("arrival_time", TimestampType()),
    ),
    "sms_log": _schema(
        ("date", LongType()),
        ("telnumber", StringType()),
        ("message", StringType()),
    ),
    "sms_requests": _schema(
        ("request_id", LongType()),
        ("received_at", TimestampType()),
        ("url", StringType()),
        ("body", StringType()),
    ),
    "contests": _schema(
        ("contest_id", LongType()),
        ("choice1", StringType()),
        ("choice2", StringType()),
        ("asked_at", TimestampType()),
    ),
    "routes": _schema(("choice", StringType()), ("url", StringType())),
    "lexicon_pages": _schema(
        ("page_id", LongType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ),
    "spawns": _schema(
        ("spawn_id", LongType()),
        ("session_id", LongType()),
        ("word", StringType()),
        ("lane", IntegerType()),
        ("spawned_at", TimestampType()),
    ),
    "attempts": _schema(
        ("attempt_id", LongType()),
        ("session_id", LongType()),
        ("typed", StringType()),
        ("typed_at", TimestampType()),
    ),
    "sheet_exports": _schema(
        ("export_id", LongType()),
        ("spreadsheet_id", StringType()),
        ("sheet_id", StringType()),
        ("fetched_at", TimestampType()),
        ("content", StringType()),
    ),
}

SCHEMAS["finale_log"] = SCHEMAS["sms_log"]
SCHEMAS["league_spawns"], SCHEMAS["league_attempts"] = SCHEMAS["spawns"], SCHEMAS["attempts"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def in_stored_order(table: DataFrame) -> DataFrame:
    """Add ``position``: the row's number over the table's files in path order.

    The table must come straight from a file reader. Only one row count per
    file is put in order, so it does not matter how Spark packs files.
    """
    placed = table.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    files = placed.groupBy("_file").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.orderBy("_file")) - F.col("n")
    joined = placed.join(files.select("_file", first.alias("_first")), "_file")
    return joined.select(*table.columns, (F.col("_first") + F.col("_row")).alias("position"))


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files landing in ``path``, oldest first.

    A micro-batch takes all new files, or ``files_per_batch`` where a cluster
    cannot hold the state changes of a long backlog at once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
