"""Column helpers and table hand-over shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.session import fresh_dir

SPACED_WORD = r"[^\x20\x09-\x0D]+"
LETTER_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    This cuts the lineage so that a lost executor costs no recomputation, and
    gives Catalyst the table's size: joins broadcast it only when it is small.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes a query's shuffle files as soon as the query ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, _UPPER, _LOWER)


def matches(text: Column, pattern: str) -> Column:
    """Every non-overlapping match, in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def row_key(doc_id: Column, text: Column) -> Column:
    """Join key of a document row; repeated rows share it, and so their results."""
    return F.concat_ws(":", doc_id.cast("string"), F.xxhash64(text).cast("string"))


def covered_length(spans: Column) -> Column:
    """Positions inside at least one of the ``(start, stop)`` spans, sorted by start."""
    zero = F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans,
        zero,
        lambda acc, s: F.struct(
            F.greatest(acc["stop"], s["stop"].cast("long")).alias("stop"),
            (acc["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(acc["stop"], s["start"]))).cast("long").alias("n"),
        ),
        lambda acc: acc["n"],
    )
