"""Gateway requests: parse, audit and load them into the message log.

The SMS gateway calls ``/?message=…&telnumber=…`` once per message and sends
a JSON body with delivery details. These jobs decode the query parameters,
read the body's fields, spot retried requests, and append usable requests
to the message log while setting aside the rest with a reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.json import OBJECT_OF_VARIANT, last_entries, member, parse_object, strict_long
from tallystream.functions.time import MICROS_PER_MILLI, MICROS_PER_SECOND, epoch_micros, floor_div
from tallystream.functions.url import param, raw_param
from tallystream.operators.scans import chain_steps
from tallystream.session import fresh_dir, fresh_table
from tallystream.sources.sinks import append_rows
from tallystream.sources.tables import SCHEMAS, columns, read_table

REJECT_SCHEMA = columns("request_id bigint, reason string")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sms_requests")


def request_params(requests: DataFrame) -> DataFrame:
    """``request_id, message, telnumber`` decoded from each request URL."""
    return requests.select(
        "request_id",
        param("url", "message").alias("message"),
        param("url", "telnumber").alias("telnumber"),
    )


def run_parse_request_params(spark: SparkSession, root: str) -> DataFrame:
    """Decoded first ``message`` and ``telnumber`` parameters per request."""
    return request_params(_requests(spark, root))


def _reason(url: str, name: str):
    raw = raw_param(url, name)
    return F.when(raw.isNull(), F.lit(f"no {name}")).when(
        param(url, name).isNull(), F.lit(f"undecodable {name}")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with their log columns, a ``usable`` flag and a ``reason``."""
    parsed = requests.select(
        "request_id",
        "url",
        floor_div(epoch_micros("received_at"), MICROS_PER_SECOND).alias("date"),
        param("url", "telnumber").alias("telnumber"),
        param("url", "message").alias("message"),
    )
    usable = F.col("message").isNotNull() & F.col("telnumber").isNotNull()
    return parsed.select(
        "request_id", "date", "telnumber", "message", usable.alias("usable"),
        F.concat_ws(", ", _reason("url", "message"), _reason("url", "telnumber")).alias("reason"),
    )


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = parsed.where("usable").select("date", "telnumber", "message")
    rejected = parsed.where(~F.col("usable")).select("request_id", "reason")
    return rows, rejected


def log_rows(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into message-log rows and set-aside requests.

    Log rows are ``date, telnumber, message`` with ``date`` the arrival in
    whole epoch seconds (rounded down); retries are kept, as every request is
    a message. A request missing either value is set aside with its id and
    the reason.
    """
    return split_parsed(parse_requests(requests))


def ingest(requests: DataFrame, log_table: str, rejects_table: str,
           log_location: str | None = None, rejects_location: str | None = None) -> DataFrame:
    """Append usable requests to the message log and set the others aside.

    Requests are parsed once for both writes (kept in executor memory or on
    local disk, and recomputed from the input if a block is lost). Rows
    already in the log stay; the log keeps its declared schema. Returns the
    appended rows.
    """
    parsed = parse_requests(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, rejected = split_parsed(parsed)
        append_rows(rows, log_table, SCHEMAS["sms_log"], log_location)
        append_rows(rejected, rejects_table, REJECT_SCHEMA, rejects_location)
    finally:
        parsed.unpersist()
    return log_rows(requests)[0]


def run_ingest_sms_requests(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to the message log; unusable requests are set aside with a
    reason.
    """
    out = fresh_dir(spark, "ingest_sms_requests")
    ingest(
        _requests(spark, root),
        fresh_table("message_log"),
        fresh_table("rejected_requests"),
        f"{out}/message_log",
        f"{out}/rejected_requests",
    )
    # The log was created empty for this run, so it holds just these rows.
    return spark.read.schema(SCHEMAS["sms_log"]).parquet(f"{out}/message_log")


def body_string_fields(requests: DataFrame) -> DataFrame:
    """``request_id, field, value`` per top-level string member of the body.

    Members keep their case; a repeated name counts once, with its last
    value; non-string values give no row.
    """
    parsed = requests.select("request_id", parse_object("body", OBJECT_OF_VARIANT).alias("obj"))
    return (
        parsed.select("request_id", F.explode(last_entries("obj")).alias("e"))
        .where(F.schema_of_variant(F.col("e.value")) == F.lit("STRING"))
        .select(
            "request_id",
            F.col("e.key").alias("field"),
            F.variant_get(F.col("e.value"), "$", "string").alias("value"),
        )
    )


def run_request_body_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per top-level string member of each JSON body."""
    return body_string_fields(_requests(spark, root))


def body_counts(requests: DataFrame, name: str = "parts") -> DataFrame:
    """``request_id, parts_text, parts`` for bodies with a ``name`` member.

    ``parts_text`` is the member's string, or the JSON text of another value
    (null for JSON null); ``parts`` reads it as a signed whole number, and
    anything else, spaces and decimals included, as 0.
    """
    obj = parse_object("body")
    with_member = requests.select("request_id", obj.alias("obj")).where(
        F.exists(F.map_keys("obj"), lambda k: k == F.lit(name))
    )
    text = member("obj", name)
    return with_member.select(
        "request_id", text.alias("parts_text"), strict_long(text).alias("parts")
    )


def run_coerce_body_counts(spark: SparkSession, root: str) -> DataFrame:
    """The body's ``parts`` text and its strict integer value (0 when
    unreadable).
    """
    return body_counts(_requests(spark, root))


def retries(requests: DataFrame, window_s: int = 30) -> DataFrame:
    """Requests repeating an earlier identical request within ``window_s``.

    Identical means equal url and body (null bodies equal). Within each such
    group, taken by (received_at, request_id), a request is a retry when the
    one before it came at most ``window_s`` earlier; ``original_id`` is the
    first request of the chain of retries, ``gap_ms`` the time since the
    request before it. The chains are built by ``chain_steps``, whose
    windows cover one retry window of one group at a time.
    """
    timed = requests.select(
        "request_id", "url", "body", epoch_micros("received_at").alias("_us")
    )
    linked = chain_steps(timed, ["url", "body"], "_us", "request_id", window_s * MICROS_PER_SECOND)
    retried = linked.where(F.col("_gap").isNotNull() & (F.col("_gap") <= window_s * MICROS_PER_SECOND))
    return retried.select(
        "request_id",
        F.col("_chain_first").alias("original_id"),
        floor_div("_gap", MICROS_PER_MILLI).alias("gap_ms"),
    )


def run_request_retries(spark: SparkSession, root: str) -> DataFrame:
    """Requests repeating an identical request within 30 s, with the chain's
    first request and the gap.
    """
    return retries(_requests(spark, root))
