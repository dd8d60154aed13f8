"""Spreadsheet tabs exported as CSV text, parsed into records in the JVM.

One export is one text cell. Records end at LF or CRLF outside quotes; a
field starting with '"' runs to its closing quote ('""' is a quote) and may
hold commas and line breaks; other fields run to the next comma; nothing is
trimmed. One leading byte-order mark is dropped, empty lines are skipped and
a final line ending starts no record. The first record names the fields.

The grammar is applied with Java regular expressions written as unrolled
loops with possessive quantifiers, so long quoted cells neither recurse nor
backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.text import json_string_literal

# A quoted field (with anything after its closing quote) or a plain field.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"[^,\n]*+'
PLAIN = r"[^,\n]*+"
FIELD = f"(?:{QUOTED}|{PLAIN})"
RECORD = f"{FIELD}(?:,{FIELD})*+\n"
FIELD_IN_RECORD = f"\\G({FIELD})(?:,|\n)"
QUOTED_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def _unquote(field: Column) -> Column:
    return F.when(
        field.rlike(QUOTED_PARTS),
        F.concat(
            F.replace(F.regexp_extract(field, QUOTED_PARTS, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(field, QUOTED_PARTS, 2),
        ),
    ).otherwise(field)


def csv_records(content: Column | str) -> Column:
    """Array of the non-empty records of a CSV text, each an array of fields."""
    c = F.col(content) if isinstance(content, str) else content
    text = F.regexp_replace(c, "^\ufeff", "")
    text = F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))
    lines = F.transform(
        F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)),
        lambda r: F.regexp_replace(r, "\r?\n$", "\n"),
    )
    non_empty = F.filter(lines, lambda r: r != F.lit("\n"))
    return F.transform(
        non_empty,
        lambda r: F.transform(F.regexp_extract_all(r, F.lit(FIELD_IN_RECORD), F.lit(1)), _unquote),
    )


def json_record(names: Column, fields: Column) -> Column:
    """JSON object text with ``names`` as keys and each field as a string."""
    members = F.zip_with(
        names, fields, lambda n, v: F.concat(json_string_literal(n), F.lit(":"), json_string_literal(v))
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def last_place(names: Column, name: Column) -> Column:
    """Index of the last of ``names`` equal to ``name``; their number if none is."""
    return F.size(names) - F.array_position(F.reverse(names), name)


def canonical_json_record(names: Column, fields: Column) -> Column:
    """``json_record`` with members sorted by name, so equal objects compare equal.

    Of members with the same name, the last one counts, as JSON parsers take it.
    """
    pairs = F.arrays_zip(names.alias("n"), fields.alias("v"))
    pairs = F.array_sort(F.filter(pairs, lambda p, i: last_place(names, p["n"]) == i))
    return json_record(F.transform(pairs, lambda p: p["n"]), F.transform(pairs, lambda p: p["v"]))


TAB = ["spreadsheet_id", "sheet_id"]


def latest_exports(exports: DataFrame) -> DataFrame:
    """Each tab's latest export (latest fetched_at, then larger export_id).

    The latest is found without the texts; they are joined to it afterwards.
    An export that is stored twice counts twice in ``exports`` and comes out once.
    """
    at = F.struct(*TAB, "fetched_at", "export_id", F.xxhash64("content").alias("digest"))
    newest = F.max(F.struct("fetched_at", "export_id", "digest")).alias("newest")
    slim = exports.select(at.alias("at")).select("at.*")
    latest = slim.groupBy(*TAB).agg(newest, F.count(F.lit(1)).alias("exports"))
    latest = latest.select(F.struct(*TAB, "newest.*").alias("_latest"), "exports")
    found = exports.join(latest, at.eqNullSafe(F.col("_latest")))
    copy = F.row_number().over(Window.partitionBy("_latest").orderBy("export_id"))
    return found.withColumn("_copy", copy).where("_copy = 1").select(
        *TAB, "export_id", "fetched_at", "content", "exports"
    )


def parsed(exports: DataFrame) -> DataFrame:
    """Exports with ``header`` and ``rows``: the parsed data records."""
    recs = csv_records("content")
    return exports.withColumn("_recs", recs).select(
        *[c for c in exports.columns if c != "content"],
        F.try_element_at("_recs", F.lit(1)).alias("header"),
        F.when(F.size("_recs") > 1, F.slice("_recs", 2, F.size("_recs"))).otherwise(
            F.array().cast("array<array<string>>")
        ).alias("rows"),
    )


def records(parsed_exports: DataFrame) -> DataFrame:
    """One row per data record: ``record_no``, ``fields``, ``expected``, ``record``."""
    exploded = parsed_exports.select(
        *[c for c in parsed_exports.columns if c != "rows"],
        F.posexplode("rows").alias("_pos", "_fields"),
    )
    return exploded.select(
        *[c for c in parsed_exports.columns if c != "rows"],
        (F.col("_pos") + 1).cast("long").alias("record_no"),
        F.size("_fields").alias("fields"),
        F.size("header").alias("expected"),
        "_fields",
    ).withColumn(
        "record",
        F.when(F.col("fields") == F.col("expected"), json_record(F.col("header"), F.col("_fields"))),
    )


def scan_sheet(spark, root: str, schema, spreadsheet_id: str, sheet_id: str) -> DataFrame:
    """Rows of one tab from a folder store of CSV files.

    The store is laid out as ``root/spreadsheet_id=…/sheet_id=…/*.csv`` with
    a header line in each file. Both ids are declared as text (so '00' stays
    '00') and the equality filters prune every other folder before any file
    is opened.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    full = StructType(
        list(schema.fields)
        + [StructField("spreadsheet_id", StringType()), StructField("sheet_id", StringType())]
    )
    table = (
        spark.read.schema(full)
        .option("header", True)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(root)
    )
    return table.where(
        (F.col("spreadsheet_id") == spreadsheet_id) & (F.col("sheet_id") == sheet_id)
    ).drop("spreadsheet_id", "sheet_id")


def rows_to_json(df: DataFrame) -> DataFrame:
    """``record``: one JSON object per row, null fields written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
