"""Spreadsheet exports: turn the latest CSV export of each tab into JSON.

Tabs are addressed by two text ids (``0`` and ``00`` differ). Jobs convert
one tab or every tab, list malformed records, catalogue tabs and diff a
tab's two latest exports.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.plans.polls import tally
from tallystream.session import fresh_dir, fresh_table
from tallystream.sources.sheets import TAB, canonical_json_record, last_place, latest_exports, parsed, records
from tallystream.sources.sinks import append_rows
from tallystream.sources.tables import columns, read_table


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_exports")


def tab_to_json(exports: DataFrame, spreadsheet_id: str, sheet_id: str) -> tuple[DataFrame, DataFrame]:
    """``record_no, record`` of one tab's latest export, and its set-aside records.

    The ids are equality filters, which reach the Parquet scan.
    """
    tab = exports.where((F.col("spreadsheet_id") == spreadsheet_id) & (F.col("sheet_id") == sheet_id))
    recs = records(parsed(latest_exports(tab)))
    good = recs.where(F.col("record").isNotNull()).select("record_no", "record")
    bad = recs.where(F.col("record").isNull()).select("record_no", "fields", "expected")
    return good, bad


def first_tab(exports: DataFrame) -> tuple[str, str]:
    """The tab with the smallest (spreadsheet_id, sheet_id), read as two ids."""
    row = exports.agg(F.min(F.struct(*TAB)).alias("t")).collect()[0]["t"]
    if row is None:
        raise ValueError("no exported tabs")
    return row["spreadsheet_id"], row["sheet_id"]


def run_sheet_to_json(spark: SparkSession, root: str, spreadsheet_id: str | None = None,
                      sheet_id: str | None = None) -> DataFrame:
    """One tab's records; without ids, the tab with the smallest ids."""
    exports = _exports(spark, root)
    if spreadsheet_id is None or sheet_id is None:
        spreadsheet_id, sheet_id = first_tab(exports)
    good, bad = tab_to_json(exports, spreadsheet_id, sheet_id)
    out = fresh_dir(spark, "sheet_to_json")
    append_rows(bad, fresh_table("set_aside_sheet_records"), columns("record_no bigint, fields int, expected int"),
                f"{out}/set_aside")
    return good


RECORD_SCHEMA = columns("record_no bigint, record string, spreadsheet_id string, sheet_id string")
BAD_SCHEMA = columns(
    "record_no bigint, fields int, expected int, spreadsheet_id string, sheet_id string"
)


def all_tabs_to_json(exports: DataFrame, out: str) -> DataFrame:
    """Write every tab's records under ``out/records/spreadsheet_id=…/sheet_id=…``.

    Malformed records go to one table in ``out/set_aside`` with their tab and
    record_no, as a folder for every tab would cost more than the records.
    Each tab's records come from one exported cell, so they are written by
    the task that parsed it, with no extra shuffle. The records are read back
    with the ids declared as text, as partition inference would turn '00'
    into a number.
    """
    spark = exports.sparkSession
    # Parsed once for both writes; a lost cached block is recomputed from
    # the exports, so the cache is only a shortcut.
    recs = records(parsed(latest_exports(exports))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = recs.where(F.col("record").isNotNull()).select("record_no", "record", *TAB)
        bad = recs.where(F.col("record").isNull()).select("record_no", "fields", "expected", *TAB)
        good.write.mode("errorifexists").partitionBy(*TAB).parquet(f"{out}/records")
        bad.write.mode("errorifexists").parquet(f"{out}/set_aside")
    finally:
        recs.unpersist()
    back = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/records")
    return back.select(*TAB, "record_no", "record")


def run_all_sheets_to_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON records of every tab, written in folders by spreadsheet and tab."""
    return all_tabs_to_json(_exports(spark, root), fresh_dir(spark, "all_sheets_to_json"))


def bad_records(exports: DataFrame) -> DataFrame:
    """Records of the latest exports whose field count differs from the header."""
    recs = records(parsed(latest_exports(exports)))
    return recs.where(F.col("record").isNull()).select(*TAB, "record_no", "fields", "expected")


def run_sheet_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose field count differs from the header."""
    return bad_records(_exports(spark, root))


def inventory(exports: DataFrame) -> DataFrame:
    """Per tab: latest export, number of exports, header and record count."""
    p = parsed(latest_exports(exports))
    return p.select(
        *TAB, "export_id", "fetched_at", "exports",
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
        F.size("rows").cast("long").alias("records"),
    )


def run_sheet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per tab: latest export, exports, header, record count."""
    return inventory(_exports(spark, root))


def changes(exports: DataFrame) -> DataFrame:
    """Records added or removed between each tab's two latest exports.

    The two latest exports are ranked on the slim (tab, time, id) columns
    and only then joined back to their text. Records compare as JSON objects
    (members sorted by name) and as multisets: one aggregation sums +1 per
    copy in the latest export and -1 per copy in the one before.
    """
    slim = exports.select(*TAB, "export_id", "fetched_at")
    ranked = slim.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy(*TAB).orderBy(F.desc("fetched_at"), F.desc("export_id"))),
    )
    pairs = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*TAB))).where(
        (F.col("_n") >= 2) & (F.col("_rank") <= 2)
    )
    two = exports.join(pairs.select("export_id", "_rank"), "export_id")
    recs = records(parsed(two)).where(F.col("fields") == F.col("expected"))
    keyed = recs.select(
        *TAB,
        canonical_json_record(F.col("header"), F.col("_fields")).alias("record"),
        F.when(F.col("_rank") == 1, F.lit(1)).otherwise(F.lit(-1)).alias("_d"),
    )
    diff = keyed.groupBy(*TAB, "record").agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return diff.select(
        *TAB, "record",
        F.when(F.col("_net") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs("_net").cast("long").alias("copies"),
    )


def run_sheet_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records added or removed between a tab's two latest exports."""
    return changes(_exports(spark, root))


PROGRAMME = ("title", "speaker", "vote_code")


def talk_votes(exports: DataFrame, counts: DataFrame, routes: DataFrame) -> DataFrame:
    """Every talk of the programme tabs with its votes, its place in its tab and its link.

    A tab is a programme if its header has all names of ``PROGRAMME``; of a name
    that repeats, the last field counts. ``counts`` is a tally of votes.
    """
    recs = records(parsed(latest_exports(exports))).where(F.col("fields") == F.col("expected"))
    for name in PROGRAMME:
        recs = recs.where(F.array_contains("header", name))
    field = lambda name: F.get("_fields", last_place(F.col("header"), F.lit(name)).cast("int")).alias(name)
    talks = recs.select(*TAB, "record_no", *map(field, PROGRAMME))
    counted = talks.join(counts.select(F.col("message").alias("vote_code"), "nb"), "vote_code", "left").fillna(0, ["nb"])
    linked = counted.join(routes.select(F.col("choice").alias("vote_code"), "url"), "vote_code", "left").fillna("", ["url"])
    # A tab comes from one exported text, which bounds this window.
    place = F.rank().over(Window.partitionBy(*TAB).orderBy(F.desc("nb"))).cast("long")
    return linked.select(*TAB, "record_no", *PROGRAMME, "nb", place.alias("place"), "url")


def run_talk_votes(spark: SparkSession, root: str) -> DataFrame:
    """The audience vote for every talk of the conference programmes."""
    counts = tally(read_table(spark, root, "sms_log"))
    return talk_votes(_exports(spark, root), counts, read_table(spark, root, "routes"))
