"""Fetched pages of the scored word list, parsed into typed rows.

A page body is ``{"meta": {...}, "objects": [{...}, ...]}``. Member names
match in any case at every level, unknown members are ignored, the last of
a repeated name wins, and a missing or null member reads as 0 or ''. The
misspelled ``gooogleBooksRank`` is read when the correct spelling is absent.
A body that is not a JSON object is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.json import has_member, is_json, member, parse_object
from tallystream.functions.url import raw_param

# Entry members: output column, member name (matched in any case), type.
ENTRY_FIELDS = (
    ("word", "word", "string"),
    ("text", "text", "string"),
    ("happs", "happs", "double"),
    ("std_dev", "stddev", "double"),
    ("rank", "rank", "long"),
    ("google_books_rank", "googlebooksrank", "long"),
    ("lyrics_rank", "lyricsrank", "long"),
    ("new_york_times_rank", "newyorktimesrank", "long"),
    ("twitter_rank", "twitterrank", "long"),
)

# The misspelled member some pages carry instead of googleBooksRank.
MISSPELLED_GOOGLE_BOOKS_RANK = "gooogleBooksRank"

META_FIELDS = (
    ("limit", "limit", "long"),
    ("next", "next", "string"),
    ("offset", "offset", "long"),
    ("previous", "previous", "string"),
    ("total_count", "total_count", "long"),
)


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return F.coalesce(text, F.lit(""))
    if kind == "double":
        return F.coalesce(text.try_cast("double"), F.lit(0.0))
    whole = F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))
    return F.coalesce(whole, F.lit(0).cast("long"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed: ``page_id, fetched_at, doc`` (null if invalid)."""
    return pages.select("page_id", "fetched_at", parse_object("body").alias("doc"))


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON object, to be fetched again."""
    return (
        parsed_pages(pages)
        .where(F.col("doc").isNull())
        .select("page_id", "fetched_at", F.lit("body is not a JSON object").alias("reason"))
    )


def entries(pages: DataFrame) -> DataFrame:
    """One typed row per element of ``objects`` on every valid page."""
    objects = F.from_json(member("doc", "objects", ignore_case=True), "array<map<string,string>>")
    exploded = parsed_pages(pages).where(F.col("doc").isNotNull()).select(
        "page_id", "fetched_at", F.posexplode(objects).alias("position", "obj")
    )
    cols = []
    for name, key, kind in ENTRY_FIELDS:
        text = member("obj", key, ignore_case=True)
        if name == "google_books_rank":
            text = F.when(has_member("obj", key, ignore_case=True), text).otherwise(
                member("obj", MISSPELLED_GOOGLE_BOOKS_RANK, ignore_case=True)
            )
        cols.append(_typed(text, kind).alias(name))
    return exploded.select(
        "page_id", "fetched_at", F.col("position").cast("int").alias("position"), *cols
    )


def page_meta(pages: DataFrame) -> DataFrame:
    """One row of paging information per valid page, with its entry count."""
    valid = pages.where(is_json("body")).select("page_id", "fetched_at", parse_object("body").alias("doc"))
    meta = F.from_json(member("doc", "meta", ignore_case=True), "map<string,string>")
    with_meta = valid.select("page_id", "fetched_at", "doc", meta.alias("meta"))
    objects = member("doc", "objects", ignore_case=True)
    return with_meta.select(
        "page_id",
        "fetched_at",
        *[_typed(member("meta", key, ignore_case=True), kind).alias(name) for name, key, kind in META_FIELDS],
        F.coalesce(F.json_array_length(objects), F.lit(0)).cast("long").alias("objects"),
    )


def next_offset(next_link: Column | str) -> Column:
    """Integer value of the ``offset`` parameter of a next-page link."""
    return raw_param(next_link, "offset").try_cast("long")
