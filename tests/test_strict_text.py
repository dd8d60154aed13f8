"""Malformed JSON, numbers and escapes are refused; the bodies are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallystream.functions.json import is_json, parse_object, strict_long
from tallystream.functions.url import form_decode
from tallystream.plans import polls
from tallystream.sources.events import as_events
from tallystream.sources.lexicon import page_meta
from tallystream.sources.tables import SCHEMAS, in_stored_order


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column.alias("v")).first()["v"]


@pytest.mark.parametrize("text", ['{"a":"x"} trailing', "{'a':'x'}", '{"a":NaN}', '{"a":1},{"b":2}', '{"a":', "", None])
def test_invalid_json_is_refused(spark, text):
    assert one(spark, text, is_json("t")) is False
    assert one(spark, text, parse_object("t")) is None


def test_valid_values_are_read(spark):
    assert one(spark, ' {"a":"x","b":[1]} ', parse_object("t")) == {"a": "x", "b": "[1]"}
    assert [one(spark, t, strict_long("t")) for t in ("12", "12\n", "-3", " 7")] == [12, 0, -3, 0]
    assert [one(spark, t, form_decode("t")) for t in ("50%+1", "50%25+1", "%zz", "a%")] == [None, "50% 1", None, None]


def test_a_page_holding_an_empty_list_has_empty_paging(spark):
    pages = spark.createDataFrame([(1, None, "[]"), (2, None, "{")], SCHEMAS["lexicon_pages"])
    (row,) = page_meta(pages).collect()
    assert (row["page_id"], row["limit"], row["next"], row["objects"]) == (1, 0, "", 0)


def test_zone_less_times_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT 1 AS u, TIMESTAMP_NTZ'2024-03-10 02:30:00.25' AS ts")
        assert as_events(rows, "u", "ts").select(F.unix_millis("event_time")).first()[0] == 1710037800250
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_votes_do_not_depend_on_how_the_log_is_cut(spark, tmp_path):
    rows = [((i * 7919) % 200_000 + (0 if i % 50 else 90_000), "1", "bdxio a1") for i in range(3000)]
    parts = {"one": [rows], "three": [rows[:100], rows[100:2500], rows[2500:]]}
    found = {}
    for name, cuts in parts.items():
        for i, part in enumerate(cuts):
            folder = spark.createDataFrame(part, SCHEMAS["sms_log"]).coalesce(1)
            folder.write.parquet(f"{tmp_path}/{name}/cut={i}")
        log = spark.read.schema(SCHEMAS["sms_log"]).parquet(f"{tmp_path}/{name}")
        found[name] = sorted(r["position"] for r in polls.late_votes(in_stored_order(log)).collect())
    assert found["one"] == found["three"] and found["one"]
