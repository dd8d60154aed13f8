"""Sinks: tables are created, checked and replaced; text folders replaced."""

from __future__ import annotations

import datetime as dt

import pytest

from tallystream.plans import bursts
from tallystream.sources.sinks import append_rows, replace_rows
from tallystream.sources.tables import columns

T0 = dt.datetime(2024, 1, 1)


def _ticks(spark, offsets_ms):
    rows = [(i, "b", T0 + dt.timedelta(milliseconds=o), T0) for i, o in enumerate(offsets_ms)]
    return spark.createDataFrame(rows, "tick_id long, key string, event_time timestamp, arrival_time timestamp")


def test_export_replaces_table_and_lines(spark, tmp_path):
    table = "bursts_sink_test"
    first = bursts.export_bursts(bursts.detect_bursts(_ticks(spark, [0, 1, 300, 301, 302])),
                                 str(tmp_path / "lines"), table, str(tmp_path / "table"))
    assert sorted(r.Count for r in first.collect()) == [2, 3]
    second = bursts.export_bursts(bursts.detect_bursts(_ticks(spark, [0, 1])), str(tmp_path / "lines"), table)
    assert [tuple(r) for r in second.collect()] == [
        ("b", 2, "2024-01-01T00:00:00.249Z", "Id: b / NbClicks: 2 / Timestamp: 2024-01-01T00:00:00.249Z")
    ]
    lines = [r.value for r in spark.read.text(str(tmp_path / "lines")).collect()]
    assert lines == ["Id: b / NbClicks: 2 / Timestamp: 2024-01-01T00:00:00.249Z"]
    empty = bursts.export_bursts(bursts.detect_bursts(_ticks(spark, [0])), str(tmp_path / "lines"), table)
    assert empty.count() == 0 and spark.read.text(str(tmp_path / "lines")).count() == 0


def test_table_schema_is_checked(spark, tmp_path):
    schema = columns("a bigint, b string")
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    append_rows(df, "schema_checked", schema, str(tmp_path / "t"))
    append_rows(df, "schema_checked", schema)
    assert spark.table("schema_checked").count() == 2
    with pytest.raises(ValueError):
        replace_rows(df, "schema_checked", columns("a bigint, c string"))
