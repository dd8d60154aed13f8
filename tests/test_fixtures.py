"""Small hand-built inputs with known answers for bursts, polls and contests."""

from __future__ import annotations

import datetime as dt

from tallystream.functions.text import click_line, element_line, tag_millis
from tallystream.plans import bursts, polls
from tallystream.sources.events import as_events, generate_ticks

T0 = 1704067200000  # 2024-01-01T00:00:00Z, a window boundary


def test_nine_ticks(spark):
    offsets = [0, 251, 253, 501, 770, 774, 778, 1780, 11756]
    ticks = as_events(spark.createDataFrame([("b", T0 + o) for o in offsets], "k string, ms long"), "k", "ms")
    rows = sorted(tuple(r) for r in bursts.detect_bursts(ticks).collect())
    assert rows == [("b", 2, "2024-01-01T00:00:00.499Z"), ("b", 3, "2024-01-01T00:00:00.999Z")]
    first = bursts.detect_bursts(ticks).orderBy("TimeStamp").first()
    line = spark.createDataFrame([first]).select(
        element_line("Id", "Count", "TimeStamp").alias("e"), click_line("Id", "Count", "TimeStamp").alias("c")
    ).first()
    assert line.e == "Element: b Value: 2 Timestamp: 2024-01-01T00:00:00.499Z"
    assert line.c == "Id: b / NbClicks: 2 / Timestamp: 2024-01-01T00:00:00.499Z"
    assert ticks.select(tag_millis("key", "event_time")).first()[0] == f"b:{T0}"


def test_ten_thousand_ticks(spark):
    for start, n_rows, counts in [
        (T0, 40, [250] * 40),
        (T0 + 1, 40, [249] + [250] * 39),
        (T0 + 100, 41, [150] + [250] * 39 + [100]),
    ]:
        got = bursts.detect_bursts(generate_ticks(spark, 10_000, start)).orderBy("TimeStamp").collect()
        assert len(got) == n_rows and [r.Count for r in got] == counts


def test_window_boundaries(spark):
    rows = [("a", -250000), ("a", -1000), ("a", 0), ("a", 249999), ("a", 250000), ("b", 10000),
            (None, 1000), (None, 2000), ("a", None)]
    df = spark.createDataFrame(rows, "key string, us long").selectExpr(
        "key", "timestamp_micros(us) AS event_time"
    )
    got = {(r.key, r.window_start): r.ticks for r in bursts.windowed_tick_counts(df).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert got == {
        ("a", epoch - dt.timedelta(milliseconds=250)): 2,
        ("a", epoch): 2,
        ("a", epoch + dt.timedelta(milliseconds=250)): 1,
        ("b", epoch): 1,
        (None, epoch): 2,
    }


# Made-up SMS messages, all from one made-up number.
MESSAGES = ["BDXIO A1", "bdxio a1", "a1 bdxio", " Bdxio  A 1 ", "bdxioa2", "bdxio bdxio a2", "bdxio b1",
            "bdxio b2", "bdxio", "bdxio bdx io", "bdxio\ta1", "bdxio a1!", "bdxio zz", "a1", "bdx io a1", None,
            "BDXİO c1"]


def _log(spark):
    return spark.createDataFrame([(1, "0101010101", m) for m in MESSAGES],
                                 "date long, telnumber string, message string")


def test_tally(spark):
    got = {r.message: r.nb for r in polls.tally(_log(spark)).collect()}
    assert got == {"a1": 4, "a2": 2, "b1": 1, "b2": 1, "": 1, "bdxio": 1, "\ta1": 1, "a1!": 1, "zz": 1}


def test_contests(spark):
    contests = spark.createDataFrame(
        [(1, "a1", "a2"), (2, "a2", "a1"), (3, "b1", "b2"), (4, "h1", "h2"), (5, "A1", "a2"), (6, "zz", "c1"),
         (7, None, None)],
        "contest_id long, choice1 string, choice2 string",
    )
    codes = [f"{letter}{digit}" for letter in "abcdefghij" for digit in "12"]
    routes = spark.createDataFrame(
        [(c, "/slide/h1" if c == "h2" else f"/slide/{c}") for c in codes], "choice string, url string"
    )
    got = {r.contest_id: (r.nb1, r.nb2, r.winner, r.url)
           for r in polls.decide(contests, polls.tally(_log(spark)), routes).collect()}
    assert got == {
        1: (4, 2, "a1", "/slide/a1"), 2: (2, 4, "a1", "/slide/a1"), 3: (1, 1, "b2", "/slide/b2"),
        4: (0, 0, "h2", "/slide/h1"), 5: (0, 2, "a2", "/slide/a2"), 6: (1, 0, "zz", ""),
        7: (0, 0, None, ""),
    }
    twice = routes.unionByName(routes.limit(1))
    try:
        polls.decide(contests, polls.tally(_log(spark)), twice).collect()
    except ValueError:
        pass
    else:
        raise AssertionError("a route table with a repeated choice must be rejected")
