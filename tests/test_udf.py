"""User code over rows reproduces a built-in filter and sees event times."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from tallystream.operators.udf import flat_map
from tallystream.operators.windows import windowed_counts
from tallystream.plans import bursts


def _keep_repeats(batch: pd.DataFrame) -> pd.DataFrame:
    return batch[batch["count"] >= 2]


def test_flat_map_reproduces_the_count_filter(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, k, base + dt.timedelta(milliseconds=ms), base)
            for i, (k, ms) in enumerate([("a", 0), ("a", 10), ("a", 300), ("b", 5), ("b", 6), ("b", 7), (None, 1), (None, 2)])]
    ticks = spark.createDataFrame(rows, "tick_id long, key string, event_time timestamp, arrival_time timestamp")
    counts = windowed_counts(ticks, 250)
    via_user_code = flat_map(counts, _keep_repeats, counts.schema)
    assert sorted(map(tuple, via_user_code.collect()), key=repr) == sorted(
        map(tuple, bursts.burst_windows(ticks).collect()), key=repr
    )


def test_timestamp_elements_sees_event_time(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, "a", base, base), (2, "b", None, base), (3, None, base + dt.timedelta(milliseconds=7), base)]
    ticks = spark.createDataFrame(rows, "tick_id long, key string, event_time timestamp, arrival_time timestamp")
    timed = ticks.selectExpr("tick_id", "key", "event_time", "unix_micros(event_time) AS event_us")
    out = flat_map(timed, bursts.timestamp_elements, bursts.TIMED_ELEMENT_SCHEMA)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1704067200000), (3, None, 1704067200007)]
