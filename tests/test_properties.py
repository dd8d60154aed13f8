"""Properties of the burst windows over generated clicks."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallystream.plans import bursts

EPOCH = dt.datetime(1970, 1, 1)

clicks = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "a ", "b", None]),
        st.one_of(st.none(), st.integers(min_value=-2_000_000, max_value=5_000_000)),
    ),
    max_size=60,
)


def _frame(spark, rows):
    data = [(i, k, None if us is None else EPOCH + dt.timedelta(microseconds=us), EPOCH)
            for i, (k, us) in enumerate(rows)]
    return spark.createDataFrame(data, "tick_id long, key string, event_time timestamp, arrival_time timestamp")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=clicks)
def test_window_counts_sum_and_ignore_partitioning(spark, rows):
    df = _frame(spark, rows)
    counts = bursts.windowed_tick_counts(df).collect()
    assert sum(r.ticks for r in counts) == sum(us is not None for _, us in rows)
    assert all(r.window_start <= r.window_end for r in counts)
    again = bursts.windowed_tick_counts(df.repartition(5)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, counts), key=repr)
    found = {(r.Id, r.TimeStamp): r.Count for r in bursts.detect_bursts(df).collect()}
    dedup = bursts.detect_bursts_deduplicated(df).collect()
    assert all(found[(r.Id, r.TimeStamp)] >= r.Count for r in dedup)
