"""As-of matching against a literal step-by-step simulation of the rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallystream.operators.matching import match_live, next_entry_gap

TTL_US = 8_400_000
T0 = dt.datetime(2024, 1, 1)


def simulate(entries, probes):
    """Walk each key's events in order, keeping the live entry and whether it was consumed."""
    events = [(k, t, 0, i) for i, k, t in entries] + [(k, t, 1, i) for i, k, t in probes if k is not None]
    events.sort(key=lambda e: (str(e[0]), e[1], e[2], e[3]))
    live, matched = {}, {}
    for key, t, kind, ident in events:
        if kind == 0:
            live[key] = [ident, t, False]
            continue
        cur = live.get(key)
        if cur and not cur[2] and 0 <= t - cur[1] < TTL_US:
            cur[2] = True
            matched[cur[0]] = ident
    return matched


def _random_events(seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c"]
    entries, probes, t = [], [], 0
    for i in range(1500):
        t += rnd.choice([0, 0, 1000, 3000, 8_399_999, 8_400_000, 8_400_001, 20_000_000])
        key = rnd.choice(keys)
        if rnd.random() < 0.45:
            entries.append((i, key, t))
        else:
            probes.append((10_000 + i, rnd.choice([key, key, None, "zzz"]), t + rnd.choice([0, 1, 5_000_000, 8_400_000])))
    return entries, probes


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_matches_equal_simulation(spark, seed):
    entries, probes = _random_events(seed)
    e = spark.createDataFrame(
        [(k, i, T0 + dt.timedelta(microseconds=t)) for i, k, t in entries], "k string, entry_id long, entry_ts timestamp"
    )
    p = spark.createDataFrame(
        [(k, i, T0 + dt.timedelta(microseconds=t)) for i, k, t in probes], "k string, probe_id long, probe_ts timestamp"
    )
    got = {r.entry_id: r.probe_id for r in match_live(e, p, ["k"], TTL_US).collect()}
    assert got == simulate(entries, probes)
    gaps = {r.entry_id: r.next_gap_us for r in next_entry_gap(e, ["k"], TTL_US).collect()}
    by_key = {}
    for i, k, t in sorted(entries, key=lambda x: (x[2], x[0])):
        by_key.setdefault(k, []).append((i, t))
    want = {}
    for items in by_key.values():
        for (i, t), nxt in zip(items, items[1:] + [None]):
            want[i] = (nxt[1] - t) if nxt and nxt[1] - t < TTL_US else None
    assert gaps == want
