"""Ordered-scan operators against straightforward Python on random keyed data.

The data has one hot key holding about a third of the rows, equal times,
null keys and long runs that cross many buckets.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tallystream.operators.scans import chain_steps, time_runs, with_max_before


def _rows(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        key = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        t += rnd.choice([0, 1, 5, 40, 90, 260, 1000])
        rows.append((i, key, t if rnd.random() < 0.5 else t - rnd.randint(0, 3000)))
    return rows


def _by_key(rows):
    groups = defaultdict(list)
    for i, k, t in rows:
        groups[k].append((t, i))
    return {k: sorted(v) for k, v in groups.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_time_runs(spark, seed):
    rows = _rows(seed)
    gap = 100
    want = set()
    for k, pts in _by_key(rows).items():
        run = [pts[0][0]]
        for (t, _), (prev, _) in zip(pts[1:], pts):
            if t - prev >= gap:
                want.add((k, run[0], run[-1], len(set(run)), len(run)))
                run = []
            run.append(t)
        want.add((k, run[0], run[-1], len(set(run)), len(run)))
    df = spark.createDataFrame(rows, "id long, key string, t long")
    got = {tuple(r) for r in time_runs(df, ["key"], "t", gap).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_chain_steps(spark, seed):
    rows = _rows(seed)
    max_gap = 100
    want = {}
    for k, pts in _by_key(rows).items():
        first = None
        for j, (t, i) in enumerate(pts):
            gap = None if j == 0 else t - pts[j - 1][0]
            if gap is None or gap > max_gap:
                first = i
            want[i] = (gap, first)
    df = spark.createDataFrame(rows, "id long, key string, t long")
    got = {r.id: (r._gap, r._chain_first) for r in chain_steps(df, ["key"], "t", "id", max_gap).collect()}
    assert got == want


def test_max_before(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 400), rnd.choice([None, rnd.randint(-50, 1000)])) for _ in range(2000)]
    want = {}
    for order in {o for o, _ in rows}:
        earlier = [v for o, v in rows if o < order and v is not None]
        want[order] = max(earlier) if earlier else None
    df = spark.createDataFrame(rows, "o long, v long")
    got = with_max_before(df, "o", "v", 7).collect()
    assert len(got) == len(rows)
    assert all(r.before == want[r.o] for r in got)


def test_time_runs_order_no_whole_key(spark):
    # One run over two bucket edges, one that ends at an edge, and one after it.
    times = [*range(5, 3 * 10240 - 5, 9), 4 * 10240 - 1, 4 * 10240 + 9, 4 * 10240 + 18]
    runs = time_runs(spark.createDataFrame([("k", t) for t in times], "key string, t long"), ["key"], "t", 10)
    last = times[-4]
    assert sorted(tuple(r) for r in runs.collect()) == [
        ("k", 5, last, len(times) - 3, len(times) - 3), ("k", 40959, 40959, 1, 1), ("k", 40969, 40978, 2, 2)]
    windows = re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", runs._jdf.queryExecution().optimizedPlan().toString())
    assert windows and all("_b#" in w for w in windows)
