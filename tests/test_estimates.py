"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tallystream.plans import bursts, lexicon, polls


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _within_rank(values, estimate, q, tolerance):
    values = sorted(values)
    below = sum(v < estimate for v in values)
    at_most = sum(v <= estimate for v in values)
    target = q * len(values)
    slack = tolerance * len(values) + 1
    return below - slack <= target <= at_most + slack


def _check_distinct(estimates: dict, exact: dict):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(estimates[k] - n) <= 0.02 * n for k, n in exact.items() if n <= 100)


def test_key_cardinality(spark, root):
    ticks = bursts._ticks(spark, root).where("event_time IS NOT NULL AND key IS NOT NULL")
    exact = defaultdict(set)
    for r in ticks.selectExpr("date_trunc('hour', event_time) AS h", "key").collect():
        exact[r.h].add(r.key)
    got = {r.hour_start: r.keys_estimate for r in bursts.run_approx_key_cardinality(spark, root).collect()}
    _check_distinct(got, {h: len(k) for h, k in exact.items()})


def test_distinct_voters(spark, root):
    votes = polls.votes(polls._log(spark, root)).where("telnumber IS NOT NULL")
    exact = defaultdict(set)
    for r in votes.select("choice", "telnumber").collect():
        exact[r.choice].add(r.telnumber)
    got = {r.message: r.voters_estimate for r in polls.run_approx_distinct_voters(spark, root).collect()}
    _check_distinct(got, {c: len(t) for c, t in exact.items()})


def test_heavy_keys(spark, root):
    keyed = [r.key for r in bursts._ticks(spark, root).where("key IS NOT NULL").select("key").collect()]
    n = len(keyed)
    counts = defaultdict(int)
    for k in keyed:
        counts[k] += 1
    got = {r.key: r.clicks_estimate for r in bursts.run_approx_heavy_keys(spark, root).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.005 * n for k in got)


def test_delay_quantiles(spark, root):
    ticks = bursts._ticks(spark, root).where("event_time IS NOT NULL")
    per_day = defaultdict(list)
    for r in ticks.selectExpr(
        "to_date(arrival_time) AS d", "(unix_micros(arrival_time) - unix_micros(event_time)) / 1000.0 AS ms"
    ).collect():
        per_day[r.d].append(float(r.ms))
    for r in bursts.run_tick_delay_quantiles(spark, root).collect():
        values = per_day[r.day]
        assert r.rows == len(values)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            assert _within_rank(values, est, q, 0.01)


def test_happs_deciles(spark, root):
    current = lexicon.current_word_list(lexicon._pages(spark, root))
    scores = [r.happs for r in current.select("happs").collect()]
    rows = lexicon.run_approx_happs_quantiles(spark, root).collect()
    assert [r.q for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        assert r.words == len(scores)
        assert _within_rank(scores, r.happs_estimate, r.q, 0.005)
