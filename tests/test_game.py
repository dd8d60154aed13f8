"""Typing-game jobs on small hand-built sessions and on held-out data."""

from __future__ import annotations

import datetime as dt
import os

from tallystream.plans import game

T0 = dt.datetime(2024, 1, 1)


def _at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def test_matching_rules(spark):
    # Made-up drops and keystrokes covering each matching rule.
    spawns = spark.createDataFrame(
        [(1, 1, "sun", 0, _at(0)), (2, 1, "joy", 0, _at(0)), (3, 1, "sea", 0, _at(0)),
         (4, 1, "sea", 0, _at(5000)), (5, 1, "sky", 0, _at(100)), (6, 2, "sun", 0, _at(0))],
        "spawn_id long, session_id long, word string, lane int, spawned_at timestamp",
    )
    attempts = spark.createDataFrame(
        [(11, 1, "sun", _at(1000)), (12, 1, "sun", _at(2000)), (13, 1, "joy", _at(8400)),
         (14, 1, "sea", _at(9000)), (15, 1, "sky", _at(50)), (16, 1, "Sky", _at(100)),
         (17, 1, "sky", _at(100)), (18, 1, None, _at(100)), (19, 2, "sun ", _at(10))],
        "attempt_id long, session_id long, typed string, typed_at timestamp",
    )
    found = {r.spawn_id: (r.attempt_id, r.latency_ms) for r in game.matches(spawns, attempts).collect()}
    assert found == {1: (11, 1000), 4: (14, 4000), 5: (17, 0)}
    left = {r.spawn_id: r.outcome for r in game.unmatched(spawns, game.matches(spawns, attempts)).collect()}
    assert left == {2: "expired", 3: "replaced", 6: "expired"}
    near = {r.attempt_id: (r.spawn_id, r.reason) for r in game.near_misses(spawns, attempts).collect()}
    assert near == {12: (1, "repeat"), 16: (5, "case_or_space"), 19: (6, "case_or_space")}
    scores = {r.session_id: r for r in game.session_scores(spawns, attempts).collect()}
    assert (scores[1].spawns, scores[1].matched, scores[1].attempts, scores[1].wasted) == (5, 3, 8, 5)
    assert scores[2].accuracy == 0.0 and scores[2].mean_latency_ms is None


def test_latency_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    spawns, attempts = game._inputs(spark, root)
    per_day = {}
    found = game.matches(spawns, attempts).join(spawns.select("spawn_id", "spawned_at"), "spawn_id")
    for r in found.collect():
        per_day.setdefault(r.spawned_at.date(), []).append(r.latency_ms)
    for r in game.run_typing_latency_quantiles(spark, root).collect():
        values = sorted(per_day[r.day])
        assert r.matches == len(values)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * len(values)
            slack = 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack


def test_hit_model_beats_chance_on_held_out_sessions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = game.run_miss_model(spark, root).select("label", "p_hit").collect()
    pos = [r.p_hit for r in rows if r.label == 1.0]
    neg = [r.p_hit for r in rows if r.label == 0.0]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.5
