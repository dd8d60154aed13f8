"""Ratings against a plain Newton fit, and the laws they must satisfy."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tallystream.plans import ratings

MET = "session_id long, word string, trials long, hits long"


def plain_fit(rows: list[tuple]) -> dict:
    nodes = sorted({("session", str(s)) for s, *_ in rows} | {("word", w) for _, w, *_ in rows})
    at = {n: i for i, n in enumerate(nodes)}
    x = np.zeros(len(nodes))
    for _ in range(60):
        slope, bend = -x, np.eye(len(nodes))
        for s, w, n, h in rows:
            i, j = at["session", str(s)], at["word", w]
            p = 1 / (1 + math.exp(x[j] - x[i]))
            slope[i] += h - n * p
            slope[j] -= h - n * p
            for a, b, sign in ((i, i, 1), (j, j, 1), (i, j, -1), (j, i, -1)):
                bend[a, b] += sign * n * p * (1 - p)
        x += np.linalg.solve(bend, slope)
    return dict(zip(nodes, x, strict=True))


def test_ratings_match_a_plain_fit(spark):
    rng = random.Random(4)
    rows = []
    for s in range(12):
        for w in rng.sample(range(25), 9):
            n = rng.choice([1, 2, 5, 300])
            rows.append((s, f"w{w}", n, sum(rng.random() < 1 / (1 + math.exp(w / 8 - s / 6)) for _ in range(n))))
    # Players and words that never meet the others, one always and one never typed.
    rows += [(50, "alone", 500, 500), (51, "other", 800, 0), (51, "w", 1, 1)]
    want = plain_fit(rows)
    found = ratings.fit(spark.createDataFrame(rows, MET)).collect()
    assert len(found) == len(want)
    for r in found:
        assert abs(r["rating"] - want[r["kind"], r["id"]]) < 0.01
        mine = [x for x in rows if r["id"] == (str(x[0]) if r["kind"] == "session" else x[1])]
        assert (r["trials"], r["hits"]) == (sum(x[2] for x in mine), sum(x[3] for x in mine))


def test_no_games_give_no_ratings(spark):
    assert ratings.fit(spark.createDataFrame([], MET)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_explain_hits(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    met = ratings.meetings(*(ratings.read_table(spark, root, t) for t in ("league_spawns", "league_attempts"))).collect()
    rated = {(r["kind"], r["id"]): r for r in ratings.run_game_ratings(spark, root).collect()}
    expected = defaultdict(float)
    for m in met:
        player, word = ("session", str(m["session_id"])), ("word", m["word"])
        p = m["trials"] / (1 + math.exp(rated[word]["rating"] - rated[player]["rating"]))
        expected[player] += p
        expected[word] += p
    assert set(expected) == set(rated) and rated
    for node, r in rated.items():
        surplus = r["hits"] - expected[node]
        assert abs(r["rating"] - (surplus if node[0] == "session" else -surplus)) < 0.01
