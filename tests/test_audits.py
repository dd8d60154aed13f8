"""Audit jobs against plain-Python versions over the stored tables."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallystream.plans import lexicon, polls


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_votes_match_stored_order(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = pq.read_table(f"{root}/sms_log.parquet").to_pylist()
    want, latest = Counter(), None
    for r in rows:
        m = r["message"]
        if latest is not None and m is not None and "bdxio" in m.lower():
            if r["date"] - r["date"] % 60 + 60 <= latest - 4 * 3600:
                want[(r["date"], r["telnumber"], m, latest - 4 * 3600)] += 1
        latest = r["date"] if latest is None else max(latest, r["date"])
    got = Counter(
        (r.date, r.telnumber, r.message, r.watermark_date) for r in polls.run_late_vote_audit(spark, root).collect()
    )
    assert got == want


def test_word_list_history(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = lexicon.run_word_list_history(spark, root).collect()
    by_word: dict[str, list] = {}
    for r in rows:
        by_word.setdefault(r.word, []).append(r)
    for fetches in by_word.values():
        fetches.sort(key=lambda r: (r.fetched_at, r.page_id, r.position))
        assert [r.fetch_no for r in fetches] == list(range(1, len(fetches) + 1))
        assert fetches[0].previous_happs is None
        for before, after in zip(fetches, fetches[1:]):
            assert after.previous_happs == before.happs
            assert after.change == pytest.approx(after.happs - before.happs)
