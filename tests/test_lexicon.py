"""Word-list jobs checked against plain-Python readings of the same pages."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tallystream.plans import lexicon as lx
from tallystream.sources import lexicon as src
from tallystream.sources.tables import SCHEMAS

MISSING = object()


def _get(pairs, name):
    value = MISSING
    for key, v in pairs:
        if key.lower() == name:
            value = v
    return value


def _obj(text):
    try:
        doc = json.loads(text, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return None
    return doc[1] if isinstance(doc, tuple) and doc[0] == "obj" else None


def _text(v):
    return v if isinstance(v, str) else ("" if v is MISSING or v is None else json.dumps(v))


def _double(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return 0.0
    try:
        return float(v)
    except (TypeError, ValueError):
        return 0.0


def _long(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return 0
    if isinstance(v, int):
        return v
    try:
        return int(v)
    except (TypeError, ValueError):
        try:
            f = float(v)
            return int(f) if math.isfinite(f) else 0
        except (TypeError, ValueError):
            return 0


def brute_entries(rows):
    out = []
    for page_id, fetched_at, body in rows:
        doc = _obj(body)
        if doc is None:
            continue
        objects = _get(doc, "objects")
        if not isinstance(objects, list):
            continue
        for pos, obj in enumerate(objects):
            pairs = obj[1] if isinstance(obj, tuple) else []
            gbr = _get(pairs, "googlebooksrank")
            if gbr is MISSING:
                gbr = _get(pairs, src.MISSPELLED_GOOGLE_BOOKS_RANK.lower())
            out.append((
                page_id, pos, _text(_get(pairs, "word")), _text(_get(pairs, "text")),
                _double(_get(pairs, "happs")), _double(_get(pairs, "stddev")),
                _long(_get(pairs, "rank")), _long(gbr), _long(_get(pairs, "lyricsrank")),
                _long(_get(pairs, "newyorktimesrank")), _long(_get(pairs, "twitterrank")),
                fetched_at,
            ))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def pages(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, [tuple(r) for r in spark.read.parquet(f"{root}/lexicon_pages.parquet").collect()]


def test_entries_match_brute_force(spark, pages):
    root, raw = pages
    got = lx.run_load_lexicon(spark, root).collect()
    have = sorted(
        (r.page_id, r.position, r.word, r.text, r.happs, r.std_dev, r.rank, r.google_books_rank,
         r.lyrics_rank, r.new_york_times_rank, r.twitter_rank, r.fetched_at)
        for r in got
    )
    assert have == sorted(brute_entries(raw))


def test_meta_matches_brute_force(spark, pages):
    root, raw = pages
    want = []
    for page_id, _, body in raw:
        doc = _obj(body)
        if doc is None:
            continue
        meta = _get(doc, "meta")
        pairs = meta[1] if isinstance(meta, tuple) else []
        objects = _get(doc, "objects")
        want.append((
            page_id, _long(_get(pairs, "limit")), _text(_get(pairs, "next")),
            _long(_get(pairs, "offset")), _text(_get(pairs, "previous")),
            _long(_get(pairs, "total_count")), len(objects) if isinstance(objects, list) else 0,
        ))
    got = [
        (r.page_id, r.limit, r.next, r.offset, r.previous, r.total_count, r.objects)
        for r in lx.run_lexicon_page_meta(spark, root).collect()
    ]
    assert sorted(got) == sorted(want)


def brute_current(raw):
    best = {}
    for e in brute_entries(raw):
        order = (e[11], e[0], e[1])
        if e[2] not in best or order > best[e[2]][0]:
            best[e[2]] = (order, e)
    return {w: v[1] for w, v in best.items()}


def test_merge_keeps_latest_and_is_idempotent(spark, pages, tmp_path):
    root, raw = pages
    entries = src.entries(spark.read.parquet(f"{root}/lexicon_pages.parquet"))
    table = f"word_list_test_{abs(hash(root)) % 10**6}"
    first = lx.upsert_word_list(entries, table, str(tmp_path / "wl")).collect()
    again = lx.upsert_word_list(entries, table, None).collect()
    want = brute_current(raw)
    assert {r.word: (r.happs, r.page_id) for r in first} == {w: (e[4], e[0]) for w, e in want.items()}
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_crawl_chain_and_gaps(spark, pages):
    root, raw = pages
    meta = [tuple(r) for r in lx.run_lexicon_page_meta(spark, root).collect()]
    by_offset = {}
    for page_id, fetched_at, limit, nxt, offset, prev, total, objects in meta:
        if offset not in by_offset or (fetched_at, page_id) > by_offset[offset][0]:
            by_offset[offset] = ((fetched_at, page_id), page_id, nxt, objects)
    want, seen, at = [], set(), 0
    while at in by_offset and at not in seen:
        seen.add(at)
        _, page_id, nxt, objects = by_offset[at]
        want.append((len(want), at, page_id, objects))
        m = regex.search(r"[?&]offset=([^&#]*)", nxt)
        try:
            at = int(m.group(1)) if m else None
        except ValueError:
            at = None
    got = sorted(tuple(r) for r in lx.run_lexicon_crawl_chain(spark, root).collect())
    assert got == want
    limit = max((m[2] for m in meta), default=0)
    total = max((m[6] for m in meta), default=0)
    expected = set(range(0, total, limit)) if limit > 0 else set()
    gaps = {r.offset for r in lx.run_lexicon_crawl_gaps(spark, root).collect()}
    assert gaps == expected - {m[4] for m in meta}


def test_draws_are_repeatable_and_eligible(spark, pages):
    root, raw = pages
    entries = src.entries(spark.read.parquet(f"{root}/lexicon_pages.parquet"))
    eligible = {r.word for r in lx.happy(entries).collect()}
    a = {r.draw: r.word for r in lx.draw_words(entries, n=500).collect()}
    b = {r.draw: r.word for r in lx.draw_words(entries.repartition(7), n=500).collect()}
    c = {r.draw: r.word for r in lx.draw_words(entries, n=500, seed=7).collect()}
    assert a == b and sorted(a) == list(range(500))
    assert set(a.values()) <= eligible
    assert a != c


def test_draws_are_uniform(spark):
    words = spark.createDataFrame([(f"w{i}", 6.0, 1.0, 1) for i in range(10)],
                                  "word string, happs double, std_dev double, rank long")
    counts = Counter(r.word for r in lx.draw_words(words, n=20000).collect())
    assert len(counts) == 10 and all(1700 < c < 2300 for c in counts.values())


def test_draw_from_nothing_fails(spark):
    empty = spark.createDataFrame([("w", 1.0, 1.0, 1)], "word string, happs double, std_dev double, rank long")
    with pytest.raises(ValueError):
        lx.draw_words(empty, n=3)


def test_message_scores_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = [tuple(r) for r in spark.read.parquet(f"{root}/lexicon_pages.parquet").collect()]
    scores = {w: e[4] for w, e in brute_current(raw).items()}
    log = spark.read.parquet(f"{root}/sms_log.parquet").collect()
    want = Counter()
    for r in log:
        if r.message is None:
            continue
        toks = regex.findall(r"[\p{L}']+", r.message.lower())
        hits = [scores[t] for t in toks if t in scores]
        want[(r.date, r.telnumber, r.message, len(toks), len(hits),
              round(sum(hits) / len(hits), 6) if hits else None)] += 1
    got = Counter(
        (r.date, r.telnumber, r.message, r.tokens, r.scored,
         round(r.happiness, 6) if r.happiness is not None else None)
        for r in lx.run_message_happiness(spark, root).collect()
    )
    assert got == want


def test_hand_built_page(spark):
    # A made-up page: capitalized keys, an unknown key, a null rank, a
    # repeated name (the last wins) and values on each bound.
    body = (
        '{"Meta": {"limit": 6, "Next": null, "offset": 0, "total_count": 6}, "objects": ['
        '{"word": "sun", "happs": 8.0, "rank": 10, "stdDev": 1.0, "extra": "x"},'
        '{"Word": "joy", "Happs": 5.25, "Rank": 1499, "StdDev": 1.75, "GooogleBooksRank": 7},'
        '{"word": "sea", "happs": 6.0, "rank": null, "stdDev": 1.0, "googleBooksRank": 3, "gooogleBooksRank": 9},'
        '{"word": "flat", "happs": 5.0, "rank": 20, "stdDev": 1.0},'
        '{"word": "rare", "happs": 7.0, "rank": 1500, "stdDev": 1.0},'
        '{"word": "mixed", "happs": 7.0, "rank": 30, "stdDev": 2.0, "WORD": "mixed2"}]}'
    )
    pages = spark.createDataFrame(
        [(1, dt_now(), body), (2, dt_now(), '{"meta": {}, "objects": []}'), (3, dt_now(), '{"meta": {"limit": 1')],
        "page_id long, fetched_at timestamp, body string",
    )
    entries = {r.word: r for r in src.entries(pages).collect()}
    assert set(entries) == {"sun", "joy", "sea", "flat", "rare", "mixed2"}
    assert entries["sea"].rank == 0 and entries["sea"].google_books_rank == 3
    assert entries["joy"].google_books_rank == 7 and entries["joy"].text == ""
    assert {r.word for r in lx.happy(src.entries(pages)).collect()} == {"sun", "joy", "sea"}
    meta = {r.page_id: r for r in src.page_meta(pages).collect()}
    assert set(meta) == {1, 2} and meta[2].objects == 0 and meta[1].next == ""
    assert [r.page_id for r in src.invalid_pages(pages).collect()] == [3]


def dt_now():
    import datetime as dt

    return dt.datetime(2024, 1, 1)


def test_score_changes_match_brute_force(spark, pages):
    root, raw = pages
    per_word = {}
    for e in brute_entries(raw):
        per_word.setdefault(e[2], []).append(((e[11], e[0], e[1]), e[4]))
    want = {}
    for word, items in per_word.items():
        if len(items) < 2:
            continue
        items.sort()
        scores = [h for _, h in items]
        want[word] = (len(items), scores[0], scores[-1], min(scores), max(scores), min(scores) != max(scores))
    got = {
        r.word: (r.fetches, r.first_happs, r.last_happs, r.min_happs, r.max_happs, r.changed)
        for r in lx.run_lexicon_score_changes(spark, root).collect()
    }
    assert got == want


def test_daily_happiness_matches_brute_force(spark, data_dir):
    import datetime as dt

    root = os.path.join(data_dir, "odd")
    raw = [tuple(r) for r in spark.read.parquet(f"{root}/lexicon_pages.parquet").collect()]
    scores = {w: e[4] for w, e in brute_current(raw).items()}
    days = {}
    for r in spark.read.parquet(f"{root}/sms_log.parquet").collect():
        if r.message is None:
            continue
        day = dt.datetime.fromtimestamp(r.date, dt.timezone.utc).date()
        hits = [scores[t] for t in regex.findall(r"[\p{L}']+", r.message.lower()) if t in scores]
        n, k, total = days.get(day, (0, 0, 0.0))
        days[day] = (n + 1, k + len(hits), total + sum(hits))
    want = {d: (n, k, round(t / k, 6) if k else None) for d, (n, k, t) in days.items()}
    got = {
        r.day: (r.messages, r.scored, round(r.happiness, 6) if r.happiness is not None else None)
        for r in lx.run_daily_happiness(spark, root).collect()
    }
    assert got == want


def _grouped(df) -> str:
    """The lines of the plan that group rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Aggregate [" in line)


def test_days_are_scored_without_grouping_message_texts(spark):
    log = spark.createDataFrame([(0, "1", "Good good day"), (5, "2", "bad"), (86400, "1", "?")], SCHEMAS["sms_log"])
    words = spark.createDataFrame([("good", 8.0), ("bad", 2.0)], "word string, happs double")
    days = lx.daily_happiness(lx.message_scores(log, words))
    assert "message#" not in _grouped(days)
    assert [tuple(r)[1:] for r in days.orderBy("day").collect()] == [(2, 3, 6.0), (1, 0, None)]


def test_messages_are_scored_without_grouping_their_texts(spark):
    log = spark.createDataFrame([(0, "1", "Good bad new")] * 2 + [(1, None, "?"), (2, "3", None)], SCHEMAS["sms_log"])
    words = spark.createDataFrame([("good", 8.0), ("bad", 2.0), ("new", None)], "word string, happs double")
    scored = lx.message_scores(log, words)
    assert "message#" not in _grouped(scored)
    got = sorted(tuple(r) for r in scored.drop("happs_sum").collect())
    assert [r[2:] for r in got] == [("Good bad new", 3, 2, 5.0)] * 2 + [("?", 0, 0, None)]


def test_a_longer_log_is_scored_by_more_tasks(spark, tmp_path):
    """No task joins more of the words as the log grows, however well the stored log is packed."""
    log = spark.range(400_000).selectExpr("id AS date", "'+1' AS telnumber", "'good bad good' AS message")
    log.write.parquet(f"{tmp_path}/log")
    words = spark.createDataFrame([("good", 8.0), ("bad", 2.0)], "word string, happs double")
    scored = lx.message_scores(spark.read.parquet(f"{tmp_path}/log"), words)
    per_task = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400_000
    assert max(per_task) < 100_000
    assert "BuildLeft" not in _plan(scored)
    assert scored.where("tokens = 3 AND scored = 3 AND happiness = 6").count() == 400_000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
