"""Contests decided as of a moment, ballot stuffing, talks and happiness shifts against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tallystream.plans import lexicon, polls, requests, sheets
from tallystream.sources.tables import SCHEMAS, read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def places(values: dict) -> dict:
    return {k: 1 + sum(o > v for o in values.values()) for k, v in values.items()}


@FOLDERS
def test_contests_see_only_the_votes_before_them(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    logged = read_table(spark, root, "sms_log").unionByName(requests.log_rows(read_table(spark, root, "sms_requests"))[0])
    times = defaultdict(list)
    for r in polls.votes(logged).select("choice", "date").collect():
        times[r["choice"]].append(r["date"])
    routes = {r["choice"]: r["url"] for r in read_table(spark, root, "routes").collect()}
    contests = read_table(spark, root, "contests").selectExpr("*", "unix_micros(asked_at) AS us").collect()
    found = {r["contest_id"]: r for r in polls.run_replay_poll(spark, root).collect()}
    assert len(found) == len(contests)
    for c in contests:
        nb1, nb2 = (sum(t * 1_000_000 <= c["us"] for t in times[c[f"choice{i}"]]) for i in (1, 2))
        winner = c["choice1"] if nb1 > nb2 else c["choice2"]
        want = (c["contest_id"], c["asked_at"], c["choice1"], c["choice2"], nb1, nb2, winner, routes.get(winner, ""))
        assert tuple(found[c["contest_id"]]) == want


def test_late_contests_get_the_plain_decision(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log, routes = read_table(spark, root, "sms_log"), read_table(spark, root, "routes")
    late = read_table(spark, root, "contests").selectExpr("contest_id", "choice1", "choice2", "timestamp'2100-01-01' AS asked_at")
    then = polls.decide_when_asked(late, log, routes).drop("asked_at").collect()
    assert then and sorted(then, key=str) == sorted(polls.decide(late, polls.tally(log), routes).collect(), key=str)
    with pytest.raises(Exception, match="route table"):
        polls.decide_when_asked(late, log, routes.union(routes)).collect()


def stuffed(rows: list[tuple]) -> dict:
    surges, nb, surplus = defaultdict(Counter), Counter(), Counter()
    for choice, date, phone in rows:
        nb[choice] += 1
        surges[choice, date // 60][phone] += 1
    for (choice, _), phones in surges.items():
        if phones.total() >= 20:
            surplus[choice] += sum(n - 1 for phone, n in phones.items() if phone)
    kept = {c: nb[c] - surplus[c] for c in nb}
    first, second = places(nb), places(kept)
    return {c: (c, nb[c], surplus[c], kept[c], first[c], second[c]) for c in nb}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made up"])
def test_repeated_votes_in_a_surge_are_surplus(spark, data_dir, folder):
    if folder == "made up":  # Votes made up for the test: one phone votes 30 times in a minute.
        rows = [(600 + i, "+1", "bdxio a1") for i in range(30)] + [(600, p, "bdxio a1") for p in ("", None, "", "+2", None)]
        rows += [(6000 + i, "+1", "bdxio a2") for i in range(10)] * 1 + [(9000, "+1", "bdxio")] * 19
        log = spark.createDataFrame(rows, SCHEMAS["sms_log"])
    else:
        log = read_table(spark, os.path.join(data_dir, folder), "finale_log")
    want = stuffed([tuple(r) for r in polls.votes(log).select("choice", "date", "telnumber").collect()])
    found = {r["message"]: tuple(r) for r in polls.stuffing(log).collect()}
    assert found == want and want
    if folder == "made up":
        assert found["a1"] == ("a1", 35, 29, 6, 1, 3)


@FOLDERS
def test_shifts_add_up_to_the_day(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    log, words = read_table(spark, root, "sms_log"), lexicon.current_word_list(read_table(spark, root, "lexicon_pages"))
    scores = {r["word"]: r["happs"] for r in words.collect() if r["happs"] is not None}
    tokens = log.select(lexicon.utc_date_of_seconds("date").alias("day"), lexicon.F.explode(lexicon.word_tokens("message")))
    days = defaultdict(Counter)
    for day, word in tokens.collect():
        if word in scores:
            days[day][word] += 1
    whole = sum(days.values(), Counter())
    mean = sum(scores[w] * n for w, n in whole.items()) / whole.total()
    found = {(r["day"], r["word"]): r for r in lexicon.run_happiness_shift(spark, root).collect()}
    assert set(found) == {(d, w) for d in days for w in whole} and found
    for (day, word), r in found.items():
        assert r["day_share"] == pytest.approx(days[day][word] / days[day].total())
        assert r["log_share"] == pytest.approx(whole[word] / whole.total())
        assert r["shift"] == pytest.approx((scores[word] - mean) * (r["day_share"] - r["log_share"]), abs=1e-9)
    for r in lexicon.run_daily_happiness(spark, root).where("scored > 0").collect():
        assert sum(found[r["day"], w]["shift"] for w in whole) == pytest.approx(r["happiness"] - mean, abs=1e-9)


def test_talks_of_a_programme(spark):
    exports = [
        (1, "s", "0", "title,vote_code,speaker,vote_code\nA,x,Ann,a1\nB,x,Bob,A1\nbad\nC,x,Cy,a2\nD,x,Di,a1\n"),
        (2, "s", "1", "title,speaker,code\nA,Ann,a1\n"), (3, "t", "0", "vote_code,speaker,title\n,,"),
    ]
    made = spark.createDataFrame(exports, "export_id long, spreadsheet_id string, sheet_id string, content string")
    made = made.selectExpr("*", "timestamp'2026-03-02' AS fetched_at")
    counts = spark.createDataFrame([("a1", 5), ("a2", 7), ("", 2)], "message string, nb long")
    routes = spark.createDataFrame([("a1", "u1"), ("b1", "u2")], "choice string, url string")
    found = sorted(tuple(r) for r in sheets.talk_votes(made, counts, routes).collect())
    assert found == [
        ("s", "0", 1, "A", "Ann", "a1", 5, 2, "u1"), ("s", "0", 2, "B", "Bob", "A1", 0, 4, ""),
        ("s", "0", 4, "C", "Cy", "a2", 7, 1, ""), ("s", "0", 5, "D", "Di", "a1", 5, 2, "u1"),
        ("t", "0", 1, "", "", "", 2, 1, ""),
    ]


@FOLDERS
def test_talks_get_the_tally_of_their_code(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    nb = {r["message"]: r["nb"] for r in polls.run_tally_votes(spark, root).collect()}
    for r in sheets.run_talk_votes(spark, root).collect():
        assert r["nb"] == nb.get(r["vote_code"], 0)


def test_only_one_whole_json_value_is_valid(spark):
    texts = ['{"a":"x"}', '{"a":"x"}] trailing', '{"a":"x"}],[1', '{"a":"x"},{"b":"y"}', '{"a":"x"', '{"a":"x', "", None, '{"a":"x"} ', '{"a":"x"},']
    bodies = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, body string")
    assert sorted(r["request_id"] for r in requests.body_string_fields(bodies).collect()) == [0, 8]


def test_sheet_records_compare_by_the_last_of_equal_names(spark):
    rows = [(1, "s", "0", "2026-03-02", "a,a\n1,2\n3,4\n"), (2, "s", "0", "2026-03-03", "a,a\n2,1\n9,4\n")]
    made = spark.createDataFrame(rows, "export_id long, spreadsheet_id string, sheet_id string, day string, content string")
    found = sheets.changes(made.selectExpr("*", "to_timestamp(day) AS fetched_at")).collect()
    assert {(r["record"], r["change"]) for r in found} == {('{"a":"1"}', "added"), ('{"a":"2"}', "removed")}
