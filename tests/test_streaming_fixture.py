"""Burst stream over two runs sharing one checkpoint, with a late tick."""

from __future__ import annotations

import datetime as dt
import os

from tallystream.sources.tables import SCHEMAS, stream_table
from tallystream.streaming import latest_version
from tallystream.streaming.bursts import bursts_stream
from tallystream.streaming.matching import outcomes_stream
from tallystream.streaming.polls import decisions_stream

T0 = dt.datetime(2024, 1, 1)


def _land(spark, folder, offsets, name):
    rows = [(i, "b", T0 + dt.timedelta(milliseconds=o), T0 + dt.timedelta(milliseconds=o)) for i, o in offsets]
    spark.createDataFrame(rows, SCHEMAS["ticks"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_runs_resume_and_drop_late_ticks(spark, tmp_path):
    landing, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    first = [0, 251, 253, 501, 770, 774, 778, 1780, 11756, 11757]
    _land(spark, landing, list(enumerate(first)), "run1")
    bursts_stream(stream_table(spark, landing + "/*", "ticks", files_per_batch=10), out, checkpoint).awaitTermination()
    emitted = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert emitted == [("b", 2, "2024-01-01T00:00:00.499Z"), ("b", 3, "2024-01-01T00:00:00.999Z")]
    _land(spark, landing, [(100, 1), (101, 20000)], "run2")
    bursts_stream(stream_table(spark, landing + "/*", "ticks", files_per_batch=10), out, checkpoint).awaitTermination()
    emitted = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert emitted == sorted([
        ("b", 2, "2024-01-01T00:00:00.499Z"),
        ("b", 3, "2024-01-01T00:00:00.999Z"),
        ("b", 2, "2024-01-01T00:00:11.999Z"),
    ])


def test_decisions_with_votes_that_no_contest_asks_for(spark, tmp_path):
    landing, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    contests = spark.createDataFrame([(1, "a1", "a2", T0)], SCHEMAS["contests"])
    routes = spark.createDataFrame([("a1", "https://slides.example.org/1")], SCHEMAS["routes"])
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, "-1")  # as if the contests were many
    try:
        for run in (1, 2):
            log = [(i, "1", f"bdxio x{i}") for i in range(100)] + [(0, "1", "bdxio a1")]
            spark.createDataFrame(log, SCHEMAS["sms_log"]).write.mode("append").parquet(landing)
            decisions_stream(stream_table(spark, landing, "sms_log"), contests, routes, out, checkpoint).awaitTermination()
            got = [tuple(r) for r in latest_version(spark, out).collect()]
            assert got == [(1, "a1", "a2", run, 0, "a1", "https://slides.example.org/1")]
    finally:
        spark.conf.set(joins, before)


def test_words_of_a_session_share_one_state(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "cp"))
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    spawns = [(i, 7, f"w{i}", 0, at(i)) for i in range(20)] + [(20, 7, "w19", 0, at(20)), (99, 8, "end", 0, at(900))]
    attempts = [(0, 7, "w0", at(0)), (1, 7, "w1", at(9.4)), (2, 7, "w2", at(10.399)), (3, 7, "w2", at(10.4)), (99, 8, "end", at(900))]
    spark.createDataFrame(spawns, SCHEMAS["spawns"]).write.parquet(f"{landing}/spawns")
    spark.createDataFrame(attempts, SCHEMAS["attempts"]).write.parquet(f"{landing}/attempts")
    query = outcomes_stream(stream_table(spark, f"{landing}/spawns", "spawns"),
                            stream_table(spark, f"{landing}/attempts", "attempts"), out, checkpoint)
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) == 2
    got = {r.spawn_id: (r.outcome, r.attempt_id) for r in spark.read.parquet(out).collect()}
    settled = {0: ("matched", 0), 2: ("matched", 2), 19: ("replaced", None)}
    assert got == {i: settled.get(i, ("expired", None)) for i in range(21)}
