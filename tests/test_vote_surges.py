"""Vote surges in batch and as a stream, on hand-built message logs."""

from __future__ import annotations

import datetime as dt
import os

from tallystream.plans import polls
from tallystream.sources.tables import SCHEMAS, stream_table
from tallystream.streaming.polls import surges_stream

T0 = 1704067200  # 2024-01-01T00:00:00Z in epoch seconds


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sms_log"])


def _rush():
    # Made-up votes: 20 for a1 within one minute, 19 for b1, 20 for a1 split
    # over two minutes.
    rows = [(T0 + i, "+1", "bdxio a1") for i in range(20)]
    rows += [(T0 + i, "+2", "BDXIO b1") for i in range(19)]
    rows += [(T0 + 600 + 50 + i, "+3", "a1 bdxio") for i in range(20)]
    return rows


def test_batch_surges(spark):
    got = [tuple(r) for r in polls.vote_surges(_log(spark, _rush())).collect()]
    assert got == [("a1", dt.datetime(2024, 1, 1), 20)]


def test_stream_surges_close_minutes_and_drop_late_votes(spark, tmp_path):
    landing, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    _log(spark, _rush()).coalesce(1).write.parquet(os.path.join(landing, "run1"))
    surges_stream(stream_table(spark, landing + "/*", "sms_log", files_per_batch=10), out, checkpoint).awaitTermination()
    assert spark.read.parquet(out).count() == 0  # the minute is not closed yet
    later = [(T0 + 5 * 3600, "+4", "bdxio z9")]
    late = [(T0 + 30 + i, "+5", "bdxio b1") for i in range(5)]
    _log(spark, later).coalesce(1).write.parquet(os.path.join(landing, "run2"))
    surges_stream(stream_table(spark, landing + "/*", "sms_log", files_per_batch=10), out, checkpoint).awaitTermination()
    _log(spark, late).coalesce(1).write.parquet(os.path.join(landing, "run3"))
    surges_stream(stream_table(spark, landing + "/*", "sms_log", files_per_batch=10), out, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("a1", dt.datetime(2024, 1, 1), 20)]
