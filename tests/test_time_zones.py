"""Results do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from tallystream.plans import bursts, game, lexicon, polls

JOBS = [
    bursts.run_detect_bursts,
    bursts.run_tick_delay_quantiles,
    bursts.run_tick_tags,
    bursts.run_custom_tick_function,
    polls.run_hourly_vote_tally,
    lexicon.run_daily_happiness,
    game.run_typing_latency_quantiles,
]


def _rows(df):
    # Timestamps as epoch microseconds, so the comparison itself is zone-free.
    cols = [
        f"unix_micros(`{f.name}`) AS `{f.name}`" if f.dataType.typeName() == "timestamp" else f"`{f.name}`"
        for f in df.schema
    ]
    return sorted((tuple(r) for r in df.selectExpr(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_another_zone(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.01")
    in_utc = _rows(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = _rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
