"""Every job with independent SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import os

import pytest

from tallystream.plans import bursts, bursts_sql, game, game_sql, polls, polls_sql
from tests.compare import assert_same_rows

CASES = [
    ("detect_bursts", bursts.run_detect_bursts, bursts_sql.DETECT_BURSTS),
    ("burst_click_export", bursts.run_burst_click_export, bursts_sql.BURST_CLICK_EXPORT),
    ("burst_element_lines", bursts.run_burst_element_lines, bursts_sql.BURST_ELEMENT_LINES),
    ("tick_tags", bursts.run_tick_tags, bursts_sql.TICK_TAGS),
    ("windowed_tick_counts", bursts.run_windowed_tick_counts, bursts_sql.WINDOWED_TICK_COUNTS),
    ("dedup_ticks", bursts.run_dedup_ticks, bursts_sql.DEDUP_TICKS),
    ("detect_bursts_deduplicated", bursts.run_detect_bursts_deduplicated, bursts_sql.DETECT_BURSTS_DEDUPLICATED),
    ("late_tick_audit", bursts.run_late_tick_audit, bursts_sql.LATE_TICK_AUDIT),
    ("sliding_bursts", bursts.run_sliding_bursts, bursts_sql.SLIDING_BURSTS),
    ("session_bursts", bursts.run_session_bursts, bursts_sql.SESSION_BURSTS),
    ("burst_episodes", bursts.run_burst_episodes, bursts_sql.BURST_EPISODES),
    ("burst_top_keys", bursts.run_burst_top_keys, bursts_sql.BURST_TOP_KEYS),
    ("burst_rollup", bursts.run_burst_rollup, bursts_sql.BURST_ROLLUP),
    ("approx_key_cardinality", bursts.run_approx_key_cardinality, bursts_sql.APPROX_KEY_CARDINALITY),
    ("approx_heavy_keys", bursts.run_approx_heavy_keys, bursts_sql.APPROX_HEAVY_KEYS),
    ("tally_votes", polls.run_tally_votes, polls_sql.TALLY_VOTES),
    ("approx_distinct_voters", polls.run_approx_distinct_voters, polls_sql.APPROX_DISTINCT_VOTERS),
    ("decide_contests", polls.run_decide_contests, polls_sql.DECIDE_CONTESTS),
    ("heavy_voters", polls.run_heavy_voters, polls_sql.HEAVY_VOTERS),
    ("latest_vote_tally", polls.run_latest_vote_tally, polls_sql.LATEST_VOTE_TALLY),
    ("hourly_vote_tally", polls.run_hourly_vote_tally, polls_sql.HOURLY_VOTE_TALLY),
    ("unknown_choice_votes", polls.run_unknown_choice_votes, polls_sql.UNKNOWN_CHOICE_VOTES),
    ("sms_log_duplicates", polls.run_sms_log_duplicates, polls_sql.SMS_LOG_DUPLICATES),
    ("surge_top_choices", polls.run_surge_top_choices, polls_sql.SURGE_TOP_CHOICES),
    ("hourly_event_bursts", bursts.run_hourly_event_bursts, bursts_sql.HOURLY_EVENT_BURSTS),
    ("vote_surges", polls.run_vote_surges, polls_sql.VOTE_SURGES),
    ("match_typed_words", game.run_match_typed_words, game_sql.MATCH_TYPED_WORDS),
    ("unmatched_spawns", game.run_unmatched_spawns, game_sql.UNMATCHED_SPAWNS),
    ("session_scores", game.run_session_scores, game_sql.SESSION_SCORES),
    ("word_difficulty", game.run_word_difficulty, game_sql.WORD_DIFFICULTY),
    ("near_miss_attempts", game.run_near_miss_attempts, game_sql.NEAR_MISS_ATTEMPTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    table_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(table_dir):
        pytest.skip(f"{table_dir} missing")
    assert_same_rows(job(spark, table_dir), sql, table_dir)
