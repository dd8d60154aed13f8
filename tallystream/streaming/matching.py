"""Typed words matched to live words as both streams arrive.

The state of a game session holds its live words, one per text, and the events
that the watermark has not passed yet. A stateful pandas function applies these
only once they are final, in event-time order (drops before keystrokes at equal
times, then by id), so the outcome does not depend on how rows fall into
micro-batches. Calling the function costs more than the few events of one word,
so it is called for a session, not for each of its words. An event-time timeout
wakes a session once its buffered events are final and its newest word has expired.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallystream.functions.time import epoch_micros
from tallystream.session import ship_code

TTL_US = 8_400_000

OUTCOME_SCHEMA = "spawn_id long, outcome string, attempt_id long"
STATE_SCHEMA = (
    "pending_us array<long>, pending_kind array<int>, pending_id array<long>, pending_text array<string>, "
    "live_text array<string>, live_id array<long>, live_us array<long>"
)


def advance(key, batches: Iterator[pd.DataFrame], state: GroupState, ttl_us: int = TTL_US):
    """Apply the events of one session that the watermark has made final."""
    events, live = [], {}  # live: the unmatched word of each text, as its id and time
    if state.exists:
        *waiting, texts, ids, times = state.get
        events, live = list(zip(*waiting)), dict(zip(texts, zip(ids, times)))
    for pdf in batches:
        events.extend(zip(*(pdf[c].tolist() for c in ("us", "kind", "id", "text"))))
    wm_ms = state.getCurrentWatermarkMs()
    wm_us = wm_ms * 1000
    events.sort(key=lambda e: e[:3])
    out, pending = [], []
    for event in events:
        us, kind, ident, text = event
        if us >= wm_us:
            pending.append(event)
            continue
        word_id, word_us = live.get(text, (None, None))
        if kind == 0:
            if word_id is not None:
                out.append((word_id, "replaced" if us - word_us < ttl_us else "expired", None))
            live[text] = ident, us
        elif word_id is not None and 0 <= us - word_us < ttl_us:
            out.append((word_id, "matched", ident))
            del live[text]
    for text, (word_id, word_us) in list(live.items()):
        if word_us + ttl_us <= wm_us:
            out.append((word_id, "expired", None))
            del live[text]
    if pending or live:
        columns = list(map(list, zip(*pending))) or [[], [], [], []]
        state.update((*columns, list(live), [w[0] for w in live.values()], [w[1] for w in live.values()]))
        # Wake once, when every buffered event is final and the newest word
        # has expired, unless new events of the session arrive first.
        newest = max([w[1] for w in live.values()] + [e[0] for e in pending if e[1] == 0], default=0)
        last = pending[-1][0] if pending else 0
        state.setTimeoutTimestamp(max(last // 1000, (newest + ttl_us) // 1000, wm_ms + 1))
    else:
        state.remove()
    if out:
        spawn_ids, outcomes, attempt_ids = zip(*out)
        yield pd.DataFrame(
            {
                "spawn_id": pd.array(spawn_ids, dtype="Int64"),
                "outcome": list(outcomes),
                "attempt_id": pd.array(attempt_ids, dtype="Int64"),
            }
        )


def word_outcomes(spawns: DataFrame, attempts: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """One row per drop once final: matched (with its attempt), expired or replaced."""
    ship_code()
    drops = spawns.select(
        "session_id", F.col("word").alias("text"), F.lit(0).alias("kind"),
        F.col("spawn_id").alias("id"), F.col("spawned_at").alias("ts"),
        epoch_micros("spawned_at").alias("us"),
    ).withWatermark("ts", delay)
    typed = attempts.where(F.col("typed").isNotNull()).select(
        "session_id", F.col("typed").alias("text"), F.lit(1).alias("kind"),
        F.col("attempt_id").alias("id"), F.col("typed_at").alias("ts"),
        epoch_micros("typed_at").alias("us"),
    ).withWatermark("ts", delay)
    return drops.unionByName(typed).groupBy("session_id").applyInPandasWithState(
        advance, OUTCOME_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def outcomes_stream(spawns: DataFrame, attempts: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    return (
        word_outcomes(spawns, attempts)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
