"""What each text filter removes, in every order the filters could run.

A document's failures are a row of a mask matrix, an order of the filters is a
column of a position matrix. Their min-plus product is the step at which the
document goes: the least position among the filters it fails. Documents of a
part with equal failures share that step, so they are counted first, and the
counts are scattered over orders and steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import SPACED_WORD, let, matches, read_table, saved
from tallystream.session import ship_code

#: Short text, repeated words, capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a ``digest`` of the text and ``mask``, a bit for each filter but the last."""
    text = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    of_words = let(
        matches(text, SPACED_WORD),
        lambda w: F.when(F.size(w) < MIN_WORDS, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(w)) < MIN_DISTINCT_PERCENT * F.size(w), 2).otherwise(0),
    )
    mask = (
        of_words
        + F.when(100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length(text), 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    )
    return docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), mask.alias("mask")
    )


def with_copies(failures: DataFrame) -> DataFrame:
    """Add the last filter's bit: an equal text has a smaller id.

    The smallest id of each text is found by partial aggregation and joined on
    text and id together, so a text that many documents share is no hot key.
    """
    first = failures.groupBy("digest").agg(F.min("doc_id").alias("first"))
    same = (failures["digest"] == first["digest"]) & failures["doc_id"].eqNullSafe(first["first"])
    joined = failures.join(first.withColumn("is_first", F.lit(True)), same, "left")
    copy = F.when(F.col("is_first").isNull(), 16).otherwise(0)
    return joined.select(failures["doc_id"], "part", (F.col("mask") + copy).alias("mask"))


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Step at which each mask goes under each order; one past the last where it stays.

    ``positions[f, o]`` is the step of filter ``f`` in order ``o``.
    """
    fails = masks[:, None] >> np.arange(len(positions)) & 1
    never = len(positions) + 1
    weights = np.where(fails == 1, 0, never)
    return np.minimum((weights[:, :, None] + positions).min(axis=1), never)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All orders and steps of each part."""
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1).T + 1
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    column = np.arange(len(orders))[:, None]
    for batch in batches:
        for row in batch.to_pylist():
            masks, *weights = np.array([[m["mask"], m["n"], m["good"], m["toxic"]] for m in row["masks"]], np.int64).T
            step = removal_steps(masks, positions)
            lost = np.zeros((3, len(orders), n + 2), np.int64)
            for into, weight in zip(lost, weights, strict=True):
                np.add.at(into, (np.broadcast_to(column.T, step.shape), step), weight[:, None])
            removed, good, toxic = lost[:, :, 1:-1]
            failing = (masks[:, None] >> np.arange(n) & 1) * weights[0][:, None]
            alone = failing[np.bitwise_count(masks) == 1].sum(axis=0)
            shapley = np.zeros(n, np.int64)
            np.add.at(shapley, orders, removed)
            kept = weights[0].sum() - np.cumsum(removed, axis=1)
            redundant = failing.sum(axis=0)[orders] - removed
            counts = (kept, removed, redundant, alone[orders], good, toxic, shapley[orders])
            yield pa.record_batch(
                {
                    "part": pa.array([row["part"]] * orders.size, pa.string()),
                    "filter_order": np.repeat(names, n).tolist(),
                    "step": pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32()),
                }
                | {name: c.ravel() for name, c in zip(COUNTS, counts, strict=True)}
            )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part``, order of the filters and ``step``, zeros included.

    A part is a ``source``; null counts as an empty one, as does a null text. Rows
    repeated with one id are no copies of each other; a row without an id is a
    copy of any row with one. A document is good or toxic if any of its labels says
    so. No documents give no rows.
    """
    ship_code()
    failures = with_copies(saved(text_failures(docs), "filter_failures"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counted = (
        failures.join(marks, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    )
    masks = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    columns = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return masks.mapInArrow(_spread, columns)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five filters over every document."""
    return audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
