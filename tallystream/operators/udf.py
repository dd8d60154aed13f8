"""User code over rows: the escape hatch for logic no column expression holds.

``flat_map`` hands Arrow batches of each partition to a pandas function that
may emit any number of rows per input row. It keeps Spark's partitioning, so
the function runs in parallel with no shuffle, and it sees each element with
its event time, as an element-wise pipeline step would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallystream.session import ship_code

BatchFn = Callable[[pd.DataFrame], pd.DataFrame]


def flat_map(df: DataFrame, fn: BatchFn, schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every pandas batch of ``df``; its rows form the result."""
    ship_code()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)
