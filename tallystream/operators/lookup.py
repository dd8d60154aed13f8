"""Checks on dimension tables; Spark picks the join from their measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_unique(dim: DataFrame, key: str, what: str) -> None:
    """Fail if ``key`` repeats in ``dim``: a lookup must give one value."""
    repeated = dim.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what} holds {key} {repeated[0][key]!r} more than once")
