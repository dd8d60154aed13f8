"""Continuous loading of gateway requests into the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystream.plans.requests import log_rows


def ingest_stream(requests: DataFrame, log_dir: str, rejects_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append usable requests to the log and set the others aside, exactly once.

    Each micro-batch writes both outputs under its batch id, so a batch that
    is replayed after a restart replaces its own rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = log_rows(batch)
        rows.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")

    return (
        requests.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
