"""Session helpers: shared work folder, scalar subqueries and code shipping."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor can reach. Only a local session without that setting gets a
    fresh temporary folder, which is then also used as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs write checkpoints and outputs there"
        )
    root = tempfile.mkdtemp(prefix="tallystream-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()  # as later calls will name it


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/tallystream/{job}/{uuid.uuid4().hex}"


def fresh_table(job: str) -> str:
    """A table name that no other run uses."""
    return f"{job}_{uuid.uuid4().hex}"


def scalar(df: DataFrame) -> Column:
    """The single value of a one-row, one-column DataFrame as a Column.

    Spark runs it as an uncorrelated scalar subquery once, so a global total
    never needs a cross join or a single-partition window.
    """
    return df.scalar()


def ship_code() -> None:
    """Send this package's Python functions to workers by value.

    Pandas functions defined here run in Python workers; pickling them by
    value means executors need no copy of the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["tallystream"])
