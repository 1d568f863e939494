"""Session helpers shared by every job.

Reports are defined on UTC calendar months, so jobs pin the session time
zone to UTC before deriving dates from timestamps. Iterative jobs cut their
lineage with reliable checkpoints in the shared folder the cluster names in
``spark.checkpoint.dir``; the folder is read from the session and never
invented here.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (month boundaries are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: iterative jobs and report sinks
    need storage every executor can reach, which only the cluster knows.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext.getCheckpointDir()
        path = jdir if jdir else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running iterative jobs"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job`` in the shared folder.

    Outputs of a run go there, so a run only ever replaces what it wrote
    itself, and earlier runs stay readable.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/costlens-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint under ``spark.checkpoint.dir``
    and read it back: the lineage is cut and a lost executor's partitions
    are read again instead of recomputed."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pin_by(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` in the shared folder dealt into buckets by ``key``, and read
    it back: joins on ``key`` then move only their other side."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt first, so that each task writes one bucket.
    return write_buckets(df.repartition(buckets, key), key, buckets)


def write_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """As ``pin_by``, but each task writes the rows that it has, without a
    shuffle: for tables whose tasks hold few keys each.

    The buckets are known to the session's catalog under a name of their own.
    """
    spark = df.sparkSession
    name = f"costlens_buckets_{uuid.uuid4().hex}"
    written = df.write.bucketBy(buckets, key).sortBy(key)
    written.option("path", f"{shared_dir(spark)}/costlens-tables/{name}").saveAsTable(name)
    return spark.table(name)
