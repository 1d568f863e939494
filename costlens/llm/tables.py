"""Intermediate tables of a job, in the shared folder of the cluster."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from costlens.session import shared_dir


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for one run of a job.

    ``put`` writes a table and reads it back: the plan that follows starts
    from files that every executor reaches, so a lost executor costs a
    reread, not a new computation. ``drop`` removes a table of this run
    that no later step reads. What a returned result still reads stays;
    the folder can go once the result is written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = f"{shared_dir(spark)}/costlens-tables/{job}-{uuid.uuid4().hex}"
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def put(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        self.release()
        return table

    def release(self) -> None:
        """Have the shuffle files of finished steps deleted. Spark does so when
        its driver collects garbage, which a driver with little to do puts off;
        those of the latest job stay until another one has run."""
        gc.collect()
        self._spark._jvm.System.gc()

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self._paths.pop(id(table))
            where = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(where, True)

    def keep_only(self, *tables: DataFrame) -> None:
        """Drop all tables of this run but these."""
        kept = {id(t) for t in tables}
        self.drop(*(t for i, (t, _) in list(self._paths.items()) if i not in kept))
