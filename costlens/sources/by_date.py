"""Results kept per partition date, so that new lines cost only their own dates.

Many results over the whole export are sums or sets that can be taken date by
date and then merged. The parts of each partition date are stored together with
the state of the files that hold the date. When files are added, rewritten or
removed, only the dates in them are computed again; all others are read back.

Every refresh that finds work adds a version of two tables: the parts, and the
dates with their states. The second is written last, so a refresh cut short
doesn't count, and a date without parts is not looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.sources.reports import publish_table
from costlens.sources.versions import finished_versions, new_version, version_path

DATES = "partition_date date, state string"


def date_states(lines: DataFrame) -> DataFrame:
    """partition_date, state: a key of the files that hold each date's lines.

    Of the lines only the date is read. A file that holds several dates counts
    for each of them.
    """
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = lines.where(F.col("partition_date").isNotNull()).select("partition_date", file.alias("file")).distinct()
    mixed = F.sum(F.xxhash64("file").cast("decimal(20,0)"))
    return files.groupBy("partition_date").agg(F.concat_ws("-", F.count(F.lit(1)), mixed).alias("state"))


def stored_dates(spark: SparkSession, root: str, name: str) -> dict[tuple, str]:
    """The newest version that holds each stored (date, state)."""
    newest: dict[tuple, str] = {}
    versions = finished_versions(spark, root, f"{name}-dates")
    if versions:
        paths = {version_path(root, f"{name}-dates", v): v for v in versions}
        table = spark.read.schema(f"{DATES}, version string").parquet(*paths)
        # A row per date and refresh, never the parts themselves.
        for date, state, version in sorted(table.collect(), key=lambda r: r["version"]):
            newest[date, state] = version
    return newest


def by_date(spark: SparkSession, lines: DataFrame, root: str, name: str, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The parts of every date of ``lines``, from the store where it has them.

    ``part`` maps lines to their parts without mixing dates: its result must
    keep ``partition_date``. ``name`` stands for the lines' source and for what
    ``part`` does; parts of another schema are never served. Lines without a
    partition date are left out.
    """
    schema = part(lines).schema
    name = f"{name}-{hashlib.sha1(schema.json().encode()).hexdigest()[:10]}"
    current = {(r["partition_date"], r["state"]) for r in date_states(lines).collect()}
    stored = stored_dates(spark, root, name)
    missing = sorted(current - stored.keys())
    if missing:
        version = new_version()
        dates = [date for date, _ in missing]
        fresh = part(lines.where(F.col("partition_date").isin(dates)))
        fresh = fresh.repartition("partition_date").sortWithinPartitions("partition_date")
        publish_table(fresh, root, name, version)
        rows = spark.createDataFrame([(*m, version) for m in missing], f"{DATES}, version string")
        publish_table(rows.coalesce(1), root, f"{name}-dates", version)
        stored |= {m: version for m in missing}
    wanted: dict[str, list] = {}
    for date, state in current:
        wanted.setdefault(stored[date, state], []).append(date)
    if not wanted:
        return spark.createDataFrame([], schema)
    paths = [version_path(root, name, v) for v in sorted(wanted)]
    with_version = T.StructType([*schema.fields, T.StructField("v", T.StringType())])
    parts = spark.read.schema(with_version).option("basePath", f"{root.rstrip('/')}/{name}").parquet(*paths)
    keep = F.lit(False)
    for version, dates in sorted(wanted.items()):
        keep = keep | ((F.col("v") == version) & F.col("partition_date").isin(sorted(dates)))
    return parts.where(keep).drop("v")
