"""Incremental flat export and registry sync.

New export files are picked up by a file stream whose checkpoint records
which files were processed, so a rerun exports only lines that arrived
since the last one and a restarted run never ships a line twice. Both
queries run with ``availableNow``: process what is there, then stop, which
suits a scheduled job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costlens import schemas
from costlens.operators.export import flatten_line_items
from costlens.operators.registry import append_registry, env_owner_pairs, new_environments
from costlens.session import pin
from costlens.sources.tables import scan_env_registry
from costlens.sources.versions import is_file, latest_version, next_sequence_version, version_path


def line_item_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``source_path`` as a stream, declared schema. The
    path may also name a single file."""
    if is_file(spark, source_path):
        source_path = f"{source_path[:-1]}[{source_path[-1]}]"  # a stream takes a single file only by a pattern
    reader = spark.readStream.schema(schemas.LINE_ITEMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def start_incremental_export(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    used_by_from_env: bool = False,
) -> StreamingQuery:
    """Append the flat export of newly arrived export files to ``sink_path``."""
    flat = flatten_line_items(line_item_stream(spark, source_path), used_by_from_env)
    return (
        flat.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each Arrow batch without its repeated rows."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def unseen_env_owners(lines: DataFrame) -> DataFrame:
    """env, owner: of a stream of lines, the pairs that no earlier line had.

    The stream's state remembers every pair. Repeats are thinned out before
    the shuffle, so an environment with most of the lines is no hot key.
    """
    pairs = env_owner_pairs(lines)
    return pairs.mapInArrow(_distinct_in_batch, pairs.schema).dropDuplicates(["env", "owner"])


def start_registry_sync(
    spark: SparkSession,
    source_path: str,
    registry_path: str,
    registry_root: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Keep a versioned registry up to date from newly arrived files.

    A micro-batch passes on only pairs of environment and owner that the stream
    hasn't seen before; without any, no registry is read. Otherwise the
    environments that the current registry lacks are added and published as a
    new version under ``{registry_root}/env_registry``, numbered in sequence so
    the newest never depends on a clock. The base registry at
    ``registry_path`` is read until the first version exists. The merge only
    inserts, so a replayed batch finds nothing new; a write cut short leaves a
    version without ``_SUCCESS``, which readers skip, and the retry writes a
    fresh one.
    """

    def sync(unseen: DataFrame, batch_id: int) -> None:
        unseen = pin(unseen)
        if unseen.isEmpty():
            return
        current = latest_version(spark, registry_root, "env_registry")
        registry = (
            spark.read.schema(schemas.ENV_REGISTRY).parquet(current)
            if current
            else scan_env_registry(spark, registry_path)
        )
        new = new_environments(unseen, registry)
        if new.isEmpty():
            return
        target = version_path(registry_root, "env_registry", next_sequence_version(spark, registry_root, "env_registry"))
        append_registry(registry, new).write.mode("errorifexists").parquet(target)

    return (
        unseen_env_owners(line_item_stream(spark, source_path))
        .writeStream.foreachBatch(sync)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
