"""Monthly cost totals that keep up with arriving files.

The running totals lie in the stream's state: a batch adds its lines to them and
passes on only the totals that changed. Late lines count in the month of their
usage however late they are, so there is no watermark; the state has a row per
month, environment, SKU and currency. Owners and categories are looked up when
totals are read, so an edited registry also holds for months long past.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.operators.retro import env_costs
from costlens.session import use_utc
from costlens.sources.reports import publish_table
from costlens.sources.versions import finished_versions, version_path
from costlens.streaming.export import line_item_stream

TOTALS = "month_totals"
KEYS = ["usage_time", "env", "sku", "currency"]
# Batches after which all totals are written as one table again.
MERGE_EVERY = 100
MERGED = "merged"


def month_costs(lines: DataFrame) -> DataFrame:
    """``env_costs`` summed by month; ``usage_time`` is the first of the month."""
    month = F.date_trunc("month", "usage_time")
    return env_costs(lines).withColumn("usage_time", month).groupBy(*KEYS).agg(F.sum("cost").alias("cost"))


def start_month_totals(
    spark: SparkSession, source_path: str, root: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Add newly arrived lines to the totals under ``{root}/month_totals``.

    Each batch writes the totals it changed as a version of its own. A replayed
    batch writes the same totals again, which readers take once.
    """
    use_utc(spark)

    def write(changed: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        publish_table(changed.withColumn("batch", F.lit(batch_id).cast("long")), root, TOTALS, version)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merged = read_month_costs(spark, root).withColumn("batch", F.lit(batch_id).cast("long"))
            publish_table(merged.coalesce(8), root, TOTALS, f"{version}-{MERGED}")

    return (
        month_costs(line_item_stream(spark, source_path, max_files_per_trigger))
        .writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_month_costs(spark: SparkSession, root: str) -> DataFrame:
    """The newest total of each month, environment, SKU and currency, as
    ``attribute`` takes them. Without any batch there is no table to read."""
    paths = []
    for version in finished_versions(spark, root, TOTALS):
        paths.append(version_path(root, TOTALS, version))
        if version.endswith(MERGED):
            break
    newest = F.max_by("cost", "batch").alias("cost")
    return spark.read.parquet(*paths).groupBy(*KEYS).agg(newest)
