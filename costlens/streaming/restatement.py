"""Restate monthly history when late cost lines arrive.

Lines can reach the export weeks after their usage month, changing months
that were already reported. This stream watches the export folder; for
each micro-batch it finds the usage months the new lines belong to and
recomputes the attributed monthly history of only those months from the
whole export (reading partitions from the earliest affected month on, since
a late line may sit in any later partition). Each restated month is
published as the next numbered version of
``{root}/monthly_cost_history/month=<yyyy-MM>`` and readers take the newest
finished one. A replayed batch recomputes the
same months from the same export and publishes the same rows again; a
write cut short leaves a version without ``_SUCCESS``, which readers skip.
Months are UTC calendar months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.operators.history import monthly_cost_history
from costlens.operators.retro import attributed_lines, usage_month
from costlens.sources.tables import scan_env_registry, scan_line_items, scan_sku_categories
from costlens.session import pin, use_utc
from costlens.sources.versions import next_sequence_version, version_path
from costlens.streaming.export import line_item_stream

HISTORY = "monthly_cost_history"


def history_name(month: str) -> str:
    """Table name of one usage month's restated history."""
    return f"{HISTORY}/month={month}"


def restate_months(
    spark: SparkSession,
    months: list[str],
    lines_path: str,
    registry_path: str,
    skus_path: str,
) -> DataFrame:
    """month, env_owner, currency, cost for the given usage months, from the whole export."""
    earliest = min(date.fromisoformat(f"{m}-01") for m in months)
    lines = scan_line_items(spark, lines_path).where(F.col("partition_date") >= F.lit(earliest))
    attributed = attributed_lines(
        lines, scan_env_registry(spark, registry_path), scan_sku_categories(spark, skus_path), None
    ).where(usage_month().isin(months))
    return monthly_cost_history(attributed)


def start_history_restatement(
    spark: SparkSession,
    lines_path: str,
    registry_path: str,
    skus_path: str,
    root: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Publish a restated history for every usage month that new lines touch."""

    use_utc(spark)

    def restate(batch: DataFrame, batch_id: int) -> None:
        touched = (
            batch.where(F.col("cost") > 0)
            .select(F.date_format("usage_end_time", "yyyy-MM").alias("m"))
            .distinct()
            .where(F.col("m").isNotNull())
        )
        # One row per calendar month touched: a handful, never the lines.
        months = sorted(r["m"] for r in touched.collect())
        if not months:
            return
        restated = pin(restate_months(spark, months, lines_path, registry_path, skus_path))
        for m in months:
            version = next_sequence_version(spark, root, history_name(m))
            restated.where(F.col("month") == F.lit(m)).write.mode("errorifexists").parquet(
                version_path(root, history_name(m), version)
            )

    return (
        line_item_stream(spark, lines_path)
        .writeStream.foreachBatch(restate)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
