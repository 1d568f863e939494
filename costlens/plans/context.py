"""What every job needs before it runs: a UTC session, the tables and the period."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.period import Period
from costlens.session import use_utc
from costlens.sources.tables import TableSet

T = TypeVar("T")

# Session setting naming the report month (yyyy-MM) for monthly jobs.
PERIOD_CONF = "spark.costlens.period"


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    """The tables in ``tables_dir``, with the session pinned to UTC."""
    use_utc(spark)
    return TableSet(spark, tables_dir)


def latest_usage_period(lines: DataFrame, days: int = 183) -> Period:
    """The most recent calendar month in which any usage started.

    Lines reach the export after their usage, so partitions before a day hold
    no usage from that day on. The last ``days`` days of partitions nearly
    always hold the answer; where they don't, twice as many are read.
    """
    newest = lines.agg(F.max("partition_date")).first()[0]
    while newest is not None:
        first = newest - timedelta(days=days) if days < newest.toordinal() else None
        recent = lines if first is None else lines.where(F.col("partition_date") >= F.lit(first))
        latest = recent.agg(F.date_format(F.max("usage_start_time"), "yyyy-MM-dd")).first()[0]
        if latest is not None and (first is None or latest >= first.isoformat()):
            return Period.parse(latest[:7])
        if first is None:
            break
        days *= 2
    raise ValueError("the cost lines hold no usage to report on")


def report_period(spark: SparkSession, ts: TableSet, period: str | Period | None = None) -> Period:
    """The month to report on: the argument, else the session setting
    ``spark.costlens.period``, else the latest month with usage."""
    if isinstance(period, Period):
        return period
    if period:
        return Period.parse(period)
    configured = spark.conf.get(PERIOD_CONF, None)
    if configured:
        return Period.parse(configured)
    return latest_usage_period(ts.line_items())


def run_together(tasks: dict[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Run independent Spark actions from a few driver threads at once.

    Each task submits its own jobs; the scheduler interleaves their stages,
    so small jobs that would leave executors idle overlap. Results come back
    by name; the first failure is raised.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
