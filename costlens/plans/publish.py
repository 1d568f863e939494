"""Publish the month's report set as text-cell tables, one version per run.

This is the monthly delivery: allocation by owner and by environment, label
coverage, the three retrospectives and the synced environment registry, each
written as a CSV table of text cells (amounts with a decimal comma when
asked) under one shared version id. Once every report is written, a small
manifest (``monthly_reports-<yyyy-MM>``: report, path) is published; a
reader that wants a consistent set reads the newest manifest, so a run that
failed half way is never mixed with an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.functions.period import Period
from costlens.operators import allocation, retro
from costlens.plans.context import report_period, run_together, tables
from costlens.plans.cost_jobs import reports_dir, sync_env_registry
from costlens.sources.reports import publish_report, publish_table
from costlens.sources.versions import latest_version, new_version

# Amount columns of each published report.
REPORT_AMOUNTS = {
    "cost_by_owner": ["cost"],
    "cost_by_env": ["cost"],
    "label_coverage": ["cost", "labeled_cost", "diff"],
    "retro_internal_by_owner": retro.MONTH_COLUMNS,
    "retro_internal_by_purpose": retro.MONTH_COLUMNS,
    "retro_saas_by_customer": retro.MONTH_COLUMNS,
    "env_registry": [],
}


def publish_monthly_reports(
    spark: SparkSession,
    tables_dir: str,
    period: str | Period | None = None,
    decimal_comma: bool = True,
) -> dict[str, str]:
    """Publish every monthly report; returns report name -> published path.

    The three retrospectives share one aggregation of the cost export;
    the reports are written concurrently.
    """
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    lines, reg, skus = ts.line_items(), ts.env_registry(), ts.sku_categories()
    sections = retro.retro_sections(lines, reg, skus, p)
    frames = {
        "cost_by_owner": allocation.cost_by_owner(lines, p),
        "cost_by_env": allocation.cost_by_env(lines, p),
        "label_coverage": allocation.label_coverage(lines, p),
        "retro_internal_by_owner": sections["internal_by_owner"].orderBy("env_owner"),
        "retro_internal_by_purpose": sections["internal_by_purpose"].orderBy("env_owner", "env_purpose"),
        "retro_saas_by_customer": sections["saas_by_customer"].orderBy("env_owner", "env_customer"),
        "env_registry": sync_env_registry(spark, tables_dir),
    }
    version = new_version()
    root = reports_dir(spark)
    paths = run_together(
        {
            name: (
                lambda name=name, df=df: publish_report(
                    df, root, f"{name}-{p.label}", REPORT_AMOUNTS[name], decimal_comma, version
                )
            )
            for name, df in frames.items()
        }
    )
    # One row per report: a handful of names and paths.
    manifest = spark.createDataFrame(sorted(paths.items()), "report string, path string")
    publish_table(manifest, root, f"monthly_reports-{p.label}", version)
    return paths


def monthly_reports(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Publish the month's report set and return its manifest: report, path."""
    paths = publish_monthly_reports(spark, tables_dir, period)
    return spark.createDataFrame(sorted(paths.items()), "report string, path string")


def read_monthly_manifest(spark: SparkSession, root: str, period: str | Period) -> dict[str, str] | None:
    """Report name -> path of the newest complete monthly set, or None."""
    label = period.label if isinstance(period, Period) else Period.parse(period).label
    current = latest_version(spark, root, f"monthly_reports-{label}")
    if current is None:
        return None
    return {r["report"]: r["path"] for r in spark.read.parquet(current).collect()}
