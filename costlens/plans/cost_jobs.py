"""Cost reports, each a job over a folder of tables.

Every job takes ``(spark, tables_dir)`` and an optional report month
(``yyyy-MM``); see :func:`costlens.plans.context.report_period` for the
default.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.period import Period
from costlens.operators import allocation, export, history, registry, retro, summary
from costlens.plans.context import report_period, tables
from costlens.session import shared_dir
from costlens.sources import reports
from costlens.sources.by_date import by_date
from costlens.sources.tables import COST_LINES, ENV_REGISTRY, SKU_CATEGORIES, input_fingerprint, write_flat_export
from costlens.sources.versions import new_version, version_path
from costlens.streaming import totals

# Session setting naming where reports are published.
REPORTS_CONF = "spark.costlens.reports.dir"


def _source_key(tables_dir: str) -> str:
    """A short stable key of a table folder, so snapshots of different
    sources never stand in for each other."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def reports_dir(spark: SparkSession) -> str:
    """``spark.costlens.reports.dir``, else ``costlens/reports`` in the shared folder."""
    configured = spark.conf.get(REPORTS_CONF, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/costlens/reports"


def retro_dataset(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Cost per usage timestamp, env and attribution since the lookback start, tax excluded."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    return retro.retro_dataset(ts.line_items(), ts.env_registry(), ts.sku_categories(), p)


def retro_internal_by_owner(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Three months of internal (non-SaaS) spend per owner."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    return retro.retro_internal_by_owner(ts.line_items(), ts.env_registry(), ts.sku_categories(), p)


def retro_internal_by_purpose(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Three months of internal spend per owner and purpose."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    return retro.retro_internal_by_purpose(ts.line_items(), ts.env_registry(), ts.sku_categories(), p)


def retro_saas_by_customer(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Three months of SaaS spend per owner and customer."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    return retro.retro_saas_by_customer(ts.line_items(), ts.env_registry(), ts.sku_categories(), p)


def cost_by_owner(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """One month's positive spend per ``used_by`` label value, highest first."""
    ts = tables(spark, tables_dir)
    return allocation.cost_by_owner(ts.line_items(), report_period(spark, ts, period))


def cost_by_env(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """One month's positive spend per env label and owner label, highest first."""
    ts = tables(spark, tables_dir)
    return allocation.cost_by_env(ts.line_items(), report_period(spark, ts, period))


def cost_by_service(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """One month's positive spend per service, invoices excluded."""
    ts = tables(spark, tables_dir)
    return allocation.cost_by_service(ts.line_items(), report_period(spark, ts, period))


def cost_by_labeled_service(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """As cost_by_service, over lines that carry an env label."""
    ts = tables(spark, tables_dir)
    return allocation.cost_by_labeled_service(ts.line_items(), report_period(spark, ts, period))


def label_coverage(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Per service: cost, env-labeled cost and the unlabeled difference."""
    ts = tables(spark, tables_dir)
    return allocation.label_coverage(ts.line_items(), report_period(spark, ts, period))


def distinct_env_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (env, used_by) pairing seen on a positive-cost line, all history.

    Pairs are stored by partition date, so a run reads only the lines of dates
    that changed since the one before.
    """
    lines = tables(spark, tables_dir).line_items()
    pairs = by_date(
        spark, lines, reports_dir(spark), f"env-owners-{_source_key(tables_dir)}",
        lambda dated: registry.distinct_env_owners(dated, "partition_date"),
    )
    return pairs.select("env", "owner").distinct()


def new_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Environments seen in the export that the registry does not list, with an owner."""
    return registry.new_environments(distinct_env_owners(spark, tables_dir), tables(spark, tables_dir).env_registry())


def sync_env_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry followed by the environments it was missing."""
    return registry.append_registry(tables(spark, tables_dir).env_registry(), new_environments(spark, tables_dir))


def registry_env_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry environments listed on more than one row, with their owners."""
    ts = tables(spark, tables_dir)
    return registry.registry_env_conflicts(ts.env_registry())


def flat_export(
    spark: SparkSession,
    tables_dir: str,
    lo: str | None = None,
    hi: str | None = None,
    first_partition: str | None = None,
    last_partition: str | None = None,
) -> DataFrame:
    """Flat 20-column export of lines exported in ``(lo, hi]`` (open bounds: all).

    ``first_partition`` and ``last_partition`` (``yyyy-MM-dd``, both included)
    keep the scan to those partitions of the export.
    """
    lines = tables(spark, tables_dir).line_items()
    if first_partition:
        lines = lines.where(F.col("partition_date") >= F.lit(first_partition).cast("date"))
    if last_partition:
        lines = lines.where(F.col("partition_date") <= F.lit(last_partition).cast("date"))
    return export.flat_export(lines, lo, hi)


def flat_export_files(spark: SparkSession, tables_dir: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Write the flat export as Parquet in folders by invoice month, as a new
    version under the reports folder, and return what was written."""
    flat = flat_export(spark, tables_dir, lo, hi)
    path = version_path(reports_dir(spark), f"flat-export-{_source_key(tables_dir)}", new_version())
    write_flat_export(flat, path, partition_by="invoice_month")
    return spark.read.schema(flat.schema).parquet(path).select(flat.columns)


def dated_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested export laid out in folders by partition date and sorted by
    usage time in them, so a monthly report reads that month's folders alone.

    Written once per state of the export. Lines are dealt out by date and time
    together: a date with most of the lines is written by several tasks.
    """
    ts = tables(spark, tables_dir)
    lines, order = ts.line_items(), ["partition_date", "usage_start_time"]
    state = input_fingerprint(spark, ts.path(COST_LINES))
    return reports.read_through(
        spark,
        reports_dir(spark),
        f"line-items-{_source_key(tables_dir)}-{state}",
        lambda: lines.repartitionByRange(*order).sortWithinPartitions(*order),
        schema=lines.schema,
        partition_by=["partition_date"],
    )


def _retro_sections(spark, tables_dir, period):
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    args = (ts.line_items(), ts.env_registry(), ts.sku_categories(), p)
    return ts, p, args


def summary_saas_by_customer(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Summary section: SaaS spend per owner and customer, with a total row."""
    _, p, args = _retro_sections(spark, tables_dir, period)
    return summary.report_totals(retro.retro_saas_by_customer(*args), ["env_owner", "env_customer"], retro.MONTH_COLUMNS)


def summary_internal_by_owner(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Summary section: internal spend per owner, with a total row."""
    _, p, args = _retro_sections(spark, tables_dir, period)
    return summary.report_totals(retro.retro_internal_by_owner(*args), ["env_owner"], retro.MONTH_COLUMNS)


def summary_internal_by_purpose(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Summary section: internal spend per owner and purpose, with a total row."""
    _, p, args = _retro_sections(spark, tables_dir, period)
    return summary.report_totals(
        retro.retro_internal_by_purpose(*args), ["env_owner", "env_purpose"], retro.MONTH_COLUMNS
    )


def summary_env_owner(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Summary section: env/owner spend above the materiality threshold, with a total row."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    material = summary.material_cost(allocation.cost_by_env(ts.line_items(), p))
    return summary.report_totals(material, ["env", "owner"], ["cost"], highest_first=True)


def owner_cost_share(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Each owner's share (percent, one decimal) of the material env/owner spend."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    return summary.owner_cost_share(summary.material_cost(allocation.cost_by_env(ts.line_items(), p)))


def cost_trend_series(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """section, env_owner, detail, month, currency, cost: the three retrospective
    sections as month-by-month series (``yyyy-MM``), zeros included."""
    _, p, args = _retro_sections(spark, tables_dir, period)
    sections = retro.retro_sections(*args)
    parts = []
    for name, _, dims in retro.SECTIONS:
        series = summary.cost_trend_series(sections[name], [*dims, "currency"], retro.MONTH_COLUMNS, p.retro_months)
        detail = F.col(dims[1]) if len(dims) > 1 else F.lit(None).cast("string")
        parts.append(series.select(F.lit(name).alias("section"), "env_owner", detail.alias("detail"), "month", "currency", "cost"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_back_env_report(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """Publish the month's env/owner report as text cells with decimal-comma
    amounts, read the delivered cells back and rebuild the summary section
    from them: env, owner, currency, cost above the threshold, then the total row."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    env_report = allocation.cost_by_env(ts.line_items(), p)
    root = reports_dir(spark)
    path = reports.publish_report(env_report, root, f"env_owner_cost-{p.label}", amounts=["cost"])
    delivered = reports.load_report_table(spark, path, ["env", "owner", "currency", "cost"], amounts=["cost"])
    return summary.report_totals(summary.material_cost(delivered), ["env", "owner"], ["cost"], highest_first=True)


def retro_snapshot(
    spark: SparkSession, tables_dir: str, period: str | Period | None = None, refresh: bool = False
) -> DataFrame:
    """The retrospective dataset, stored once per month and input state
    (sorted by usage time, so readers of a time range skip most row groups)
    and reused while its inputs are unchanged.

    The snapshot key holds the month, the table folder and a fingerprint of
    the export, registry and SKU files, so a file added later (late lines
    included) or an edited registry gives a new snapshot instead of a stale
    one. A new snapshot is merged from sums kept per partition date: of the
    lines, only dates with changed files are read again, and an edited
    registry or category costs no reading of lines at all.
    """
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    root, source = reports_dir(spark), _source_key(tables_dir)
    lines, reg, skus = ts.line_items(), ts.env_registry(), ts.sku_categories()
    state = input_fingerprint(spark, [ts.path(t) for t in (COST_LINES, ENV_REGISTRY, SKU_CATEGORIES)])

    def merged() -> DataFrame:
        recent = lines.where(F.col("partition_date") >= F.lit(p.lookback_start))
        costs = by_date(spark, recent, root, f"env-costs-{source}", retro.daily_env_costs)
        return retro.retro_facts_of(costs, reg, skus).orderBy("usage_time")

    schema = retro.retro_dataset(lines, reg, skus, p).schema
    return reports.read_through(spark, root, f"retro-{p.label}-{source}-{state}", merged, refresh, schema)


def monthly_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed spend without tax per usage month and owner, all history."""
    ts = tables(spark, tables_dir)
    attributed = retro.attributed_lines(ts.line_items(), ts.env_registry(), ts.sku_categories(), None)
    return history.monthly_cost_history(attributed)


def streamed_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As monthly_cost_history, from running totals: a run reads only the files
    that arrived since the one before."""
    ts = tables(spark, tables_dir)
    root = f"{reports_dir(spark)}/streams/{_source_key(tables_dir)}"
    totals.start_month_totals(spark, ts.path(COST_LINES), root, f"{root}/checkpoint").awaitTermination()
    attributed = retro.attribute(totals.read_month_costs(spark, root), ts.env_registry(), ts.sku_categories())
    return history.monthly_cost_history(attributed)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend by usage month and ingestion month, to size restatements."""
    ts = tables(spark, tables_dir)
    return history.late_arrival_report(ts.line_items())


def unlabeled_spend_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and service, the share of spend without an env label."""
    ts = tables(spark, tables_dir)
    return history.unlabeled_spend_by_project(ts.line_items())


def untagged_resource_spend(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """The month's spend on inventory resources that lack the env tag."""
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    return history.untagged_resource_spend(ts.line_items(), ts.resources(), p)


def monthly_summary(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """section, name, detail, month, currency, amount, is_total: the four summary
    sections of the month in one table.

    SaaS by customer, internal by owner and internal by purpose give one row
    per group, month and amount (``yyyy-MM``); the env/owner section gives
    the material rows of the report month. Each section ends with its total
    of rounded cells. The three retrospective sections share one
    aggregation of the cost export.
    """
    ts = tables(spark, tables_dir)
    p = report_period(spark, ts, period)
    lines = ts.line_items()
    sections = retro.retro_sections(lines, ts.env_registry(), ts.sku_categories(), p)
    parts = []
    for name, _, dims in retro.SECTIONS:
        totalled = summary.report_totals(sections[name], dims, retro.MONTH_COLUMNS)
        series = summary.cost_trend_series(totalled, [*dims, "currency", "is_total"], retro.MONTH_COLUMNS, p.retro_months)
        detail = F.col(dims[1]) if len(dims) > 1 else F.lit(None).cast("string")
        parts.append(
            series.select(
                F.lit(name).alias("section"),
                F.col("env_owner").alias("name"),
                detail.alias("detail"),
                "month",
                "currency",
                F.col("cost").alias("amount"),
                "is_total",
            )
        )
    env = summary.report_totals(summary.material_cost(allocation.cost_by_env(lines, p)), ["env", "owner"], ["cost"], highest_first=True)
    parts.append(
        env.select(
            F.lit("env_owner").alias("section"),
            F.col("env").alias("name"),
            F.col("owner").alias("detail"),
            F.lit(p.cm).alias("month"),
            "currency",
            F.col("cost").alias("amount"),
            "is_total",
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def monthly_summary_text(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """The monthly summary as a reader sees it: amounts with thousands
    separators, totals with one decimal."""
    return summary.as_display_text(monthly_summary(spark, tables_dir, period), ["amount"])


def owner_share_text(spark: SparkSession, tables_dir: str, period: str | Period | None = None) -> DataFrame:
    """owner, currency, cost, share: as owner_cost_share, with amounts and
    percentages as text."""
    shares = owner_cost_share(spark, tables_dir, period)
    return shares.select("owner", "currency", F.format_number("cost", 2).alias("cost"), summary.share_text().alias("share"))


def new_environments_text_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As new_environments, but an environment counts as listed when its name
    occurs inside any registry cell, the way a text search over the printed
    registry finds it (so ``dev`` is hidden by ``dev2``)."""
    return registry.new_environments(
        distinct_env_owners(spark, tables_dir), tables(spark, tables_dir).env_registry(), match=registry.MATCH_SUBSTRING
    )


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross charges, refunds and net per invoice month, account and currency."""
    ts = tables(spark, tables_dir)
    return history.invoice_totals(ts.line_items())
