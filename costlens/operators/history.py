"""Whole-history views of the cost export.

These read every partition: month-by-month spend per owner, how much spend
arrives after its usage month (and so restates reports already sent), how
much of each project's spend carries no env label, and what untagged
inventory resources cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.labels import ENV, label_count, label_values_sql
from costlens.functions.money import as_amount, money
from costlens.functions.period import LATEST_PERIOD_SQL, Period
from costlens.functions.tags import env_tag_missing, project_name
from costlens.operators.allocation import in_month, positive_cost
from costlens.operators.retro import exclude_tax, usage_month


def monthly_cost_history(attributed: DataFrame) -> DataFrame:
    """month, env_owner, currency, cost: attributed spend without tax per usage month,
    over every month present."""
    kept = exclude_tax(attributed)
    return kept.groupBy(usage_month().alias("month"), "env_owner", "currency").agg(as_amount(F.sum("cost")).alias("cost"))


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """usage_month, partition_month, months_late, currency, lines, cost.

    Positive-cost lines by the month their usage ended and the month they
    were ingested; ``months_late > 0`` is spend that reached the export
    after its usage month was over.
    """
    rows = positive_cost(lines).select(
        F.date_format("usage_end_time", "yyyy-MM").alias("usage_month"),
        F.date_format("partition_date", "yyyy-MM").alias("partition_month"),
        (
            (F.year("partition_date") * 12 + F.month("partition_date"))
            - (F.year("usage_end_time") * 12 + F.month("usage_end_time"))
        ).alias("months_late"),
        "currency",
        money("cost").alias("cost"),
    )
    return rows.groupBy("usage_month", "partition_month", "months_late", "currency").agg(
        F.count(F.lit(1)).alias("lines"), as_amount(F.sum("cost")).alias("cost")
    )


def unlabeled_spend_by_project(lines: DataFrame) -> DataFrame:
    """project, service, currency, cost, unlabeled_cost, unlabeled_share over all history.

    Unlabeled spend is that of positive-cost lines without any env label;
    account-level lines have a null project.
    """
    rows = positive_cost(lines).select(
        F.col("project.name").alias("project"),
        F.col("service.description").alias("service"),
        "currency",
        money("cost").alias("cost"),
        (label_count(ENV) == 0).alias("unlabeled"),
    )
    out = rows.groupBy("project", "service", "currency").agg(
        F.sum("cost").alias("cost"),
        F.coalesce(F.sum(F.when(F.col("unlabeled"), F.col("cost"))), F.lit(0).cast("decimal(24,12)")).alias("unlabeled_cost"),
    )
    return out.select(
        "project",
        "service",
        "currency",
        as_amount("cost").alias("cost"),
        as_amount("unlabeled_cost").alias("unlabeled_cost"),
        F.try_divide(as_amount("unlabeled_cost"), as_amount("cost")).alias("unlabeled_share"),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """invoice_month, billing_account_id, currency, lines, gross, refunds, net.

    Every line counts here, by the month of the invoice it belongs to:
    ``gross`` sums positive costs (what the other reports use), ``refunds``
    the negative ones, ``net`` both. Amounts stay in their own currency.
    """
    rows = lines.select(
        F.col("invoice.month").alias("invoice_month"),
        "billing_account_id",
        "currency",
        money("cost").alias("cost"),
    )
    zero = F.lit(0).cast("decimal(24,12)")
    out = rows.groupBy("invoice_month", "billing_account_id", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("cost") > 0, F.col("cost"))), zero).alias("gross"),
        F.coalesce(F.sum(F.when(F.col("cost") < 0, F.col("cost"))), zero).alias("refunds"),
        F.coalesce(F.sum("cost"), zero).alias("net"),
    )
    return out.select(
        "invoice_month",
        "billing_account_id",
        "currency",
        "lines",
        as_amount("gross").alias("gross"),
        as_amount("refunds").alias("refunds"),
        as_amount("net").alias("net"),
    )


def untagged_resource_spend(lines: DataFrame, nodes: DataFrame, period: Period) -> DataFrame:
    """node_id, kind, name, project, currency, cost: the month's positive spend on
    inventory resources that lack the env tag.

    Spend is first summed per resource path, so a resource with millions of
    lines is one row when it meets the inventory; the join then pairs one
    row per resource on each side.
    """
    spend = (
        positive_cost(in_month(lines, period))
        .where(F.col("resource.name").isNotNull())
        .groupBy(F.col("resource.name").alias("resource_id"), "currency")
        .agg(F.sum(money("cost")).alias("cost"))
    )
    untagged = nodes.where(env_tag_missing()).select(
        "node_id",
        F.try_element_at(F.col("kinds"), F.lit(1)).alias("kind"),
        F.col("reported.id").alias("resource_id"),
        F.col("reported.name").alias("name"),
        project_name().alias("project"),
    )
    return untagged.join(spend, "resource_id").select(
        "node_id", "kind", "name", "project", "currency", as_amount("cost").alias("cost")
    )


# Reference SQL (DuckDB dialect, tables as views under their names).

MONTHLY_COST_HISTORY_SQL = f"""
WITH lines AS (
    SELECT usage_end_time, sku.description AS sku, currency, CAST(cost AS DECIMAL(24,12)) AS cost,
           unnest(CASE WHEN len(list_filter(labels, lambda x: x.key = 'env')) > 0
                       THEN {label_values_sql('env')} ELSE [NULL::VARCHAR] END) AS env_label
    FROM billing_lines WHERE cost > 0
)
SELECT strftime(l.usage_end_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
       coalesce(r.owner, '?') AS env_owner, l.currency,
       CAST(sum(l.cost) AS DOUBLE) AS cost
FROM lines l
LEFT JOIN env_registry r ON r.env = coalesce(l.env_label, '*')
LEFT JOIN sku_categories c ON c.sku = l.sku
WHERE coalesce(c.category, 'UNKNOWN') <> 'Tax'
GROUP BY 1, 2, 3
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT strftime(usage_end_time AT TIME ZONE 'UTC', '%Y-%m') AS usage_month,
       strftime(partition_date, '%Y-%m') AS partition_month,
       CAST((year(partition_date) * 12 + month(partition_date))
            - (year(usage_end_time AT TIME ZONE 'UTC') * 12 + month(usage_end_time AT TIME ZONE 'UTC')) AS INTEGER)
           AS months_late, currency,
       count(*) AS lines,
       CAST(sum(CAST(cost AS DECIMAL(24,12))) AS DOUBLE) AS cost
FROM billing_lines WHERE cost > 0
GROUP BY 1, 2, 3, 4
"""

UNLABELED_SPEND_BY_PROJECT_SQL = """
WITH t AS (
    SELECT project.name AS project, service.description AS service, currency,
           sum(CAST(cost AS DECIMAL(24,12))) AS cost,
           coalesce(sum(CAST(cost AS DECIMAL(24,12))) FILTER (
               WHERE coalesce(len(list_filter(labels, lambda x: x.key = 'env')), 0) = 0), 0) AS unlabeled_cost
    FROM billing_lines WHERE cost > 0
    GROUP BY 1, 2, 3
)
SELECT project, service, currency, CAST(cost AS DOUBLE) AS cost, CAST(unlabeled_cost AS DOUBLE) AS unlabeled_cost,
       CAST(unlabeled_cost AS DOUBLE) / CAST(cost AS DOUBLE) AS unlabeled_share
FROM t
"""

UNTAGGED_RESOURCE_SPEND_SQL = (
    "WITH "
    + LATEST_PERIOD_SQL
    + """,
spend AS (
    SELECT resource.name AS resource_id, currency, sum(CAST(cost AS DECIMAL(24,12))) AS cost
    FROM billing_lines b, period
    WHERE b.partition_date >= period.cm_start AND b.partition_date < period.nm_start
      AND b.cost > 0 AND b.resource.name IS NOT NULL
    GROUP BY 1, 2
)
SELECT r.node_id, r.kinds[1] AS kind, r.reported.name AS name,
       r.ancestors.account.reported.name AS project, s.currency, CAST(s.cost AS DOUBLE) AS cost
FROM resources r JOIN spend s ON s.resource_id = r.reported.id
WHERE r.reported.tags['env'] IS NULL
"""
)

INVOICE_TOTALS_SQL = """
SELECT invoice.month AS invoice_month, billing_account_id, currency, count(*) AS lines,
       CAST(coalesce(sum(CAST(cost AS DECIMAL(24,12))) FILTER (WHERE cost > 0), 0) AS DOUBLE) AS gross,
       CAST(coalesce(sum(CAST(cost AS DECIMAL(24,12))) FILTER (WHERE cost < 0), 0) AS DOUBLE) AS refunds,
       CAST(coalesce(sum(CAST(cost AS DECIMAL(24,12))), 0) AS DOUBLE) AS net
FROM billing_lines
GROUP BY 1, 2, 3
"""
