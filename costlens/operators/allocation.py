"""One month's spend by owner label, by environment label and by service.

These reports read the month through ``partition_date`` (the ingestion
clock), keep positive costs only and take the owner straight from the
``used_by`` label, unlike the retrospectives, which take it from the
registry. A label repeated on a line counts the line once per value.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.labels import ENV, USED_BY, label_count, label_values, label_values_sql, label_values_or_null_sql
from costlens.functions.money import as_amount, money
from costlens.functions.period import LATEST_PERIOD_SQL, Period
from costlens.operators.retro import UNKNOWN

# Service whose lines (taxes, adjustments) the service reports leave out.
INVOICE_SERVICE = "Invoice"


def in_month(lines: DataFrame, period: Period) -> DataFrame:
    """Lines ingested during the month: ``start <= partition_date < next start``."""
    return in_partitions(lines, period.start, period.next_start)


def in_partitions(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Lines ingested on ``start <= partition_date < end`` (prunes partitions)."""
    d = F.col("partition_date")
    return lines.where((d >= F.lit(start)) & (d < F.lit(end)))


def positive_cost(lines: DataFrame) -> DataFrame:
    """Zero, negative and null costs never enter a sum."""
    return lines.where(F.col("cost") > 0)


def without_invoice(lines: DataFrame) -> DataFrame:
    """Drop the ``Invoice`` service; a null service is dropped as well."""
    return lines.where(F.col("service.description") != F.lit(INVOICE_SERVICE))


def by_cost_desc(df: DataFrame, *keys: str) -> DataFrame:
    """Highest cost first; ties broken by the keys so the order is stable."""
    return df.orderBy(F.col("cost").desc(), *[F.col(k).asc_nulls_first() for k in keys])


def cost_by_owner(lines: DataFrame, period: Period) -> DataFrame:
    """owner, currency, cost: spend per ``used_by`` value; lines without it are left out."""
    month = positive_cost(in_month(lines, period))
    rows = month.select(F.explode(label_values(USED_BY)).alias("owner"), "currency", money("cost").alias("cost"))
    out = rows.groupBy("owner", "currency").agg(as_amount(F.sum("cost")).alias("cost"))
    return by_cost_desc(out, "owner", "currency")


def cost_by_env(lines: DataFrame, period: Period) -> DataFrame:
    """env, owner, currency, cost: spend per env value and ``used_by`` value (``?`` if none)."""
    month = positive_cost(in_month(lines, period))
    rows = month.select(
        F.explode(label_values(ENV)).alias("env"),
        F.col("labels"),
        "currency",
        money("cost").alias("cost"),
    ).select(
        "env",
        F.explode_outer(label_values(USED_BY)).alias("owner_label"),
        "currency",
        "cost",
    )
    out = (
        rows.withColumn("owner", F.coalesce("owner_label", F.lit(UNKNOWN)))
        .groupBy("env", "owner", "currency")
        .agg(as_amount(F.sum("cost")).alias("cost"))
    )
    return by_cost_desc(out, "env", "owner", "currency")


def cost_by_service(lines: DataFrame, period: Period) -> DataFrame:
    """service, currency, cost: spend per service, ``Invoice`` excluded."""
    month = without_invoice(positive_cost(in_month(lines, period)))
    out = month.groupBy(F.col("service.description").alias("service"), "currency").agg(
        as_amount(F.sum(money("cost"))).alias("cost")
    )
    return by_cost_desc(out, "service", "currency")


def cost_by_labeled_service(lines: DataFrame, period: Period) -> DataFrame:
    """service, currency, cost: as :func:`cost_by_service` over lines carrying an env label,
    each counted once per env value."""
    month = without_invoice(positive_cost(in_month(lines, period)))
    rows = month.select(
        F.col("service.description").alias("service"),
        F.explode(label_values(ENV)).alias("env"),
        "currency",
        money("cost").alias("cost"),
    )
    out = rows.groupBy("service", "currency").agg(as_amount(F.sum("cost")).alias("cost"))
    return by_cost_desc(out, "service", "currency")


def label_coverage(lines: DataFrame, period: Period) -> DataFrame:
    """service, currency, cost, labeled_cost, diff: how much of each service's spend
    carries an env label.

    One scan and one aggregation: a line with ``n`` env values adds
    ``cost * n`` to the labeled cost, exactly what joining the per-service
    total with the per-service labeled total would give. ``labeled_cost`` is
    null for a service with no labeled line, and ``diff`` is then the cost.
    """
    month = without_invoice(positive_cost(in_month(lines, period)))
    rows = month.select(
        F.col("service.description").alias("service"),
        "currency",
        money("cost").alias("cost"),
        label_count(ENV).alias("n_env"),
    )
    labeled = F.when(F.col("n_env") > 0, F.col("cost") * F.col("n_env"))
    out = rows.groupBy("service", "currency").agg(
        F.sum("cost").alias("cost"),
        F.sum(labeled).alias("labeled_cost"),
    )
    out = out.select(
        "service",
        "currency",
        as_amount("cost").alias("cost"),
        as_amount("labeled_cost").alias("labeled_cost"),
        as_amount(F.col("cost") - F.coalesce(F.col("labeled_cost"), F.lit(0))).alias("diff"),
    )
    return by_cost_desc(out, "service", "currency")


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# month the jobs report on by default: the latest month with usage.

_MONTH_LINES_SQL = (
    "WITH "
    + LATEST_PERIOD_SQL
    + """,
month_lines AS (
    SELECT b.* FROM billing_lines b, period
    WHERE b.partition_date >= period.cm_start AND b.partition_date < period.nm_start AND b.cost > 0
)"""
)

COST_BY_OWNER_SQL = (
    _MONTH_LINES_SQL
    + f""",
owners AS (SELECT currency, cost, unnest({label_values_sql('used_by')}) AS owner FROM month_lines)
SELECT owner, currency, CAST(sum(CAST(cost AS DECIMAL(24,12))) AS DOUBLE) AS cost
FROM owners GROUP BY owner, currency
"""
)

COST_BY_ENV_SQL = (
    _MONTH_LINES_SQL
    + f""",
envs AS (SELECT labels, currency, cost, unnest({label_values_sql('env')}) AS env FROM month_lines),
pairs AS (SELECT env, currency, cost, unnest({label_values_or_null_sql('used_by')}) AS owner FROM envs)
SELECT env, coalesce(owner, '?') AS owner, currency, CAST(sum(CAST(cost AS DECIMAL(24,12))) AS DOUBLE) AS cost
FROM pairs GROUP BY 1, 2, 3
"""
)

COST_BY_SERVICE_SQL = (
    _MONTH_LINES_SQL
    + """
SELECT service.description AS service, currency, CAST(sum(CAST(cost AS DECIMAL(24,12))) AS DOUBLE) AS cost
FROM month_lines WHERE service.description <> 'Invoice'
GROUP BY 1, 2
"""
)

COST_BY_LABELED_SERVICE_SQL = (
    _MONTH_LINES_SQL
    + f""",
envs AS (
    SELECT service.description AS service, currency, cost, unnest({label_values_sql('env')}) AS env
    FROM month_lines WHERE service.description <> 'Invoice'
)
SELECT service, currency, CAST(sum(CAST(cost AS DECIMAL(24,12))) AS DOUBLE) AS cost FROM envs GROUP BY 1, 2
"""
)

LABEL_COVERAGE_SQL = (
    _MONTH_LINES_SQL
    + f""",
total AS (
    SELECT service.description AS service, currency, sum(CAST(cost AS DECIMAL(24,12))) AS cost
    FROM month_lines WHERE service.description <> 'Invoice' GROUP BY 1, 2
),
envs AS (
    SELECT service.description AS service, currency, cost, unnest({label_values_sql('env')}) AS env
    FROM month_lines WHERE service.description <> 'Invoice'
),
labeled AS (SELECT service, currency, sum(CAST(cost AS DECIMAL(24,12))) AS cost FROM envs GROUP BY 1, 2)
SELECT t.service, t.currency,
       CAST(t.cost AS DOUBLE) AS cost,
       CAST(l.cost AS DOUBLE) AS labeled_cost,
       CAST(t.cost - coalesce(l.cost, 0) AS DOUBLE) AS diff
FROM total t LEFT JOIN labeled l ON l.service IS NOT DISTINCT FROM t.service AND l.currency IS NOT DISTINCT FROM t.currency
"""
)
