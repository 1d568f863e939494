"""Cost retrospectives: spend attributed to environments, owners, purposes
and customers, month by month.

A cost line is attributed through its ``env`` label to the environment
registry (owner, customer, purpose) and through its SKU description to a
cost category. Unattributed values become sentinels that stay visible in
the reports: ``*`` for a line without an env label, ``?`` for an unknown
owner, customer or purpose and ``UNKNOWN`` for an unmapped SKU. The
registry row keyed ``*`` therefore owns all spend that has no env label.

The retrospective reads partitions from the first day of the month two
months before the report month, with no upper bound, so late lines still
count in their usage month; months come from ``usage_end_time``. Amounts of
different currencies are never added.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.joins import DEFAULT_BROADCAST_ROWS, lookup
from costlens.functions.labels import ENV, label_values, label_values_or_null_sql
from costlens.functions.money import as_amount, money
from costlens.functions.period import LATEST_PERIOD_SQL, Period

# Sentinels written for unattributed spend.
NO_ENV = "*"
UNKNOWN = "?"
NO_CATEGORY = "UNKNOWN"
# Category left out of retrospectives, and the purpose that marks SaaS spend.
TAX_CATEGORY = "Tax"
SAAS_PURPOSE = "saas"

# Columns of a three-month report, oldest month first.
MONTH_COLUMNS = ["bpm", "pm", "cm"]

RETRO_KEYS = ["usage_time", "env", "env_owner", "env_customer", "env_purpose", "sku", "category", "currency"]


def env_costs(lines: DataFrame, since: date | None = None) -> DataFrame:
    """partition_date, usage_time, env, sku, currency, cost (DECIMAL): positive-cost
    lines from partition ``since`` on, one row per env value. A line with the
    env label twice counts twice."""
    kept = lines.where(F.col("cost") > 0)
    if since is not None:
        kept = kept.where(F.col("partition_date") >= F.lit(since))
    return kept.select(
        "partition_date",
        F.col("usage_end_time").alias("usage_time"),
        F.explode_outer(label_values(ENV)).alias("env_label"),
        F.col("sku.description").alias("sku"),
        "currency",
        money("cost").alias("cost"),
    ).withColumn("env", F.coalesce(F.col("env_label"), F.lit(NO_ENV))).drop("env_label")


def daily_env_costs(lines: DataFrame) -> DataFrame:
    """``env_costs`` summed within each partition date. Neither registry nor
    categories go into the sums, so both may change later."""
    keys = ["partition_date", "usage_time", "env", "sku", "currency"]
    return env_costs(lines).groupBy(*keys).agg(F.sum("cost").alias("cost"))


def attribute(
    costs: DataFrame, registry: DataFrame, skus: DataFrame, max_lookup_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``env_costs``, or sums of them, with owner, customer, purpose and category.

    A registry or SKU key listed twice multiplies cost, as plain join
    semantics say; ``registry_env_conflicts`` lists such registry keys.
    """
    envs = registry.select(
        "env",
        F.col("owner").alias("env_owner"),
        F.col("customer").alias("env_customer"),
        F.col("purpose").alias("env_purpose"),
    ).where(F.col("env").isNotNull())
    cats = skus.select("sku", "category").where(F.col("sku").isNotNull())
    joined = costs.join(lookup(envs, max_lookup_rows), "env", "left").join(
        lookup(cats, max_lookup_rows), "sku", "left"
    )
    return joined.select(
        "usage_time",
        "env",
        F.coalesce("env_owner", F.lit(UNKNOWN)).alias("env_owner"),
        F.coalesce("env_customer", F.lit(UNKNOWN)).alias("env_customer"),
        F.coalesce("env_purpose", F.lit(UNKNOWN)).alias("env_purpose"),
        "sku",
        F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"),
        "currency",
        "cost",
    )


def attributed_lines(
    lines: DataFrame,
    registry: DataFrame,
    skus: DataFrame,
    since: date | None,
    max_lookup_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Positive-cost lines from ``since`` on, one row per env value, attributed.

    Columns: usage_time, env, env_owner, env_customer, env_purpose, sku,
    category, currency, cost (DECIMAL).
    """
    return attribute(env_costs(lines, since), registry, skus, max_lookup_rows)


def retro_fact(attributed: DataFrame) -> DataFrame:
    """Attributed cost summed per usage timestamp and attribution keys."""
    return attributed.groupBy(*RETRO_KEYS).agg(as_amount(F.sum("cost")).alias("cost"))


def exclude_tax(df: DataFrame) -> DataFrame:
    """Drop the ``Tax`` category; unmapped SKUs (``UNKNOWN``) stay."""
    return df.where(F.col("category") != F.lit(TAX_CATEGORY))


def split_saas(df: DataFrame, saas: bool) -> DataFrame:
    """SaaS spend (purpose exactly ``saas``) or the internal rest, ``?`` included."""
    is_saas = F.col("env_purpose") == F.lit(SAAS_PURPOSE)
    return df.where(is_saas if saas else ~is_saas)


def usage_month(ts: str = "usage_time"):
    """``yyyy-MM`` of a UTC timestamp."""
    return F.date_format(F.col(ts), "yyyy-MM")


def monthly_pivot(
    df: DataFrame,
    months: Sequence[str],
    dims: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Cost per ``dims`` with one column per listed month, gaps filled with 0.

    Month ``months[i]`` (``yyyy-MM``) becomes column ``names[i]`` (default:
    the month itself). Rows outside ``months`` are dropped first, so a group
    with no spend in any listed month is absent rather than all zeros. One
    conditional sum per month keeps this to a single aggregation (one
    shuffle), partially aggregated before the exchange.
    """
    months = list(months)
    names = list(names) if names is not None else months
    month = usage_month()
    zero = F.lit(0).cast("decimal(24,12)")
    cells = [
        as_amount(F.coalesce(F.sum(F.when(month == F.lit(m), F.col("cost"))), zero)).alias(n)
        for m, n in zip(months, names)
    ]
    return df.where(month.isin(months)).groupBy(*dims).agg(*cells)


def retro_dataset(lines: DataFrame, registry: DataFrame, skus: DataFrame, period: Period) -> DataFrame:
    """The retrospective fact for ``period`` without tax."""
    return retro_facts_of(env_costs(lines, period.lookback_start), registry, skus)


def retro_facts_of(costs: DataFrame, registry: DataFrame, skus: DataFrame) -> DataFrame:
    """The retrospective fact without tax, from ``env_costs`` or sums of them."""
    return exclude_tax(retro_fact(attribute(costs, registry, skus)))


def retro_report(
    lines: DataFrame,
    registry: DataFrame,
    skus: DataFrame,
    period: Period,
    dims: Sequence[str],
    saas: bool,
) -> DataFrame:
    """Three-month pivot of SaaS or internal spend by ``dims``, in key order.

    The month columns are ``bpm``, ``pm`` and ``cm`` (oldest first), so the
    schema does not change with the period. Summing straight to months
    gives the same totals as summing per timestamp first, with one
    aggregation instead of two.
    """
    attributed = attributed_lines(lines, registry, skus, period.lookback_start)
    kept = split_saas(exclude_tax(attributed), saas)
    keys = [*dims, "currency"]
    return monthly_pivot(kept, period.retro_months, keys, MONTH_COLUMNS).orderBy(*keys)


# The three retrospective sections: name, SaaS or internal spend, dimensions.
SECTIONS = [
    ("internal_by_owner", False, ["env_owner"]),
    ("internal_by_purpose", False, ["env_owner", "env_purpose"]),
    ("saas_by_customer", True, ["env_owner", "env_customer"]),
]


def retro_sections(lines: DataFrame, registry: DataFrame, skus: DataFrame, period: Period) -> dict[str, DataFrame]:
    """All three retrospective pivots from one pass over the cost export.

    Spend is first summed per SaaS flag, owner, purpose, customer and month
    (one scan, one shuffle); each section re-aggregates that small table, so
    Spark reuses the first exchange instead of scanning three times.
    """
    kept = exclude_tax(attributed_lines(lines, registry, skus, period.lookback_start))
    month = usage_month()
    base = (
        kept.where(month.isin(period.retro_months))
        .groupBy(
            (F.col("env_purpose") == F.lit(SAAS_PURPOSE)).alias("saas"),
            "env_owner",
            "env_purpose",
            "env_customer",
            "currency",
            month.alias("month"),
        )
        .agg(F.sum("cost").alias("cost"))
    )
    zero = F.lit(0).cast("decimal(24,12)")
    out = {}
    for name, saas, dims in SECTIONS:
        # The section flag goes inside the sums, and groups of the other
        # section are dropped only after aggregating: a filter on the shared
        # table would be pushed below its aggregate and defeat the reuse.
        mine = F.col("saas") == F.lit(saas)
        cells = [
            as_amount(F.coalesce(F.sum(F.when(mine & (F.col("month") == F.lit(m)), F.col("cost"))), zero)).alias(n)
            for m, n in zip(period.retro_months, MONTH_COLUMNS)
        ]
        rows = F.count(F.when(mine, F.lit(1))).alias("_rows")
        out[name] = base.groupBy(*dims, "currency").agg(*cells, rows).where(F.col("_rows") > 0).drop("_rows")
    return out


def retro_internal_by_owner(lines, registry, skus, period: Period) -> DataFrame:
    """Internal (non-SaaS) spend per owner: env_owner, currency, bpm, pm, cm."""
    return retro_report(lines, registry, skus, period, ["env_owner"], saas=False)


def retro_internal_by_purpose(lines, registry, skus, period: Period) -> DataFrame:
    """Internal spend per owner and purpose: env_owner, env_purpose, currency, bpm, pm, cm."""
    return retro_report(lines, registry, skus, period, ["env_owner", "env_purpose"], saas=False)


def retro_saas_by_customer(lines, registry, skus, period: Period) -> DataFrame:
    """SaaS spend per owner and customer: env_owner, env_customer, currency, bpm, pm, cm."""
    return retro_report(lines, registry, skus, period, ["env_owner", "env_customer"], saas=True)


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# month the jobs report on by default: the latest month with usage.

_ATTRIBUTED_SQL = (
    "WITH "
    + LATEST_PERIOD_SQL
    + f""",
lines AS (
    SELECT b.usage_end_time, b.sku.description AS sku, b.currency, CAST(b.cost AS DECIMAL(24,12)) AS cost,
           unnest({label_values_or_null_sql('env')}) AS env_label
    FROM billing_lines b, period
    WHERE b.partition_date >= period.bpm_start AND b.cost > 0
),
attributed AS (
    SELECT l.usage_end_time AT TIME ZONE 'UTC' AS usage_time,
           strftime(l.usage_end_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
           coalesce(l.env_label, '*') AS env,
           coalesce(r.owner, '?') AS env_owner,
           coalesce(r.customer, '?') AS env_customer,
           coalesce(r.purpose, '?') AS env_purpose,
           l.sku,
           coalesce(c.category, 'UNKNOWN') AS category,
           l.currency,
           l.cost
    FROM lines l
    LEFT JOIN env_registry r ON r.env = coalesce(l.env_label, '*')
    LEFT JOIN sku_categories c ON c.sku = l.sku
)"""
)

RETRO_DATASET_SQL = (
    _ATTRIBUTED_SQL
    + """
SELECT usage_time, env, env_owner, env_customer, env_purpose, sku, category, currency,
       CAST(sum(cost) AS DOUBLE) AS cost
FROM attributed WHERE category <> 'Tax'
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""
)


def _retro_pivot_sql(dims: list[str], saas: bool) -> str:
    keys = ", ".join([*dims, "currency"])
    purpose = "env_purpose = 'saas'" if saas else "env_purpose <> 'saas'"
    cells = ",\n       ".join(
        f"CAST(coalesce(sum(a.cost) FILTER (WHERE a.month = period.{m}), 0) AS DOUBLE) AS {m}"
        for m in MONTH_COLUMNS
    )
    return (
        _ATTRIBUTED_SQL
        + f"""
SELECT {keys},
       {cells}
FROM attributed a, period
WHERE a.category <> 'Tax' AND {purpose} AND a.month IN (period.bpm, period.pm, period.cm)
GROUP BY {keys}
"""
    )


RETRO_INTERNAL_BY_OWNER_SQL = _retro_pivot_sql(["env_owner"], saas=False)
RETRO_INTERNAL_BY_PURPOSE_SQL = _retro_pivot_sql(["env_owner", "env_purpose"], saas=False)
RETRO_SAAS_BY_CUSTOMER_SQL = _retro_pivot_sql(["env_owner", "env_customer"], saas=True)
