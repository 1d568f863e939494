"""The monthly summary: report sections with totals, trends and owner shares.

A section's amounts are rounded to cents and its ``Total`` row adds the
rounded amounts, so the total always equals the sum of the figures shown.
The env/owner section keeps only rows above a materiality threshold, and
the owner shares are computed over those rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.money import as_amount, money
from costlens.session import pin

# Label of the total row and the cost a row must exceed to be material.
TOTAL_LABEL = "Total"
MATERIAL_THRESHOLD = 10


def material_cost(df: DataFrame, threshold: float = MATERIAL_THRESHOLD) -> DataFrame:
    """Rows whose cost is strictly above ``threshold``."""
    return df.where(F.col("cost") > F.lit(threshold))


def report_totals(
    df: DataFrame, dims: Sequence[str], measures: Sequence[str], highest_first: bool = False
) -> DataFrame:
    """Amounts rounded to 2 places (half even) plus a ``Total`` row for each
    currency.

    ``df`` has one row for each value of dims and currency.
    Columns: dims, currency, measures, is_total. A total row carries ``Total``
    in the first dimension, nulls in the others and the sum of the rounded
    amounts; an empty section has none. Totals come last, other rows by their
    dimensions or, with ``highest_first``, by their first amount.
    """
    dims, measures = list(dims), list(measures)
    rounded = df.select(*dims, "currency", *[F.bround(money(m), 2).alias(m) for m in measures])
    sums = [as_amount(F.sum(m)).alias(m) for m in measures]
    # The rows and their totals come from one pass over the section.
    both = rounded.groupingSets([[*dims, "currency"], ["currency"]], *dims, "currency")
    rows = both.agg(*sums, (F.grouping(dims[0]) == 1).alias("is_total"))
    label = F.when(F.col("is_total"), F.lit(TOTAL_LABEL)).otherwise(F.col(dims[0]))
    order = [F.col(measures[0]).desc()] * highest_first + [F.col(c) for c in (*dims, "currency")]
    return rows.withColumn(dims[0], label).select(*dims, "currency", *measures, "is_total").orderBy("is_total", *order)


def as_display_text(section: DataFrame, measures: Sequence[str]) -> DataFrame:
    """A totalled section as the text a reader sees: cells with 2 decimals,
    the total row with thousands separators and 1 decimal."""
    shown = []
    for c in section.columns:
        if c in measures:
            shown.append(
                F.when(F.col("is_total"), F.format_number(F.col(c), 1))
                .otherwise(F.format_number(F.col(c), 2))
                .alias(c)
            )
        else:
            shown.append(F.col(c))
    return section.select(*shown)


def share_text(share_pct: str = "share_pct"):
    """A share as percent text with one decimal, e.g. ``12.5%``."""
    return F.concat(F.format_number(F.col(share_pct), 1), F.lit("%"))


def owner_cost_share(material: DataFrame) -> DataFrame:
    """owner, currency, cost, share_pct: each owner's part of the material
    spend in that currency.

    The per-owner sums (one row per owner and currency) are pinned with a
    reliable checkpoint, so the totals read them instead of scanning the
    lines a second time.
    """
    by_owner = pin(material.groupBy("owner", "currency").agg(F.sum(money("cost")).alias("cost")))
    totals = by_owner.groupBy(F.col("currency").alias("of")).agg(F.sum("cost").alias("total"))
    share = F.try_divide((F.col("cost") * 100).cast("double"), F.col("total").cast("double"))
    return by_owner.join(totals, F.col("currency").eqNullSafe(F.col("of"))).select(
        "owner", "currency", as_amount("cost").alias("cost"), F.round(share, 1).alias("share_pct")
    )


def cost_trend_series(
    pivot: DataFrame, dims: Sequence[str], columns: Sequence[str], labels: Sequence[str] | None = None
) -> DataFrame:
    """dims, month, cost: a pivot report as one month-by-month series per
    group. Month column ``columns[i]`` is reported as ``labels[i]``."""
    series = pivot.unpivot(list(dims), list(columns), "month", "cost")
    if labels is None:
        return series
    mapping = F.create_map(*[F.lit(x) for pair in zip(columns, labels) for x in pair])
    return series.withColumn("month", mapping[F.col("month")])


# Reference SQL (DuckDB dialect) for the summary sections of the default
# report month, built on the reference SQL of the underlying reports.


def totals_sql(base_sql: str, dims: list[str], measures: list[str]) -> str:
    """Rows of ``base_sql`` rounded to cents (half even), then a Total row."""
    rounded = ", ".join(f"round_even(CAST({m} AS DECIMAL(24,12)), 2) AS {m}" for m in measures)
    body_cols = ", ".join(dims + ["currency"] + [f"CAST({m} AS DOUBLE) AS {m}" for m in measures])
    total_dims = ", ".join(["'Total' AS " + dims[0]] + [f"NULL::VARCHAR AS {d}" for d in dims[1:]] + ["currency"])
    total_cols = ", ".join(f"CAST(coalesce(sum({m}), 0) AS DOUBLE) AS {m}" for m in measures)
    return f"""
WITH base AS ({base_sql}),
rounded AS (SELECT {", ".join(dims)}, currency, {rounded} FROM base)
SELECT {body_cols}, false AS is_total FROM rounded
UNION ALL
SELECT {total_dims}, {total_cols}, true AS is_total FROM rounded GROUP BY currency
"""


def material_sql(base_sql: str, threshold: float = MATERIAL_THRESHOLD) -> str:
    """Rows of ``base_sql`` whose cost is above ``threshold``."""
    return f"SELECT * FROM ({base_sql}) WHERE cost > {threshold}"


def owner_share_sql(material: str) -> str:
    """Each owner's percent share of the material rows' total."""
    return f"""
WITH m AS ({material}),
by_owner AS (SELECT owner, currency, sum(CAST(cost AS DECIMAL(24,12))) AS cost FROM m GROUP BY 1, 2),
total AS (SELECT currency, sum(cost) AS total FROM by_owner GROUP BY 1)
SELECT owner, b.currency, CAST(cost AS DOUBLE) AS cost,
       round(CAST(cost * 100 AS DOUBLE) / CAST(total AS DOUBLE), 1) AS share_pct
FROM by_owner b JOIN total t ON t.currency IS NOT DISTINCT FROM b.currency
"""


def _summary_constants():
    from costlens.operators.allocation import COST_BY_ENV_SQL
    from costlens.operators.retro import (
        MONTH_COLUMNS,
        RETRO_INTERNAL_BY_OWNER_SQL,
        RETRO_INTERNAL_BY_PURPOSE_SQL,
        RETRO_SAAS_BY_CUSTOMER_SQL,
    )

    material = material_sql(COST_BY_ENV_SQL)
    return (
        totals_sql(material, ["env", "owner"], ["cost"]),
        owner_share_sql(material),
        totals_sql(RETRO_INTERNAL_BY_OWNER_SQL, ["env_owner"], MONTH_COLUMNS),
        totals_sql(RETRO_INTERNAL_BY_PURPOSE_SQL, ["env_owner", "env_purpose"], MONTH_COLUMNS),
        totals_sql(RETRO_SAAS_BY_CUSTOMER_SQL, ["env_owner", "env_customer"], MONTH_COLUMNS),
    )


(
    SUMMARY_ENV_OWNER_SQL,
    OWNER_COST_SHARE_SQL,
    SUMMARY_INTERNAL_BY_OWNER_SQL,
    SUMMARY_INTERNAL_BY_PURPOSE_SQL,
    SUMMARY_SAAS_BY_CUSTOMER_SQL,
) = _summary_constants()


def _monthly_summary_sql() -> str:
    from costlens.functions.period import LATEST_PERIOD_SQL

    sections = [
        ("saas_by_customer", SUMMARY_SAAS_BY_CUSTOMER_SQL, "env_customer"),
        ("internal_by_owner", SUMMARY_INTERNAL_BY_OWNER_SQL, None),
        ("internal_by_purpose", SUMMARY_INTERNAL_BY_PURPOSE_SQL, "env_purpose"),
    ]
    ctes = [LATEST_PERIOD_SQL] + [f"{name} AS ({sql})" for name, sql, _ in sections]
    ctes.append(f"env_owner AS ({SUMMARY_ENV_OWNER_SQL})")
    selects = []
    for name, _, detail in sections:
        for m in ("bpm", "pm", "cm"):
            det = detail if detail else "NULL::VARCHAR"
            selects.append(
                f"SELECT '{name}' AS section, s.env_owner AS name, {'s.' + det if detail else det} AS detail, "
                f"period.{m} AS month, s.currency, s.{m} AS amount, s.is_total FROM {name} s, period"
            )
    selects.append(
        "SELECT 'env_owner', s.env, s.owner, period.cm, s.currency, s.cost, s.is_total FROM env_owner s, period"
    )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


# Reference SQL of the one-table monthly summary.
MONTHLY_SUMMARY_SQL = _monthly_summary_sql()
