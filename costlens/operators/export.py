"""Flat export of the nested cost lines for a range of export times.

The range is half open, ``lo < export_time <= hi``, so consecutive ranges
neither overlap nor leave a gap, and a scheduled export never ships a line
twice. Each of the labels ``env``, ``client``, ``purpose`` and ``used_by``
becomes a nullable column; a line whose label is repeated appears once per
combination of values, as four lateral outer joins would give.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.labels import CLIENT, ENV, PURPOSE, USED_BY, label_values, label_values_or_null_sql

EXPORT_COLUMNS = [
    "billing_account_id",
    "resource_name",
    "service_description",
    "sku_description",
    "usage_start_time",
    "usage_end_time",
    "project_name",
    "env",
    "client",
    "purpose",
    "used_by",
    "location",
    "region",
    "export_time",
    "cost",
    "currency",
    "usage_amount",
    "usage_unit",
    "invoice_month",
    "seller_name",
]


def _bound(value: datetime | str) -> datetime:
    """A range bound as a datetime; malformed text raises instead of turning
    into a null that would silently empty the export. Naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def in_export_range(lines: DataFrame, lo: datetime | str | None, hi: datetime | str | None) -> DataFrame:
    """Keep ``lo < export_time <= hi``; a missing bound is open."""
    t = F.col("export_time")
    if lo is not None:
        lines = lines.where(t > F.lit(_bound(lo)))
    if hi is not None:
        lines = lines.where(t <= F.lit(_bound(hi)))
    return lines


def flatten_line_items(lines: DataFrame, used_by_from_env: bool = False) -> DataFrame:
    """The 20 flat export columns.

    With ``used_by_from_env`` the ``used_by`` column repeats the env value, as
    some legacy exports did; rows still multiply by the ``used_by`` values.
    """
    df = lines
    for key in (ENV, CLIENT, PURPOSE, USED_BY):
        df = df.withColumn(key, F.explode_outer(label_values(key)))
    if used_by_from_env:
        df = df.withColumn(USED_BY, F.col(ENV))
    return df.select(
        "billing_account_id",
        F.col("resource.name").alias("resource_name"),
        F.col("service.description").alias("service_description"),
        F.col("sku.description").alias("sku_description"),
        "usage_start_time",
        "usage_end_time",
        F.col("project.name").alias("project_name"),
        "env",
        "client",
        "purpose",
        "used_by",
        F.col("location.location").alias("location"),
        F.col("location.region").alias("region"),
        "export_time",
        "cost",
        "currency",
        F.col("usage.amount").alias("usage_amount"),
        F.col("usage.unit").alias("usage_unit"),
        F.col("invoice.month").alias("invoice_month"),
        "seller_name",
    )


def flat_export(
    lines: DataFrame,
    lo: datetime | str | None = None,
    hi: datetime | str | None = None,
    used_by_from_env: bool = False,
) -> DataFrame:
    """Lines exported in ``(lo, hi]``, flattened; no cost filter."""
    return flatten_line_items(in_export_range(lines, lo, hi), used_by_from_env)


# Reference SQL (DuckDB dialect) for the export of every line (open range).
FLAT_EXPORT_SQL = f"""
WITH e AS (SELECT *, unnest({label_values_or_null_sql('env')}) AS env FROM billing_lines),
     c AS (SELECT *, unnest({label_values_or_null_sql('client')}) AS client FROM e),
     p AS (SELECT *, unnest({label_values_or_null_sql('purpose')}) AS purpose FROM c),
     u AS (SELECT *, unnest({label_values_or_null_sql('used_by')}) AS used_by FROM p)
SELECT billing_account_id,
       resource.name AS resource_name,
       service.description AS service_description,
       sku.description AS sku_description,
       usage_start_time AT TIME ZONE 'UTC' AS usage_start_time,
       usage_end_time AT TIME ZONE 'UTC' AS usage_end_time,
       project.name AS project_name,
       env, client, purpose, used_by,
       location.location AS location,
       location.region AS region,
       export_time AT TIME ZONE 'UTC' AS export_time,
       cost, currency,
       usage.amount AS usage_amount,
       usage.unit AS usage_unit,
       invoice.month AS invoice_month,
       seller_name
FROM u
"""
