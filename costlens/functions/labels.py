"""Label lookups on the repeated ``labels`` record of a cost line.

A line carries ``labels`` as ``array<struct<key, value>>``. A key may be
repeated with different values, a value may be null, and the whole array
may be null or empty. Lookups filter the array first and only then unnest,
so a line that lacks the key is never lost by an outer unnest, and a
repeated key multiplies the line exactly as a lateral join would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label keys the reports read.
ENV = "env"
USED_BY = "used_by"
CLIENT = "client"
PURPOSE = "purpose"


def label_values(key: str, labels: str | Column = "labels") -> Column:
    """All values of label ``key`` on the line (exact, case-sensitive key).

    Null when ``labels`` is null; an empty array when the key is absent.
    """
    arr = F.col(labels) if isinstance(labels, str) else labels
    return F.transform(F.filter(arr, lambda lab: lab["key"] == F.lit(key)), lambda lab: lab["value"])


def label_count(key: str, labels: str | Column = "labels") -> Column:
    """How many times label ``key`` occurs on the line (0 for null labels).

    The size is taken of a never-null array, so the answer does not depend
    on how the session sizes a null array (-1 or null).
    """
    return F.size(F.coalesce(label_values(key, labels), F.array().cast("array<string>")))


def label_inner(df: DataFrame, key: str, out: str, labels: str = "labels") -> DataFrame:
    """One row per value of label ``key``; lines without the key vanish.

    A value may be null: the key still matches, as with ``UNNEST`` joined on
    the key.
    """
    return df.withColumn(out, F.explode(label_values(key, labels)))


def label_outer(df: DataFrame, key: str, out: str, labels: str = "labels") -> DataFrame:
    """As :func:`label_inner`, but a line without the key stays once, with null."""
    return df.withColumn(out, F.explode_outer(label_values(key, labels)))


def label_values_sql(key: str) -> str:
    """DuckDB expression: the list of values of label ``key``."""
    return f"list_transform(list_filter(labels, lambda x: x.key = '{key}'), lambda x: x.value)"


def label_values_or_null_sql(key: str) -> str:
    """DuckDB expression: the values of label ``key``, or ``[NULL]`` when the
    line lacks it, so that unnesting keeps the line once."""
    return (
        f"CASE WHEN len(list_filter(labels, lambda x: x.key = '{key}')) > 0 "
        f"THEN {label_values_sql(key)} ELSE [NULL::VARCHAR] END"
    )
