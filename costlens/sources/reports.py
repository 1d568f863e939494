r"""Publishing reports and reading them back as text cells.

A published report is a CSV table of text cells with one header row, under
a new version folder (see :mod:`costlens.sources.versions`). Amounts may be
written with a decimal comma, as a spreadsheet in such a locale shows them;
reading back converts ``12,5`` to 12.5 and leaves unparsable cells null.
The CSV options keep a round trip lossless: null is written as ``\N`` so
that ``''`` stays apart from it, spaces are not trimmed and timestamps keep
their microseconds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.money import as_amount, format_amount, parse_amount
from costlens.sources.versions import latest_version, new_version, version_path

_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def _one_line(cell: Column) -> Column:
    """Text with backslashes and line breaks escaped, so a row is one line."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        cell = F.replace(cell, F.lit(plain), F.lit(escaped))
    return cell


def _restored(cell: Column) -> Column:
    """The text that ``_one_line`` escaped."""
    parts = F.split(cell, r"\\\\", -1)  # at escaped backslashes
    breaks = lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(parts, breaks), "\\")


def publish_report(
    df: DataFrame,
    root: str,
    name: str,
    amounts: Sequence[str] = (),
    decimal_comma: bool = True,
    version: str | None = None,
) -> str:
    """Write ``df`` as text cells under a new version of ``name``; returns its path.

    Columns listed in ``amounts`` are written as decimal numbers, with a
    decimal comma when asked.
    """
    path = version_path(root, name, version or new_version())
    cells = df.select(
        *[
            format_amount(c, decimal_comma).alias(c) if c in amounts else _one_line(F.col(c).cast("string")).alias(c)
            for c in df.columns
        ]
    )
    cells.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return path


def publish_table(
    df: DataFrame, root: str, name: str, version: str | None = None, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` as Parquet under a new version of ``name``, in folders by the
    columns ``partition_by``; returns its path."""
    path = version_path(root, name, version or new_version())
    df.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    return path


def load_report_table(
    spark: SparkSession, path: str, columns: Sequence[str], amounts: Sequence[str] = ()
) -> DataFrame:
    """Read a published report back as text cells, converting ``amounts``
    to numbers (DOUBLE). An empty report gives no rows."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    cells = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
    return cells.select(
        *[as_amount(parse_amount(c)).alias(c) if c in amounts else _restored(F.col(c)).alias(c) for c in columns]
    )


def read_through(
    spark: SparkSession,
    root: str,
    name: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Reuse the newest finished snapshot of ``name``, or build and store one.

    Snapshots are keyed by ``name`` and by the schema of what ``build``
    returns, so a snapshot of another shape is never served. ``build`` is not
    called for a stored snapshot if that ``schema`` is given. ``refresh``
    always builds a new snapshot; older ones are kept.
    """
    frame = None if schema else build()
    schema = schema or frame.schema
    key = f"{name}-{hashlib.sha1(schema.json().encode('utf-8')).hexdigest()[:10]}"
    current = None if refresh else latest_version(spark, root, key)
    if current is None:
        current = publish_table(frame or build(), root, key, partition_by=partition_by)
    return spark.read.schema(schema).parquet(current).select(schema.names)
