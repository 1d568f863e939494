"""One numbered digest of every untagged-resource finding, for alerts.

Findings of each kind are projected to a headline (the first column: the
name, or the id of a forwarding rule) and a JSON text of the remaining
columns, then numbered 1..n within the kind in headline order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.numbering import number_within

DIGEST_COLUMNS = ["kind", "ordinal", "headline", "details"]


def to_digest_rows(kind: str, findings: DataFrame) -> DataFrame:
    """kind, headline, details for one kind's findings table."""
    first, *rest = findings.columns
    details = F.to_json(F.struct(*rest), {"ignoreNullFields": "false"}) if rest else F.lit("{}")
    return findings.select(
        F.lit(kind).alias("kind"), F.col(first).cast("string").alias("headline"), details.alias("details")
    )


def union_findings(findings: dict[str, DataFrame]) -> DataFrame | None:
    """All kinds' digest rows in one table; None when no kind is present."""
    parts = [to_digest_rows(kind, df) for kind, df in findings.items()]
    if not parts:
        return None
    return reduce(lambda x, y: x.unionByName(y), parts)


def number_findings(rows: DataFrame) -> DataFrame:
    """kind, ordinal, headline, details: ordinals follow headline order
    (nulls last), with details breaking ties so reruns agree."""
    numbered = number_within(
        rows,
        ["kind"],
        [F.col("headline").asc_nulls_last(), F.col("details").asc_nulls_last()],
        out="ordinal",
    )
    return numbered.select(*DIGEST_COLUMNS)
