"""Money columns.

Costs are summed as ``DECIMAL(24,12)`` so a total never depends on the order
partitions arrive in, and are cast to ``DOUBLE`` only at the end of a
report. Report cells may come back as text with a decimal comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.schemas import MONEY


def money(c: str | Column) -> Column:
    """A cost column as ``DECIMAL(24,12)``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY)


def as_amount(c: str | Column) -> Column:
    """A summed money column as the ``DOUBLE`` a report carries."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def parse_amount(c: str | Column) -> Column:
    """Text cell to amount: ``12,5`` is 12.5; empty or unparsable text is null.

    Only a decimal comma is understood, so ``1,234.5`` is null rather than a
    wrong number.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.trim(col), ",", ".").try_cast(MONEY)


def format_amount(c: str | Column, decimal_comma: bool = True) -> Column:
    """Amount to text cell, with a decimal comma when asked (no grouping).
    All decimals are kept but for zeros at the end."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col.cast(MONEY).cast("string"), r"\.?0*$", "")
    return F.regexp_replace(text, r"\.", ",") if decimal_comma else text
