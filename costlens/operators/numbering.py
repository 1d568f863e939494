"""Consecutive numbering within groups, without one task per group.

``row_number()`` over a window partitioned by a group key sends every row of
a group to one task; a group that holds a third of the data then runs on a
single core and may not fit its memory. Here rows are range-partitioned on
the group and order keys instead, numbered inside each range partition,
and shifted by the number of rows of the same group that fall in earlier
partitions. Only a table of (partition, group, count) rows, bounded by the
partition count times the groups present, is ever gathered, and it is
broadcast only when a bounded count proves it small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.joins import lookup
from costlens.session import pin


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group, following ``order``.

    Rows that tie on every order key get their numbers in arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    # Pin the partition ids: both the local numbers and the per-partition
    # counts must see the same range split.
    ranged = pin(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order))
    )
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        (F.sum("_rows").over(before) - F.col("_rows")).alias("_offset"),
    )
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols
    ]
    joined = local.join(lookup(offsets), reduce(lambda x, y: x & y, cond), "left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset", "_o_part", *[f"_o_{g}" for g in group_cols]
    )
