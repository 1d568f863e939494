"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.session import pin


def _large_star(e: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest node of its
    closed neighbourhood.

    Each directed copy of an edge emits at most one pair, so the output is
    never larger than the input; repeats are removed by the small-star step.
    The smallest neighbours are written out before the join: a side that is
    read from storage lets adaptive execution split the partition of a hub,
    which it cannot while the side is an aggregate on the join key.
    """
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = pin(sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("m").alias("a"), F.col("v").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    low = pin(e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m")))
    moved = e.join(low, e["b"] == low["u"]).select(F.col("a").alias("x"), "m")
    kept = low.select(F.col("u").alias("x"), "m")
    both = moved.unionByName(kept).where(F.col("x") != F.col("m"))
    return both.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Every node has at most one smaller neighbour, and that one has none."""
    two_parents = e.groupBy("b").agg(F.count(F.lit(1)).alias("parents")).where(F.col("parents") > 1)
    centres = e.select(F.col("a").alias("n")).distinct()
    leaves = e.select(F.col("b").alias("n")).distinct()
    broken = two_parents.select(F.col("b").alias("n")).unionByName(centres.join(leaves, "n", "left_semi"))
    return broken.isEmpty()


def component_of(edges: DataFrame) -> DataFrame:
    """node, component: for each node that has an edge to another node, the
    smallest node of its connected component.

    ``edges`` has two columns of one ordered type; direction, repeats and
    self loops don't matter. Alternating large-star and small-star
    contractions (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) turn each component into a star around its smallest node
    in a logarithmic number of rounds, without ever gathering a component
    in one task. Each round is a reliable checkpoint.
    """
    x, y = edges.columns
    e = edges.where(F.col(x) != F.col(y))
    e = pin(e.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct())
    while not _is_star_forest(e):
        e = pin(_small_star(pin(_large_star(e))))
    return e.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        e.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
