"""Validated ingest of an inventory dump (nodes and successor edges)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators.inventory import dangling_edges, inventory_summary
from costlens.sources.tables import scan_resource_edges, scan_resources


class DuplicateNodeError(ValueError):
    """The dump lists a node id more than once."""


@dataclass(frozen=True)
class Inventory:
    """A checked inventory.

    ``edges`` holds the edge rows whose two ends are nodes; ``set_aside``
    lists the distinct edges with a missing end (and how many copies), and
    ``summary`` counts nodes, untagged nodes, nodes without an account and
    outgoing edge rows per node kind.
    """

    nodes: DataFrame
    edges: DataFrame
    set_aside: DataFrame
    summary: DataFrame


def check_unique_nodes(nodes: DataFrame) -> None:
    """Raise :class:`DuplicateNodeError` when a node id repeats."""
    repeated = nodes.groupBy("node_id").count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        sample = [r["node_id"] for r in repeated.select("node_id").take(5)]
        raise DuplicateNodeError(f"inventory dump repeats node ids, e.g. {sample}")


def load_inventory(spark: SparkSession, nodes_path: str, edges_path: str, fmt: str = "parquet") -> Inventory:
    """Read nodes and edges with declared schemas and check them.

    A dump whose node ids repeat is rejected; edges with a missing end are
    set aside rather than dropped silently. ``fmt`` is ``parquet`` or
    ``json`` (JSON Lines dumps).
    """
    nodes = scan_resources(spark, nodes_path, fmt)
    edges = scan_resource_edges(spark, edges_path, fmt)
    check_unique_nodes(nodes)
    ids = nodes.select("node_id")
    kept = edges.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi"
    ).select("src", "dst")
    return Inventory(
        nodes=nodes,
        edges=kept,
        set_aside=dangling_edges(nodes, edges),
        summary=inventory_summary(nodes, edges),
    )
