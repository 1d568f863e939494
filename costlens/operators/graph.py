"""Graph analyses over the inventory's successor edges.

All three run as rounds of joins over DataFrames: each round is one
breadth-first step (or one star contraction), and the Spark driver only decides
whether another round is needed. Every round's result is written as a
reliable checkpoint in ``spark.checkpoint.dir``, so the plan of round ``k``
does not grow with ``k`` and a lost executor recomputes at most one round.
Edges that every round follows are stored in buckets by their source, so a
round shuffles only the nodes it starts from.

Only edges whose two ends are inventory nodes take part, and repeated edges
count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.tags import FORWARDING_RULE, env_tag, env_tag_usable, has_kind
from costlens.operators.components import component_of
from costlens.operators.inventory import present_edges
from costlens.session import pin, pin_by


def _pin(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint and read it back."""
    return pin(df)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), parts)


# Rounds after which the visited set is merged into one checkpoint, so a deep
# graph's anti-join reads a few tables instead of one per round.
MERGE_VISITED_EVERY = 8


def _add_visited(visited: list[DataFrame], reached: DataFrame) -> list[DataFrame]:
    visited = visited + [reached]
    if len(visited) >= MERGE_VISITED_EVERY:
        visited = [_pin(_union_all(visited))]
    return visited


def resource_reachability(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """rule_id, node_id, hops: every node reachable from each forwarding rule
    by a directed path of one or more edges, at its shortest hop count.

    Breadth first: round ``k`` extends the pairs first reached in round
    ``k - 1`` by one edge and keeps the pairs never reached before. A rule
    reaches itself only through a cycle.
    """
    hop = pin_by(present_edges(nodes, edges), "src")
    rules = nodes.where(has_kind(FORWARDING_RULE)).select(F.col("node_id").alias("rule_id"))

    def step(frontier: DataFrame, key: str) -> DataFrame:
        return (
            frontier.join(hop, frontier[key] == hop["src"])
            .select("rule_id", F.col("dst").alias("node_id"))
            .distinct()
        )

    frontier = _pin(step(rules, "rule_id"))
    parts = [frontier.withColumn("hops", F.lit(1))]
    visited = [frontier]
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        reached = step(frontier, "node_id").join(_union_all(visited), ["rule_id", "node_id"], "left_anti")
        frontier = _pin(reached)
        visited = _add_visited(visited, frontier)
        parts.append(frontier.withColumn("hops", F.lit(hops)))
    return _union_all(parts).select("rule_id", "node_id", F.col("hops").cast("int").alias("hops"))


def resource_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node_id, component_id, component_size: weakly connected components.

    A component is named by its smallest node id; isolated nodes form
    components of one. Sizes are written out before they meet the nodes, so
    adaptive execution can split the partition of a giant component.
    """
    linked = component_of(present_edges(nodes, edges).select("src", "dst"))
    labeled = _pin(
        nodes.select("node_id").distinct()
        .join(linked.withColumnRenamed("node", "node_id"), "node_id", "left")
        .select("node_id", F.coalesce("component", "node_id").alias("component_id"))
    )
    sizes = _pin(labeled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")))
    return labeled.join(sizes, "component_id").select("node_id", "component_id", "component_size")


def env_tag_propagation(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node_id, inferred_env, hops: an environment for each untagged node
    that a tagged node leads to, taken from the nearest tagged nodes.

    A node is tagged when its ``env`` tag holds a value other than ``''``.
    Breadth first from all tagged nodes at once: a node first reached in
    round ``k`` is ``k`` hops from its nearest tagged nodes, and the smallest
    env among them is the smallest env carried by the nodes of round
    ``k - 1`` that point to it, so one value per node is enough to carry.
    """
    hop = pin_by(present_edges(nodes, edges), "src")
    tagged = nodes.where(env_tag_usable()).select("node_id", env_tag().alias("env"))
    frontier = _pin(tagged)
    visited = [frontier.select("node_id")]
    parts = []
    hops = 0
    while True:
        hops += 1
        reached = (
            frontier.join(hop, frontier["node_id"] == hop["src"])
            .select(F.col("dst").alias("node_id"), "env")
            .join(_union_all(visited), "node_id", "left_anti")
            .groupBy("node_id")
            .agg(F.min("env").alias("env"))
        )
        frontier = _pin(reached)
        if frontier.isEmpty():
            break
        visited = _add_visited(visited, frontier.select("node_id"))
        parts.append(frontier.withColumn("hops", F.lit(hops)))
    if not parts:
        parts = [frontier.withColumn("hops", F.lit(hops))]
    return _union_all(parts).select(
        "node_id", F.col("env").alias("inferred_env"), F.col("hops").cast("int").alias("hops")
    )


# Reference SQL (DuckDB dialect, tables as views under their names). These
# recursive queries enumerate paths and only suit small test tables; the
# DataFrame versions above are the ones that scale.

_PRESENT_EDGES_SQL = """
hop AS (
    SELECT DISTINCT e.src, e.dst FROM resource_edges e
    WHERE e.src IN (SELECT node_id FROM resources) AND e.dst IN (SELECT node_id FROM resources)
)"""

RESOURCE_REACHABILITY_SQL = (
    "WITH RECURSIVE"
    + _PRESENT_EDGES_SQL
    + """,
walk(rule_id, node_id, hops) AS (
    SELECT r.node_id, hop.dst, 1
    FROM resources r JOIN hop ON hop.src = r.node_id
    WHERE list_contains(r.kinds, 'gcp_forwarding_rule')
    UNION
    SELECT w.rule_id, hop.dst, w.hops + 1
    FROM walk w JOIN hop ON hop.src = w.node_id
    WHERE w.hops < (SELECT count(*) FROM resources)
)
SELECT rule_id, node_id, min(hops)::INTEGER AS hops FROM walk GROUP BY 1, 2
"""
)

RESOURCE_COMPONENTS_SQL = (
    "WITH RECURSIVE"
    + _PRESENT_EDGES_SQL
    + """,
link AS (SELECT src AS x, dst AS y FROM hop UNION SELECT dst, src FROM hop),
reach(a, b) AS (
    SELECT node_id, node_id FROM resources
    UNION
    SELECT reach.a, link.y FROM reach JOIN link ON link.x = reach.b
)
SELECT a AS node_id, min(b) AS component_id, count(DISTINCT b) AS component_size
FROM reach GROUP BY a
"""
)

ENV_TAG_PROPAGATION_SQL = (
    "WITH RECURSIVE"
    + _PRESENT_EDGES_SQL
    + """,
tagged AS (
    SELECT node_id, reported.tags['env'] AS env FROM resources
    WHERE reported.tags['env'] IS NOT NULL AND reported.tags['env'] <> ''
),
walk(env, node_id, hops) AS (
    SELECT t.env, hop.dst, 1 FROM tagged t JOIN hop ON hop.src = t.node_id
    UNION
    SELECT w.env, hop.dst, w.hops + 1 FROM walk w JOIN hop ON hop.src = w.node_id
    WHERE w.hops < (SELECT count(*) FROM resources)
),
nearest AS (
    SELECT node_id, min(hops) AS hops FROM walk
    WHERE node_id NOT IN (SELECT node_id FROM tagged)
    GROUP BY node_id
)
SELECT n.node_id, min(w.env) AS inferred_env, n.hops::INTEGER AS hops
FROM nearest n JOIN walk w ON w.node_id = n.node_id AND w.hops = n.hops
GROUP BY n.node_id, n.hops
"""
)
