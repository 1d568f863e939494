"""Audit of the cloud inventory for resources without an environment tag.

Nodes list their kind first and then its supertypes, so testing the
``kinds`` array for a kind also matches its subtypes. A node lacks the env
tag when ``reported.tags`` is null, has no key exactly ``env`` or maps it
to null; an empty value counts as tagged. Each audited kind gets its own
findings table with the properties an operator needs to act on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.tags import AUDITED_KINDS, FORWARDING_RULE, env_tag_missing, has_kind, project_name

# Findings name for each audited kind, in alert order.
FINDINGS_KINDS = {
    "instances": "instance",
    "buckets": "gcp_bucket",
    "volumes": "volume",
    "ips": "gcp_address",
    "forwarding_rule": FORWARDING_RULE,
}


def missing_env_tag(nodes: DataFrame, kind: str) -> DataFrame:
    """Nodes of ``kind`` (subtypes included) that lack the env tag."""
    return nodes.where(has_kind(kind) & env_tag_missing())


def unlabeled_instances(nodes: DataFrame) -> DataFrame:
    """name, cpus, ram, project of untagged virtual machine instances."""
    return missing_env_tag(nodes, "instance").select(
        F.col("reported.name").alias("name"),
        F.col("reported.instance_cores").alias("cpus"),
        F.col("reported.instance_memory").alias("ram"),
        project_name().alias("project"),
    )


def unlabeled_buckets(nodes: DataFrame) -> DataFrame:
    """name, project of untagged storage buckets."""
    return missing_env_tag(nodes, "gcp_bucket").select(
        F.col("reported.name").alias("name"), project_name().alias("project")
    )


def unlabeled_volumes(nodes: DataFrame) -> DataFrame:
    """name, users, size, project of untagged disks."""
    return missing_env_tag(nodes, "volume").select(
        F.col("reported.name").alias("name"),
        F.col("reported.users").alias("users"),
        F.col("reported.size_gb").alias("size"),
        project_name().alias("project"),
    )


def unlabeled_ips(nodes: DataFrame) -> DataFrame:
    """name, users, address of untagged reserved IP addresses."""
    return missing_env_tag(nodes, "gcp_address").select(
        F.col("reported.name").alias("name"),
        F.col("reported.users").alias("users"),
        F.col("reported.address").alias("address"),
    )


def present_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` edges whose two ends are both inventory nodes."""
    ids = nodes.select("node_id")
    return (
        edges.select("src", "dst")
        .distinct()
        .join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
    )


def resource_successors(rules: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One hop along successor edges: ``rules`` rows joined to each distinct
    present successor, whose ``reported`` struct comes back as ``succ``.

    Rules without a present successor vanish.
    """
    hop = edges.select("src", "dst").distinct()
    succ = nodes.select(F.col("node_id").alias("dst"), F.col("reported").alias("succ"))
    return rules.join(hop, rules["node_id"] == hop["src"]).join(succ, "dst")


def unlabeled_forwarding_rules(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """id, ip_address, instances: one row per untagged forwarding rule and
    successor, with the successor's member instances (empty when unknown)."""
    rules = missing_env_tag(nodes, FORWARDING_RULE).select("node_id", "reported")
    pairs = resource_successors(rules, nodes, edges)
    return pairs.select(
        F.col("reported.id").alias("id"),
        F.col("reported.ip_address").alias("ip_address"),
        F.coalesce(F.col("succ.instances"), F.array().cast("array<string>")).alias("instances"),
    )


def unlabeled_counts_by_project(nodes: DataFrame) -> DataFrame:
    """project, kind, nodes, unlabeled, unlabeled_share per audited kind.

    A node counts once for every audited kind its kinds array contains.
    """
    audited = F.array(*[F.lit(k) for k in AUDITED_KINDS])
    rows = nodes.select(
        project_name().alias("project"),
        F.explode(F.array_intersect(F.coalesce(F.col("kinds"), F.array().cast("array<string>")), audited)).alias("kind"),
        env_tag_missing().cast("long").alias("missing"),
    )
    out = rows.groupBy("project", "kind").agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("missing").alias("unlabeled")
    )
    return out.withColumn("unlabeled_share", F.col("unlabeled") / F.col("nodes"))


def dangling_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """src, dst, missing, copies: edges with an end that names no node.

    ``missing`` is ``src``, ``dst`` or ``both``; ``copies`` counts repeats.
    Edges are first reduced to distinct pairs with their copy count, so the
    two existence joins see each pair once. The joins meet the node scan
    itself, not an aggregate of it, so a hub's partition can be split.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))

    def without(end: str) -> DataFrame:
        absent = counted.join(nodes.select(F.col("node_id").alias(end)), end, "left_anti")
        return absent.select("src", "dst", "copies", F.lit(end).alias("end"))

    ends = without("src").unionByName(without("dst")).groupBy("src", "dst", "copies")
    missing = F.when(F.count(F.lit(1)) == 2, "both").otherwise(F.max("end"))
    return ends.agg(missing.alias("missing")).select("src", "dst", "missing", "copies")


def inventory_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """kind, nodes, no_tags, no_account, out_edges per node kind (kinds[0]).

    ``out_edges`` counts edge rows, repeats included, leaving each node of
    the kind. Edge counts are reduced per source node before they meet the
    nodes, so a hub with millions of edges is one row in the join.
    """
    kinded = nodes.select(
        "node_id",
        F.try_element_at(F.col("kinds"), F.lit(1)).alias("kind"),
        F.col("reported.tags").isNull().cast("long").alias("no_tags"),
        F.col("ancestors.account").isNull().cast("long").alias("no_account"),
    )
    out_edges = edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("out_edges"))
    joined = kinded.join(out_edges, "node_id", "left")
    return joined.groupBy("kind").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum("no_tags").alias("no_tags"),
        F.sum("no_account").alias("no_account"),
        F.coalesce(F.sum("out_edges"), F.lit(0)).cast("long").alias("out_edges"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each audit returns; tests compare the DataFrame results with these.

UNLABELED_INSTANCES_SQL = """
SELECT reported.name AS name,
       reported.instance_cores AS cpus,
       reported.instance_memory AS ram,
       ancestors.account.reported.name AS project
FROM resources
WHERE list_contains(kinds, 'instance') AND reported.tags['env'] IS NULL
"""

UNLABELED_BUCKETS_SQL = """
SELECT reported.name AS name, ancestors.account.reported.name AS project
FROM resources
WHERE list_contains(kinds, 'gcp_bucket') AND reported.tags['env'] IS NULL
"""

UNLABELED_VOLUMES_SQL = """
SELECT reported.name AS name,
       reported.users AS users,
       reported.size_gb AS size,
       ancestors.account.reported.name AS project
FROM resources
WHERE list_contains(kinds, 'volume') AND reported.tags['env'] IS NULL
"""

UNLABELED_IPS_SQL = """
SELECT reported.name AS name, reported.users AS users, reported.address AS address
FROM resources
WHERE list_contains(kinds, 'gcp_address') AND reported.tags['env'] IS NULL
"""

UNLABELED_FORWARDING_RULES_SQL = """
WITH rules AS (
    SELECT node_id, reported FROM resources
    WHERE list_contains(kinds, 'gcp_forwarding_rule') AND reported.tags['env'] IS NULL
), hop AS (SELECT DISTINCT src, dst FROM resource_edges)
SELECT r.reported.id AS id,
       r.reported.ip_address AS ip_address,
       coalesce(s.reported.instances, []::VARCHAR[]) AS instances
FROM rules r
JOIN hop ON hop.src = r.node_id
JOIN resources s ON s.node_id = hop.dst
"""

UNLABELED_COUNTS_BY_PROJECT_SQL = """
SELECT ancestors.account.reported.name AS project,
       k.kind AS kind,
       count(*) AS nodes,
       count(*) FILTER (WHERE reported.tags['env'] IS NULL) AS unlabeled,
       (count(*) FILTER (WHERE reported.tags['env'] IS NULL))::DOUBLE / count(*) AS unlabeled_share
FROM resources,
     (VALUES ('instance'), ('gcp_bucket'), ('volume'), ('gcp_address'), ('gcp_forwarding_rule')) AS k(kind)
WHERE list_contains(kinds, k.kind)
GROUP BY 1, 2
"""

DANGLING_EDGES_SQL = """
SELECT e.src AS src,
       e.dst AS dst,
       CASE WHEN s.node_id IS NULL AND d.node_id IS NULL THEN 'both'
            WHEN s.node_id IS NULL THEN 'src' ELSE 'dst' END AS missing,
       count(*) AS copies
FROM resource_edges e
LEFT JOIN resources s ON s.node_id = e.src
LEFT JOIN resources d ON d.node_id = e.dst
WHERE s.node_id IS NULL OR d.node_id IS NULL
GROUP BY 1, 2, 3
"""

INVENTORY_SUMMARY_SQL = """
WITH out_edges AS (SELECT src, count(*) AS n FROM resource_edges GROUP BY src)
SELECT r.kinds[1] AS kind,
       count(*) AS nodes,
       count(*) FILTER (WHERE r.reported.tags IS NULL) AS no_tags,
       count(*) FILTER (WHERE r.ancestors.account IS NULL) AS no_account,
       coalesce(sum(o.n), 0)::BIGINT AS out_edges
FROM resources r LEFT JOIN out_edges o ON o.src = r.node_id
GROUP BY 1
"""
