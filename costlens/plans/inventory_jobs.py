"""Inventory audit jobs, each over a folder of tables.

The per-kind audits publish their findings as JSON Lines under the
findings folder (a new version per run, see
:mod:`costlens.sources.versions`) and return what was published. The
folder is ``spark.costlens.findings.dir`` when the session sets it, else
``costlens/findings`` in the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from costlens.operators import digest, graph, inventory
from costlens.plans.context import run_together, tables
from costlens.session import shared_dir
from costlens.sources import findings as findings_io
from costlens.sources.inventory import load_inventory as _load_inventory
from costlens.sources.reports import publish_table
from costlens.sources.versions import new_version, version_path

FINDINGS_CONF = "spark.costlens.findings.dir"

_AUDITS: dict[str, Callable[..., DataFrame]] = {
    "instances": lambda n, e: inventory.unlabeled_instances(n),
    "buckets": lambda n, e: inventory.unlabeled_buckets(n),
    "volumes": lambda n, e: inventory.unlabeled_volumes(n),
    "ips": lambda n, e: inventory.unlabeled_ips(n),
    "forwarding_rule": inventory.unlabeled_forwarding_rules,
}


def findings_dir(spark: SparkSession) -> str:
    """``spark.costlens.findings.dir``, else ``costlens/findings`` in the shared folder."""
    configured = spark.conf.get(FINDINGS_CONF, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/costlens/findings"


def _audit(spark: SparkSession, tables_dir: str, kind: str, version: str | None = None) -> DataFrame:
    ts = tables(spark, tables_dir)
    root = findings_dir(spark)
    version = version or new_version()
    found = _AUDITS[kind](ts.resources(), ts.resource_edges())
    path = findings_io.write_findings(found, root, kind, version)
    return findings_io.read_findings_at(spark, kind, path)


def unlabeled_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged VM instances (name, cpus, ram, project), published as findings."""
    return _audit(spark, tables_dir, "instances")


def unlabeled_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged storage buckets (name, project), published as findings."""
    return _audit(spark, tables_dir, "buckets")


def unlabeled_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged disks (name, users, size, project), published as findings."""
    return _audit(spark, tables_dir, "volumes")


def unlabeled_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged reserved addresses (name, users, address), published as findings."""
    return _audit(spark, tables_dir, "ips")


def unlabeled_forwarding_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged forwarding rules, one row per successor, published as findings."""
    return _audit(spark, tables_dir, "forwarding_rule")


def unlabeled_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit all five kinds, read the published findings back (skipping a
    kind with nothing published), number them and publish the digest."""
    version = new_version()
    run_together({kind: (lambda k=kind: _audit(spark, tables_dir, k, version)) for kind in _AUDITS})
    root = findings_dir(spark)
    found = findings_io.read_findings(spark, root, version=version)
    rows = digest.union_findings(found)
    if rows is None:
        return spark.createDataFrame([], "kind string, ordinal int, headline string, details string")
    numbered = digest.number_findings(rows)
    out = version_path(root, "digest", version)
    numbered.write.mode("errorifexists").option("ignoreNullFields", "false").json(out)
    return spark.read.schema("kind string, ordinal int, headline string, details string").json(out)


def unlabeled_counts_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and audited kind: nodes, untagged nodes and their share."""
    ts = tables(spark, tables_dir)
    return inventory.unlabeled_counts_by_project(ts.resources())


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges naming a node that is not in the inventory."""
    ts = tables(spark, tables_dir)
    return inventory.dangling_edges(ts.resources(), ts.resource_edges())


def load_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked ingest of the inventory: rejects repeated node ids, publishes
    the edges with a missing end as a quarantine table (under the findings
    folder, ``inventory_set_aside_edges``) and returns the per-kind summary."""
    ts = tables(spark, tables_dir)
    checked = _load_inventory(spark, ts.path("resources"), ts.path("resource_edges"))
    publish_table(checked.set_aside, findings_dir(spark), "inventory_set_aside_edges")
    return checked.summary


def resource_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node reachable from each forwarding rule, with its hop count."""
    ts = tables(spark, tables_dir)
    return graph.resource_reachability(ts.resources(), ts.resource_edges())


def resource_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of the inventory graph."""
    ts = tables(spark, tables_dir)
    return graph.resource_components(ts.resources(), ts.resource_edges())


def env_tag_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An inferred environment for untagged nodes from their nearest tagged predecessors."""
    ts = tables(spark, tables_dir)
    return graph.env_tag_propagation(ts.resources(), ts.resource_edges())
