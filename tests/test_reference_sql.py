"""Every job against its reference SQL, run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from costlens.operators import allocation, export, graph, history, inventory, registry, retro, summary
from costlens.plans import cost_jobs, inventory_jobs

CASES = [
    (inventory_jobs.unlabeled_instances, inventory.UNLABELED_INSTANCES_SQL),
    (inventory_jobs.unlabeled_buckets, inventory.UNLABELED_BUCKETS_SQL),
    (inventory_jobs.unlabeled_volumes, inventory.UNLABELED_VOLUMES_SQL),
    (inventory_jobs.unlabeled_ips, inventory.UNLABELED_IPS_SQL),
    (inventory_jobs.unlabeled_forwarding_rules, inventory.UNLABELED_FORWARDING_RULES_SQL),
    (inventory_jobs.unlabeled_counts_by_project, inventory.UNLABELED_COUNTS_BY_PROJECT_SQL),
    (inventory_jobs.dangling_edges, inventory.DANGLING_EDGES_SQL),
    (inventory_jobs.load_inventory, inventory.INVENTORY_SUMMARY_SQL),
    (inventory_jobs.resource_reachability, graph.RESOURCE_REACHABILITY_SQL),
    (inventory_jobs.resource_components, graph.RESOURCE_COMPONENTS_SQL),
    (inventory_jobs.env_tag_propagation, graph.ENV_TAG_PROPAGATION_SQL),
    (cost_jobs.registry_env_conflicts, registry.REGISTRY_ENV_CONFLICTS_SQL),
    (cost_jobs.distinct_env_owners, registry.DISTINCT_ENV_OWNERS_SQL),
    (cost_jobs.new_environments, registry.NEW_ENVIRONMENTS_SQL),
    (cost_jobs.new_environments_text_match, registry.NEW_ENVIRONMENTS_TEXT_MATCH_SQL),
    (cost_jobs.sync_env_registry, registry.SYNC_ENV_REGISTRY_SQL),
    (cost_jobs.retro_dataset, retro.RETRO_DATASET_SQL),
    (cost_jobs.retro_snapshot, retro.RETRO_DATASET_SQL),
    (cost_jobs.retro_internal_by_owner, retro.RETRO_INTERNAL_BY_OWNER_SQL),
    (cost_jobs.retro_internal_by_purpose, retro.RETRO_INTERNAL_BY_PURPOSE_SQL),
    (cost_jobs.retro_saas_by_customer, retro.RETRO_SAAS_BY_CUSTOMER_SQL),
    (cost_jobs.cost_by_owner, allocation.COST_BY_OWNER_SQL),
    (cost_jobs.cost_by_env, allocation.COST_BY_ENV_SQL),
    (cost_jobs.cost_by_service, allocation.COST_BY_SERVICE_SQL),
    (cost_jobs.cost_by_labeled_service, allocation.COST_BY_LABELED_SERVICE_SQL),
    (cost_jobs.label_coverage, allocation.LABEL_COVERAGE_SQL),
    (cost_jobs.flat_export, export.FLAT_EXPORT_SQL),
    (cost_jobs.summary_saas_by_customer, summary.SUMMARY_SAAS_BY_CUSTOMER_SQL),
    (cost_jobs.summary_internal_by_owner, summary.SUMMARY_INTERNAL_BY_OWNER_SQL),
    (cost_jobs.summary_internal_by_purpose, summary.SUMMARY_INTERNAL_BY_PURPOSE_SQL),
    (cost_jobs.summary_env_owner, summary.SUMMARY_ENV_OWNER_SQL),
    (cost_jobs.owner_cost_share, summary.OWNER_COST_SHARE_SQL),
    (cost_jobs.read_back_env_report, summary.SUMMARY_ENV_OWNER_SQL),
    (cost_jobs.monthly_summary, summary.MONTHLY_SUMMARY_SQL),
    (cost_jobs.monthly_cost_history, history.MONTHLY_COST_HISTORY_SQL),
    (cost_jobs.late_arrival_report, history.LATE_ARRIVAL_REPORT_SQL),
    (cost_jobs.unlabeled_spend_by_project, history.UNLABELED_SPEND_BY_PROJECT_SQL),
    (cost_jobs.untagged_resource_spend, history.UNTAGGED_RESOURCE_SPEND_SQL),
    (cost_jobs.invoice_totals, history.INVOICE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(request, spark, job, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_trend_series_unpivots_the_pivot(spark, sf001):
    series = cost_jobs.cost_trend_series(spark, sf001)
    pivot = cost_jobs.retro_internal_by_owner(spark, sf001).collect()
    got = {
        (r["env_owner"], r["currency"], r["month"]): r["cost"]
        for r in series.where("section = 'internal_by_owner'").collect()
    }
    months = sorted({m for *_, m in got})
    assert len(months) == 3
    for row in pivot:
        for col, month in zip(retro.MONTH_COLUMNS, months):
            assert got[(row["env_owner"], row["currency"], month)] == pytest.approx(row[col])
