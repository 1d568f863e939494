"""The monthly report set reads back as the reports it was made from."""

from __future__ import annotations

from costlens.plans import cost_jobs
from costlens.plans.cost_jobs import reports_dir
from costlens.plans.publish import REPORT_AMOUNTS, publish_monthly_reports, read_monthly_manifest
from costlens.sources.reports import load_report_table


def test_published_reports_read_back(spark, sf001):
    paths = publish_monthly_reports(spark, sf001, "2024-12")
    assert set(paths) == set(REPORT_AMOUNTS)
    assert read_monthly_manifest(spark, reports_dir(spark), "2024-12") == paths
    for name in ["cost_by_owner", "cost_by_env", "label_coverage", "retro_internal_by_owner", "sync_env_registry"]:
        key = "env_registry" if name == "sync_env_registry" else name
        job = getattr(cost_jobs, name)
        want = job(spark, sf001) if name == "sync_env_registry" else job(spark, sf001, "2024-12")
        back = load_report_table(spark, paths[key], want.columns, REPORT_AMOUNTS[key])
        def norm(rows):
            return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)
        assert norm(back.collect()) == norm(want.collect()), name
