from __future__ import annotations

import tempfile

import pytest

from costlens.plans import cost_jobs, run
from costlens.plans.publish import REPORT_AMOUNTS


def test_runner_writes_a_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="costlens-run-") + "/cost_by_env"
    run.main(["cost_by_env", sf0001, out, "--period", "2024-12"])
    assert spark.read.parquet(out).columns == ["env", "owner", "currency", "cost"]
    assert {"unlabeled_digest", "resource_components", "label_coverage"} <= set(run.jobs())


def test_runner_rejects_period_for_inventory_jobs(sf0001):
    with pytest.raises(SystemExit):
        run.main(["dangling_edges", sf0001, tempfile.mkdtemp() + "/x", "--period", "2024-12"])


def test_runner_exports_a_time_range(spark, sf0001):
    out = tempfile.mkdtemp(prefix="costlens-run-") + "/flat"
    run.main(["flat_export", sf0001, out, "--lo", "2024-06-01", "--hi", "2024-06-08", "--first-partition", "2024-06-01", "--last-partition", "2024-06-08"])
    assert spark.read.parquet(out).count() == cost_jobs.flat_export(spark, sf0001, "2024-06-01", "2024-06-08").count() > 0
    assert cost_jobs.flat_export(spark, sf0001, "2024-06-01", "2024-06-08", last_partition="2024-05-31").count() == 0


def test_runner_publishes_the_monthly_reports(spark, sf0001):
    out = tempfile.mkdtemp(prefix="costlens-run-") + "/manifest"
    run.main(["monthly_reports", sf0001, out, "--period", "2024-12"])
    assert {r["report"] for r in spark.read.parquet(out).collect()} == set(REPORT_AMOUNTS)
