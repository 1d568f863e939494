"""Physical plans: filters reach the scan, lookups are broadcast, each report
scans the cost export once and no Python runs per row."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from costlens.functions.period import Period
from costlens.operators import allocation
from costlens.plans import cost_jobs
from costlens.sources.tables import scan_line_items


def plan_of(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("Location:") and table in line)


def no_python(plan: str) -> bool:
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_retro_plan(spark, sf001):
    plan = plan_of(cost_jobs.retro_internal_by_owner(spark, sf001, "2024-12"))
    assert scans_of(plan, "billing_lines") == 1
    assert "GreaterThanOrEqual(partition_date,2024-10-01)" in plan
    assert "GreaterThan(cost,0.0)" in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert "ReadSchema: struct<sku:struct<description:string>,usage_end_time:timestamp," in plan
    assert no_python(plan)


def test_coverage_is_one_scan(spark, sf001):
    plan = plan_of(cost_jobs.label_coverage(spark, sf001, "2024-12"))
    assert scans_of(plan, "billing_lines") == 1
    assert "Join" not in plan
    assert no_python(plan)


def test_month_filter_prunes_partitions(spark, sf001):
    folder = tempfile.mkdtemp(prefix="costlens-parts-") + "/lines"
    spark.read.parquet(f"{sf001}/billing_lines.parquet").write.partitionBy("partition_date").parquet(folder)
    lines = scan_line_items(spark, folder)
    plan = plan_of(allocation.cost_by_owner(lines, Period(2024, 12)))
    assert "PartitionFilters: [isnotnull(partition_date" in plan
    assert "(partition_date#" in plan and "2024-12-01" in plan and "2025-01-01" in plan
    assert allocation.cost_by_owner(lines, Period(2024, 12)).count() > 0


def test_audit_plans_stay_in_the_jvm(spark, sf001):
    from costlens.operators import inventory
    from costlens.sources.tables import TableSet

    ts = TableSet(spark, sf001)
    plan = plan_of(inventory.unlabeled_forwarding_rules(ts.resources(), ts.resource_edges()))
    assert no_python(plan)
    assert "ReadSchema: struct<node_id:string,kinds:array<string>,reported:struct<id:string,tags:map<string,string>,ip_address:string>>" in plan


def line_scans_executed(df) -> int:
    """Scans of the cost export in the final adaptive plan (reused exchanges not counted)."""
    import re

    df.collect()
    plan = plan_of(df)
    final = plan.split("== Initial Plan ==")[0]
    locations = {}
    for block in plan.split("\n\n"):
        head = re.match(r"\((\d+)\) Scan parquet", block.strip())
        if head:
            locations[head.group(1)] = "billing_lines" in block
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", final)
    return sum(1 for i in ids if locations.get(i))


def _jobs():
    import inspect

    from costlens.plans import run

    return sorted(
        (name, fn, "period" in inspect.signature(fn).parameters) for name, fn in run.jobs().items()
    )


# The one-table summary joins the retrospective (partitions from the lookback
# start on) with the month's allocation (one month of partitions).
SCANS = {"monthly_summary": 2, "monthly_summary_text": 2}


@pytest.mark.parametrize("name,job,monthly", _jobs(), ids=[j[0] for j in _jobs()])
def test_each_job_scans_the_lines_once_without_python(spark, sf001, name, job, monthly):
    df = job(spark, sf001, "2024-12") if monthly else job(spark, sf001)
    assert line_scans_executed(df) <= SCANS.get(name, 1), name
    assert no_python(plan_of(df)), name


def test_hot_env_is_combined_before_the_shuffle(spark):
    """One env label on a third of the (made-up) lines: every aggregate is
    partially summed before its exchange, so the hot key moves one row per
    task, and the totals stay exact."""
    from builders import line, lines_df

    rows = []
    for i in range(300):
        env = "hot" if i % 3 == 0 else f"e{i % 17}"
        rows.append(line("2024-12-05", "2024-12-05T10:00", "Compute", "cpu", [("env", env), ("used_by", f"u{i % 5}")], 1.5))
    df = lines_df(spark, rows).repartition(6)
    out = allocation.cost_by_env(df, Period(2024, 12))
    plan = plan_of(out, "simple")
    # The partial aggregate sits below the hash exchange on (env, owner).
    assert "partial_sum" in plan and "Exchange hashpartitioning(env" in plan
    hot = {r["owner"]: r["cost"] for r in out.where("env = 'hot'").collect()}
    assert sum(hot.values()) == 100 * 1.5
