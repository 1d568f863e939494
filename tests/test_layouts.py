"""Stored layouts of the export, display text and names found inside cells."""

from __future__ import annotations

import random

from costlens.functions.period import Period
from costlens.operators import allocation
from costlens.operators.registry import contained_in
from costlens.plans import cost_jobs
from costlens.plans.context import tables


def test_monthly_report_reads_only_its_folders(spark, sf0001):
    lines = tables(spark, sf0001).line_items()
    dated = cost_jobs.dated_line_items(spark, sf0001)
    assert dated.schema == lines.schema and dated.count() == lines.count()
    march = Period(2024, 3)
    report = allocation.cost_by_service(dated, march)
    assert report.collect() == allocation.cost_by_service(lines, march).collect()
    assert "PartitionFilters: [isnotnull(partition_date" in report._jdf.queryExecution().executedPlan().toString()
    files = allocation.in_month(dated, march).select("_metadata.file_path").distinct().collect()
    assert files and all("/partition_date=2024-03-" in r["file_path"] for r in files)


def test_flat_export_files_hold_the_flat_export(spark, sf0001):
    written = cost_jobs.flat_export_files(spark, sf0001, hi="2024-06-01")
    flat = cost_jobs.flat_export(spark, sf0001, hi="2024-06-01")
    assert written.schema == flat.schema
    assert sorted(map(str, written.collect())) == sorted(map(str, flat.collect()))


def test_display_text(spark, sf0001):
    rows = {r["is_total"]: r for r in cost_jobs.monthly_summary_text(spark, sf0001).orderBy("amount").collect()}
    assert len(rows[True]["amount"].split(".")[1]) == 1 and len(rows[False]["amount"].split(".")[1]) == 2
    assert all(r["share"].endswith("%") for r in cost_jobs.owner_share_text(spark, sf0001).collect())


def test_names_inside_cells_equal_a_plain_search(spark):
    r = random.Random(2)
    word = lambda n: "".join(r.choices("abé", k=r.randint(1, n)))
    names = {word(6) for _ in range(200)} | {f"pr-{word(4)}" for _ in range(100)} | {"a", "zz", "zzz"}
    cells = {word(12) for _ in range(40)} | {f"see pr-{word(4)}!" for _ in range(20)}
    found = contained_in(
        spark.createDataFrame([(n,) for n in names] + [("",), (None,)], "env string"),
        spark.createDataFrame([(c,) for c in cells] + [("",), (None,)], "cell string"),
    )
    assert sorted(x["env"] for x in found.collect()) == sorted(n for n in names if any(n in c for c in cells))
