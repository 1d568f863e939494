"""Incremental export, registry sync and restatement over arriving export
files; the lines are made up for the test."""

from __future__ import annotations

import tempfile

import pytest
from builders import line, lines_df, registry_df, skus_df
from pyspark.errors import StreamingQueryException

from costlens import schemas
from costlens.sources.versions import latest_version
from costlens.streaming.export import start_incremental_export, start_registry_sync


def test_incremental_export_adds_only_new_files(spark):
    base = tempfile.mkdtemp(prefix="costlens-stream-")
    source, sink, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    first = [line("2024-03-01", "2024-03-01T01:00", "Compute", "cpu", [("env", "a")], 1)]
    lines_df(spark, first).write.mode("append").parquet(source)
    start_incremental_export(spark, source, sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 1
    # A rerun with nothing new adds nothing.
    start_incremental_export(spark, source, sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 1
    second = [line("2024-03-02", "2024-03-02T01:00", "Compute", "cpu", [("env", "a"), ("env", "b")], 2)]
    lines_df(spark, second).write.mode("append").parquet(source)
    start_incremental_export(spark, source, sink, ckpt).awaitTermination()
    assert sorted(r["env"] for r in spark.read.parquet(sink).collect()) == ["a", "a", "b"]


def test_registry_sync_publishes_new_versions(spark):
    base = tempfile.mkdtemp(prefix="costlens-sync-")
    source, reg_path, root, ckpt = f"{base}/in", f"{base}/registry", f"{base}/versions", f"{base}/ckpt"
    registry_df(spark, [("prod", "ops")]).write.parquet(reg_path)
    batch = [
        line("2024-03-01", "2024-03-01T01:00", "Compute", "cpu", [("env", "prod"), ("used_by", "ops")], 1),
        line("2024-03-01", "2024-03-01T01:00", "Compute", "cpu", [("env", "qa"), ("used_by", "web")], 1),
    ]
    lines_df(spark, batch).write.mode("append").parquet(source)
    start_registry_sync(spark, source, reg_path, root, ckpt).awaitTermination()
    current = latest_version(spark, root, "env_registry")
    assert current is not None
    got = sorted((r["env"], r["owner"]) for r in spark.read.schema(schemas.ENV_REGISTRY).parquet(current).collect())
    assert got == [("prod", "ops"), ("qa", "web")]
    # Lines naming only known environments publish nothing new.
    lines_df(spark, batch[:1]).write.mode("append").parquet(source)
    start_registry_sync(spark, source, reg_path, root, ckpt).awaitTermination()
    assert latest_version(spark, root, "env_registry") == current


def test_batch_without_unseen_environments_reads_no_registry(spark, tmp_path):
    source, reg_path, ckpt = f"{tmp_path}/in", f"{tmp_path}/registry", f"{tmp_path}/ckpt"
    registry_df(spark, [("prod", "ops")]).write.parquet(reg_path)
    labels = [("env", "prod"), ("used_by", "ops")]
    rows = [line("2024-03-01", "2024-03-01T01:00", "Compute", "cpu", labels, 1)] * 3
    lines_df(spark, rows).write.mode("append").parquet(source)
    start_registry_sync(spark, source, reg_path, f"{tmp_path}/versions", ckpt).awaitTermination()
    lines_df(spark, rows).write.mode("append").parquet(source)
    # There is nothing at the second run's registry paths, so reading one would fail.
    nowhere = f"{tmp_path}/nowhere"
    start_registry_sync(spark, source, nowhere, nowhere, ckpt).awaitTermination()
    lines_df(spark, [line("2024-03-01", "2024-03-01T01:00", "Compute", "cpu", [("env", "qa"), ("used_by", "ops")], 1)]).write.mode("append").parquet(source)
    with pytest.raises(StreamingQueryException):
        start_registry_sync(spark, source, nowhere, nowhere, ckpt).awaitTermination()


def test_month_totals_equal_the_batch_report(spark, tmp_path, monkeypatch):
    from costlens.operators.history import monthly_cost_history
    from costlens.operators.retro import attribute, attributed_lines
    from costlens.sources.tables import scan_line_items
    from costlens.streaming import totals

    monkeypatch.setattr(totals, "MERGE_EVERY", 2)
    source, root, ckpt = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt"
    skus = skus_df(spark, [("cpu", "Compute"), ("vat", "Tax")])
    a, b = [("env", "a")], [("env", "a"), ("env", "b")]
    batches = [
        [line("2024-02-03", "2024-02-03T01:00", "Compute", "cpu", a, 0.1), line("2024-03-03", "2024-03-03T01:00", "Compute", "cpu", None, 7)],
        [line("2024-03-04", "2024-03-04T01:00", "Compute", "cpu", b, 2), line("2024-03-04", "2024-03-04T01:00", "Invoice", "vat", None, 5)],
        [line("2024-06-02", "2024-02-20T01:00", "Compute", "cpu", a, 0.2, currency="EUR"), line("2024-06-02", "2024-02-20T01:00", "Compute", "cpu", a, 0.2)],
    ]
    for number, rows in enumerate(batches):
        lines_df(spark, rows).write.mode("append").parquet(source)
        totals.start_month_totals(spark, source, root, ckpt).awaitTermination()
        # The registry is edited between the batches.
        registry = registry_df(spark, [("a", f"team-{number}"), ("*", "ops")])
        streamed = monthly_cost_history(attribute(totals.read_month_costs(spark, root), registry, skus)).collect()
        batch = monthly_cost_history(attributed_lines(scan_line_items(spark, source), registry, skus, None)).collect()
        assert sorted(map(str, streamed)) == sorted(map(str, batch))
    # Only the changed totals of the last batch were written.
    newest = totals.finished_versions(spark, root, totals.TOTALS)[0]
    assert spark.read.parquet(totals.version_path(root, totals.TOTALS, newest)).count() == 2


def test_late_lines_restate_only_their_month(spark):
    from costlens.sources.versions import latest_version
    from costlens.streaming.restatement import history_name, start_history_restatement

    base = tempfile.mkdtemp(prefix="costlens-restate-")
    source, reg, skus, root, ckpt = (f"{base}/{x}" for x in ("in", "reg", "skus", "out", "ckpt"))
    registry_df(spark, [("a", "team-a"), ("*", "ops")]).write.parquet(reg)
    spark.createDataFrame([("cpu", "Compute")], schemas.SKU_CATEGORIES).write.parquet(skus)
    lines_df(
        spark,
        [
            line("2024-02-03", "2024-02-03T01:00", "Compute", "cpu", [("env", "a")], 5),
            line("2024-03-03", "2024-03-03T01:00", "Compute", "cpu", None, 7),
        ],
    ).write.mode("append").parquet(source)
    start_history_restatement(spark, source, reg, skus, root, ckpt).awaitTermination()
    feb = latest_version(spark, root, history_name("2024-02"))
    mar = latest_version(spark, root, history_name("2024-03"))
    assert [tuple(r) for r in spark.read.parquet(feb).collect()] == [("2024-02", "team-a", "USD", 5.0)]
    assert [tuple(r) for r in spark.read.parquet(mar).collect()] == [("2024-03", "ops", "USD", 7.0)]

    # A February line ingested in April: only February is restated.
    lines_df(spark, [line("2024-04-02", "2024-02-20T01:00", "Compute", "cpu", [("env", "a")], 1)]).write.mode(
        "append"
    ).parquet(source)
    start_history_restatement(spark, source, reg, skus, root, ckpt).awaitTermination()
    feb2 = latest_version(spark, root, history_name("2024-02"))
    assert feb2 != feb
    assert [tuple(r) for r in spark.read.parquet(feb2).collect()] == [("2024-02", "team-a", "USD", 6.0)]
    assert latest_version(spark, root, history_name("2024-03")) == mar
