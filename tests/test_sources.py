"""Round trips through the report, findings and snapshot stores."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from costlens.functions.money import parse_amount
from costlens.sources import findings, reports, versions


def fresh():
    return tempfile.mkdtemp(prefix="costlens-io-")


def test_parse_amount(spark):
    df = spark.createDataFrame([("12,5",), ("", ), (None,), ("1,234.5",), (" 3 ",), ("-0,25",), ("x",)], "v string")
    got = [r[0] for r in df.select(parse_amount("v").cast("double")).collect()]
    assert got == [12.5, None, None, None, 3.0, -0.25, None]


def test_report_round_trip_is_lossless(spark):
    rows = [("", "a b ", 12.5), (None, " lead", 0.000001), ("x;y", 'quo"te', None), ("équipe", "t", -3.25)]
    df = spark.createDataFrame(rows, "env string, owner string, cost double")
    root = fresh()
    path = reports.publish_report(df, root, "env_report", amounts=["cost"])
    back = reports.load_report_table(spark, path, ["env", "owner", "cost"], amounts=["cost"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    # The delivered cells use a decimal comma.
    cells = spark.read.text(path).collect()
    assert any("12,5" in r[0] for r in cells)


def test_empty_report_reads_as_no_rows(spark):
    df = spark.createDataFrame([], "env string, owner string, cost double")
    path = reports.publish_report(df, fresh(), "empty", amounts=["cost"])
    assert reports.load_report_table(spark, path, ["env", "owner", "cost"], amounts=["cost"]).count() == 0


def test_versions_pick_the_newest_finished(spark):
    root = fresh()
    assert versions.latest_version(spark, root, "t") is None
    first = reports.publish_table(spark.range(3), root, "t")
    second = reports.publish_table(spark.range(5), root, "t")
    assert versions.latest_version(spark, root, "t") == second != first
    assert spark.read.parquet(second).count() == 5
    assert versions.finished(spark, first)


def test_findings_round_trip_keeps_nulls_and_empty_lists(spark):
    df = spark.createDataFrame(
        [("p", "192.0.2.1", []), ("q", None, None), ("r", "192.0.2.3", ["vm-a", "vm-b"])],
        "id string, ip_address string, instances array<string>",
    )
    root = fresh()
    v = versions.new_version()
    findings.write_findings(df, root, "forwarding_rule", v)
    back = findings.read_findings(spark, root, version=v)
    assert list(back) == ["forwarding_rule"]
    assert sorted(map(tuple, back["forwarding_rule"].collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    # Kinds with nothing stored are skipped, and the newest version is current.
    assert list(findings.read_findings(spark, root)) == ["forwarding_rule"]


def test_empty_findings_read_back_empty(spark):
    root = fresh()
    v = versions.new_version()
    empty = spark.createDataFrame([], "name string, project string")
    findings.write_findings(empty, root, "buckets", v)
    back = findings.read_findings(spark, root, version=v)
    assert back["buckets"].count() == 0


def versions_of(root):
    import glob

    return glob.glob(f"{root}/retro-*/v=*/_SUCCESS")


def test_read_through_reuses_snapshot(spark):
    root = fresh()

    def build():
        return spark.createDataFrame(
            [(datetime(2024, 3, 1, 0, 0, 0, 123456, tzinfo=timezone.utc), 1.5)], "usage_time timestamp, cost double"
        )

    first = reports.read_through(spark, root, "retro", build).collect()
    second = reports.read_through(spark, root, "retro", build).collect()
    assert first == second
    assert first[0]["usage_time"].microsecond == 123456
    # Only the first call wrote a snapshot; the second read it back.
    assert len(versions_of(root)) == 1
    reports.read_through(spark, root, "retro", build, refresh=True)
    assert len(versions_of(root)) == 2

    def other():
        return spark.createDataFrame([(1,)], "n int")

    # A snapshot of another shape is never served for this one.
    assert reports.read_through(spark, root, "retro", other).collect() == [(1,)]


def test_inventory_json_dump(spark, sf001):
    from costlens.sources.inventory import DuplicateNodeError, load_inventory

    base = fresh()
    nodes = spark.read.parquet(f"{sf001}/resources.parquet")
    edges = spark.read.parquet(f"{sf001}/resource_edges.parquet")
    nodes.write.json(f"{base}/nodes")
    edges.write.json(f"{base}/edges")
    from_json = load_inventory(spark, f"{base}/nodes", f"{base}/edges", fmt="json")
    from_parquet = load_inventory(spark, f"{sf001}/resources.parquet", f"{sf001}/resource_edges.parquet")
    assert sorted(map(tuple, from_json.summary.collect()), key=str) == sorted(
        map(tuple, from_parquet.summary.collect()), key=str
    )
    assert from_json.edges.count() + sum(r["copies"] for r in from_json.set_aside.collect()) == edges.count()
    nodes.unionByName(nodes.limit(1)).write.json(f"{base}/nodes_twice")
    import pytest

    with pytest.raises(DuplicateNodeError):
        load_inventory(spark, f"{base}/nodes_twice", f"{base}/edges", fmt="json")


def test_write_flat_export(spark, sf001):
    from costlens.operators.export import flat_export
    from costlens.sources.tables import scan_line_items, write_flat_export

    lines = scan_line_items(spark, f"{sf001}/billing_lines.parquet")
    out = flat_export(lines, "2024-03-01T00:00:00Z", "2024-03-08T00:00:00Z")
    path = write_flat_export(out, fresh() + "/export", partition_by="invoice_month")
    back = spark.read.parquet(path)
    assert back.count() == out.count() > 0
    assert set(back.columns) == set(out.columns)


def test_declared_schema_reads_missing_columns_as_null(spark, sf001):
    from costlens.sources.tables import TableSet, scan_line_items

    base = fresh()
    lines = spark.read.parquet(f"{sf001}/billing_lines.parquet").drop("seller_name", "usage")
    lines.write.parquet(f"{base}/billing_lines")
    back = scan_line_items(spark, f"{base}/billing_lines")
    assert back.where("seller_name IS NOT NULL OR usage IS NOT NULL").count() == 0
    assert back.count() == lines.count()
    # Tables stored as folders rather than files.
    assert TableSet(spark, base, suffix="").line_items().count() == lines.count()


def test_input_fingerprint_follows_the_files(spark, sf001):
    from costlens.sources.tables import input_fingerprint

    base = fresh() + "/lines"
    lines = spark.read.parquet(f"{sf001}/billing_lines.parquet")
    lines.limit(10).write.parquet(base)
    first = input_fingerprint(spark, base)
    assert input_fingerprint(spark, base) == first
    lines.limit(3).write.mode("append").parquet(base)
    assert input_fingerprint(spark, base) != first


def test_sequence_versions_skip_unfinished_folders(spark):
    import os

    root = fresh()
    assert versions.next_sequence_version(spark, root, "t") == "000000000001"
    spark.range(2).write.parquet(versions.version_path(root, "t", "000000000001"))
    # A write cut short: the folder exists without its _SUCCESS marker.
    os.makedirs(versions.version_path(root, "t", "000000000002"))
    assert versions.next_sequence_version(spark, root, "t") == "000000000003"
    assert versions.latest_version(spark, root, "t").endswith("v=000000000001")


def test_published_text_survives_a_round_trip(spark, scratch_dir):
    texts = ["two\nlines\r\nmore", "\\N", "back\\slash\\", 'a "quoted"; cell', "\\n is not a break", "", None, "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, notes string")
    path = reports.publish_report(df, scratch_dir, "odd-cells")
    back = {int(r["n"]): r["notes"] for r in reports.load_report_table(spark, path, ["n", "notes"]).collect()}
    assert back == dict(enumerate(texts))
