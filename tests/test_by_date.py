"""Results kept per partition date: late files, rewritten files, equality with
a full build. The lines are made up for the test."""

from __future__ import annotations

import pytest
from builders import line, lines_df, registry_df, skus_df

from costlens.operators import registry
from costlens.plans import cost_jobs
from costlens.plans.context import tables
from costlens.sources.by_date import by_date, date_states
from costlens.sources.versions import finished_versions, version_path


def charge(day: str, env: str | None, owner: str, cost: float, usage: str | None = None):
    labels = [("used_by", owner)] + ([("env", env)] if env else [])
    return line(day, f"{usage or day}T01:00", "Compute", "cpu", labels, cost)


@pytest.fixture
def folder(spark, tmp_path):
    root = f"{tmp_path}/tables"
    registry_df(spark, [("a", "team-a"), ("*", "ops")]).write.parquet(f"{root}/env_registry.parquet")
    skus_df(spark, [("cpu", "Compute")]).write.parquet(f"{root}/sku_categories.parquet")
    return root


def add(spark, folder, rows):
    lines_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/billing_lines.parquet")


def test_only_dates_with_new_files_are_read_again(spark, folder, tmp_path):
    store, seen = f"{tmp_path}/store", []

    def pairs(lines):
        return registry.distinct_env_owners(lines, "partition_date")

    def refreshed():
        found = by_date(spark, tables(spark, folder).line_items(), store, "pairs", pairs)
        names = {p.name for p in (tmp_path / "store").iterdir() if p.name.endswith("-dates")}
        dates = names.pop()
        versions = finished_versions(spark, store, dates)
        newest = spark.read.parquet(version_path(store, dates, versions[0])).collect()
        seen.append((len(versions), sorted(str(r["partition_date"]) for r in newest)))
        return sorted((str(r["partition_date"]), r["env"], r["owner"]) for r in found.collect())

    add(spark, folder, [charge("2024-03-01", "a", "x", 1)])
    add(spark, folder, [charge("2024-03-02", "a", "y", 1), charge("2024-03-02", "a", "y", 2)])
    add(spark, folder, [charge("2024-03-03", None, "y", 1)])  # a date without pairs
    first = [("2024-03-01", "a", "x"), ("2024-03-02", "a", "y")]
    assert refreshed() == first
    assert refreshed() == first
    add(spark, folder, [charge("2024-03-02", "b", "z", 1)])
    assert refreshed() == [*first, ("2024-03-02", "b", "z")]
    assert seen == [(1, ["2024-03-01", "2024-03-02", "2024-03-03"])] * 2 + [(2, ["2024-03-02"])]


def test_unfinished_refresh_does_not_count(spark, folder, tmp_path):
    store = f"{tmp_path}/store"
    add(spark, folder, [charge("2024-03-01", "a", "x", 1)])
    lines = tables(spark, folder).line_items()
    pairs = lambda x: registry.distinct_env_owners(x, "partition_date")
    assert by_date(spark, lines, store, "pairs", pairs).count() == 1
    for marker in (tmp_path / "store").glob("*-dates/*/_SUCCESS"):
        marker.rename(marker.with_name("_interrupted"))
    assert by_date(spark, lines, store, "pairs", pairs).count() == 1
    assert date_states(lines).count() == 1
    assert by_date(spark, lines.where("false"), store, "pairs", pairs).collect() == []


def test_snapshot_from_daily_sums_equals_a_full_build(spark, folder):
    def both():
        stored = cost_jobs.retro_snapshot(spark, folder, "2024-03").collect()
        full = cost_jobs.retro_dataset(spark, folder, "2024-03").collect()
        assert sorted(map(str, stored)) == sorted(map(str, full))
        return {r["usage_time"].strftime("%m-%d") + r["env_owner"]: r["cost"] for r in stored}

    add(spark, folder, [charge("2024-03-01", "a", "x", 0.1), charge("2024-03-01", "a", "x", 0.2), charge("2023-12-31", "a", "x", 9)])
    add(spark, folder, [charge("2024-03-02", None, "x", 4)])
    assert both() == {"03-01team-a": 0.3, "03-02ops": 4.0}
    add(spark, folder, [charge("2024-04-05", "a", "x", 0.4, usage="2024-03-01")])  # late
    assert both() == {"03-01team-a": 0.7, "03-02ops": 4.0}
    registry_df(spark, [("b", "team-b")]).write.mode("append").parquet(f"{folder}/env_registry.parquet")
    add(spark, folder, [charge("2024-04-06", "b", "x", 1, usage="2024-03-09")])
    assert both() == {"03-01team-a": 0.7, "03-02ops": 4.0, "03-09team-b": 1.0}


def test_pairs_over_the_given_tables_equal_one_scan(spark, sf0001, odd):
    for tables_dir in (sf0001, odd):
        one_scan = registry.distinct_env_owners(tables(spark, tables_dir).line_items())
        stored = cost_jobs.distinct_env_owners(spark, tables_dir)
        assert sorted(map(str, stored.collect())) == sorted(map(str, one_scan.collect()))
