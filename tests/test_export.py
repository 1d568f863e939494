"""The flat export: half-open ranges and label columns, on lines made up
for the test."""

from __future__ import annotations

from builders import line, lines_df

from costlens.operators.export import EXPORT_COLUMNS, flat_export


def sample(spark):
    rows = [
        line("2024-03-01", "2024-03-01T00:00", "Compute", "cpu", [("env", "a"), ("used_by", "u")], 1, "2024-03-01T00:00"),
        line("2024-03-01", "2024-03-01T01:00", "Compute", "cpu", [("env", "a"), ("env", "b"), ("client", "c")], 2, "2024-03-01T06:00"),
        line("2024-03-02", "2024-03-02T00:00", "Compute", "cpu", None, -3, "2024-03-02T00:00"),
        line("2024-03-02", "2024-03-02T00:00", "Compute", "cpu", [("purpose", "dev"), ("used_by", None)], 0, "2024-03-02T00:00:00.000001"),
    ]
    return lines_df(spark, rows)


def test_columns_and_label_products(spark):
    out = flat_export(sample(spark))
    assert out.columns == EXPORT_COLUMNS
    got = sorted((r["cost"], r["env"], r["client"], r["purpose"], r["used_by"]) for r in out.collect())
    # No cost filter; a repeated env label gives one row per value.
    assert got == [
        (-3.0, None, None, None, None),
        (0.0, None, None, "dev", None),
        (1.0, "a", None, None, "u"),
        (2.0, "a", "c", None, None),
        (2.0, "b", "c", None, None),
    ]


def test_adjacent_ranges_partition_the_lines(spark):
    df = sample(spark)
    cuts = ["2024-02-29T00:00:00Z", "2024-03-01T00:00:00Z", "2024-03-02T00:00:00Z", "2024-03-03T00:00:00Z"]
    total = 0
    for lo, hi in zip(cuts, cuts[1:]):
        total += flat_export(df, lo, hi).count()
    assert total == flat_export(df).count() == 5
    # The upper bound is inclusive, the lower one exclusive.
    assert flat_export(df, "2024-03-01T00:00:00Z", "2024-03-02T00:00:00Z").count() == 3


def test_legacy_used_by_repeats_env(spark):
    out = flat_export(sample(spark), used_by_from_env=True)
    pairs = sorted((r["env"] or "", r["used_by"] or "") for r in out.collect())
    assert all(e == u for e, u in pairs)
    assert len(pairs) == 5


def test_malformed_bound_raises(spark):
    import pytest

    with pytest.raises(ValueError):
        flat_export(sample(spark), "2024-13-01T00:00:00", None)
