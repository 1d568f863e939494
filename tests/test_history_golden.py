"""Hand-computed cases for the whole-history views, on six made-up lines."""

from __future__ import annotations

import pytest
from builders import line, lines_df, node, nodes_df, registry_df

from costlens.functions.period import Period
from costlens.operators import history, registry


@pytest.fixture(scope="module")
def lines(spark):
    labeled = line("2024-03-05", "2024-03-05T10:00", "Compute", "cpu", [("env", "prod")], 10)
    return lines_df(
        spark,
        [
            labeled,
            labeled,  # an exact repeat is a charge of its own
            line("2024-04-02", "2024-03-31T23:00", "Compute", "cpu", [], 5),  # ingested a month late
            line("2024-03-06", "2024-03-06T10:00", "Compute", "cpu", None, 2, currency="EUR"),
            line("2024-03-07", "2024-03-07T10:00", "Compute", "cpu", [("env", None)], -4),
            line("2024-03-07", "2024-03-07T10:00", "Compute", "cpu", None, 0),
        ],
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_arrival_report(lines):
    assert rows(history.late_arrival_report(lines)) == [
        ("2024-03", "2024-03", 0, "EUR", 1, 2.0),
        ("2024-03", "2024-03", 0, "USD", 2, 20.0),
        ("2024-03", "2024-04", 1, "USD", 1, 5.0),
    ]


def test_unlabeled_spend_by_project(lines):
    assert rows(history.unlabeled_spend_by_project(lines)) == [
        ("project-1", "Compute", "EUR", 2.0, 2.0, 1.0),
        ("project-1", "Compute", "USD", 25.0, 5.0, 0.2),
    ]


def test_invoice_totals(lines):
    assert rows(history.invoice_totals(lines)) == [
        ("202403", "000000-000000-000000", "EUR", 1, 2.0, 0.0, 2.0),
        ("202403", "000000-000000-000000", "USD", 5, 25.0, -4.0, 21.0),
    ]


def test_untagged_resource_spend(spark, lines):
    nodes = nodes_df(
        spark,
        [
            node("x", ["gcp_instance", "instance"], tags={"team": "a"}),  # the resource that every line charges
            node("y", ["gcp_instance", "instance"], tags=None),  # never charged
        ],
    )
    assert rows(history.untagged_resource_spend(lines, nodes, Period(2024, 3))) == [
        ("x", "gcp_instance", "x", "project-1", "EUR", 2.0),
        ("x", "gcp_instance", "x", "project-1", "USD", 20.0),
    ]
    tagged = nodes_df(spark, [node("x", ["gcp_instance"], tags={"env": ""})])
    assert rows(history.untagged_resource_spend(lines, tagged, Period(2024, 3))) == []


def test_registry_env_conflicts(spark):
    listed = [
        ("prod", "web"), ("prod", "ops"), ("prod", None), ("dev", "a"), ("dev ", "b"), ("twin", "t"), ("twin", "t"), (None, "x"), (None, "y"),
    ]
    assert rows(registry.registry_env_conflicts(registry_df(spark, listed))) == [("prod", 3, ["ops", "web"]), ("twin", 2, ["t"])]
