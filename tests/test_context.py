"""Job context helpers: the report period and concurrent actions."""

from __future__ import annotations

import pytest

from costlens.functions.period import Period
from costlens.plans.context import PERIOD_CONF, latest_usage_period, report_period, run_together, tables


def test_period_defaults(spark, sf0001):
    ts = tables(spark, sf0001)
    latest = latest_usage_period(ts.line_items())
    assert report_period(spark, ts) == latest
    assert report_period(spark, ts, "2024-03") == Period(2024, 3)
    spark.conf.set(PERIOD_CONF, "2024-05")
    try:
        assert report_period(spark, ts) == Period(2024, 5)
    finally:
        spark.conf.unset(PERIOD_CONF)


def test_run_together_returns_by_name_and_raises(spark):
    out = run_together({"a": lambda: spark.range(3).count(), "b": lambda: spark.range(5).count()})
    assert out == {"a": 3, "b": 5}

    def broken():
        raise ValueError("made-up failure")

    with pytest.raises(ValueError):
        run_together({"ok": lambda: 1, "bad": broken})
