"""Reports on random dirty lines against brute-force Python.

Lines are made up for the test: labels may be null, empty, repeated or carry
null values; costs may be zero or negative; services may be null.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from builders import line, lines_df, registry_df, skus_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from costlens.functions.period import Period
from costlens.operators import allocation, retro

MARCH = Period(2024, 3)
DAYS = ["2024-01-15", "2024-02-10", "2024-02-29", "2024-03-01", "2024-03-20", "2024-03-31", "2024-04-02"]

label = st.tuples(st.sampled_from(["env", "used_by", "Env", "purpose"]), st.sampled_from(["a", "b", "", None, "Ünï"]))
labels = st.one_of(st.none(), st.lists(label, max_size=4))
row = st.tuples(
    st.sampled_from(DAYS),
    st.sampled_from(DAYS),
    st.sampled_from(["Compute", "Invoice", None]),
    st.sampled_from(["cpu", "vat", "gpu", None]),
    labels,
    st.sampled_from([0.0, -2.5, 1.25, 3.0, 10.000001]),
)


def dec(x):
    return Decimal(str(x))


def values(lbls, key):
    return None if lbls is None else [v for k, v in lbls if k == key]


def month_rows(rows):
    return [r for r in rows if "2024-03-01" <= r[0] < "2024-04-01" and r[5] > 0]


def expect_by_owner(rows):
    out = defaultdict(Decimal)
    for r in month_rows(rows):
        for v in values(r[4], "used_by") or []:
            out[v] += dec(r[5])
    return out


def expect_by_env(rows):
    out = defaultdict(Decimal)
    for r in month_rows(rows):
        owners = values(r[4], "used_by") or [None]
        for e in values(r[4], "env") or []:
            for o in owners:
                out[(e, "?" if o is None else o)] += dec(r[5])
    return out


def expect_coverage(rows):
    total, labeled = defaultdict(Decimal), {}
    for r in month_rows(rows):
        if r[2] is None or r[2] == "Invoice":
            continue
        total[r[2]] += dec(r[5])
        n = len(values(r[4], "env") or [])
        if n:
            labeled[r[2]] = labeled.get(r[2], Decimal(0)) + dec(r[5]) * n
    return {s: (total[s], labeled.get(s), total[s] - labeled.get(s, Decimal(0))) for s in total}


def expect_internal_by_owner(rows, registry, skus):
    owner_of = defaultdict(list)
    for env, owner, customer, purpose in registry:
        owner_of[env].append((owner, purpose))
    cat_of = defaultdict(list)
    for sku, cat in skus:
        cat_of[sku].append(cat)
    months = {"2024-01": "bpm", "2024-02": "pm", "2024-03": "cm"}
    out = defaultdict(lambda: defaultdict(Decimal))
    for r in rows:
        if r[0] < "2024-01-01" or r[5] <= 0:
            continue
        month = months.get(r[1][:7])
        envs = values(r[4], "env") or [None]
        for e in envs:
            key = "*" if e is None else e
            for owner, purpose in owner_of.get(key) or [(None, None)]:
                for cat in cat_of.get(r[3]) or [None]:
                    if (cat or "UNKNOWN") == "Tax" or (purpose or "?") == "saas" or month is None:
                        continue
                    out[owner or "?"][month] += dec(r[5])
    return out


def close(a, b):
    return a == pytest.approx(float(b), abs=1e-6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_monthly_allocation_matches_brute_force(spark, rows):
    made = [line(p, u + "T10:00", s, k, lb, c) for p, u, s, k, lb, c in rows]
    df = lines_df(spark, made)

    got = {r["owner"]: r["cost"] for r in allocation.cost_by_owner(df, MARCH).collect()}
    want = expect_by_owner(rows)
    assert set(got) == set(want) and all(close(got[k], want[k]) for k in want)

    got = {(r["env"], r["owner"]): r["cost"] for r in allocation.cost_by_env(df, MARCH).collect()}
    want = expect_by_env(rows)
    assert set(got) == set(want) and all(close(got[k], want[k]) for k in want)

    got = {r["service"]: r for r in allocation.label_coverage(df, MARCH).collect()}
    want = expect_coverage(rows)
    assert set(got) == set(want)
    for s, (cost, labeled, diff) in want.items():
        assert close(got[s]["cost"], cost) and close(got[s]["diff"], diff)
        assert (got[s]["labeled_cost"] is None) == (labeled is None)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=20))
def test_retro_matches_brute_force(spark, rows):
    registry = [("a", "team-a", "cust", "saas"), ("b", "team-b", None, "dev"), ("b", "team-c", None, None), ("*", "ops", None, "dev")]
    skus = [("cpu", "Compute"), ("vat", "Tax"), ("cpu", "Compute")]
    made = [line(p, u + "T10:00", s, k, lb, c) for p, u, s, k, lb, c in rows]
    out = retro.retro_internal_by_owner(lines_df(spark, made), registry_df(spark, registry), skus_df(spark, skus), MARCH)
    got = {r["env_owner"]: (r["bpm"], r["pm"], r["cm"]) for r in out.collect()}
    want = expect_internal_by_owner(rows, registry, skus)
    assert set(got) == set(want)
    for owner, cells in want.items():
        for i, m in enumerate(retro.MONTH_COLUMNS):
            assert close(got[owner][i], cells.get(m, Decimal(0)))
