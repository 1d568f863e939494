"""Hand-computed cases for the cost reports, on fifteen made-up lines."""

from __future__ import annotations

import pytest

from builders import line, lines_df, registry_df, skus_df

from costlens import schemas
from costlens.functions.period import Period
from costlens.operators import allocation, registry, retro, summary
from costlens.plans import cost_jobs

MARCH = Period(2024, 3)

LINES = [
    line("2024-01-10", "2024-01-10T10:00", "Compute", "cpu", [("env", "prod"), ("used_by", "ops")], 100),
    line("2024-02-10", "2024-02-10T10:00", "Compute", "cpu", [("env", "dev2"), ("used_by", "web")], 40),
    # Ingested in March, used in February: the two clocks disagree.
    line("2024-03-01", "2024-02-29T23:00", "Compute", "cpu", [("env", "dev2"), ("used_by", "web")], 6),
    line("2024-03-01", "2024-03-01T00:00", "Compute", "cpu", [("env", "dev2"), ("used_by", "web")], 4),
    line("2024-03-05", "2024-03-05T10:00", "Compute", "cpu", [("env", "prod")], 50),
    line("2024-03-05", "2024-03-05T10:00", "Storage", "disk", [("used_by", "ops")], 20),
    line("2024-03-05", "2024-03-05T10:00", "Storage", "disk", [], 5),
    line("2024-03-06", "2024-03-06T10:00", "Compute", "gpu", [("env", "dev"), ("used_by", "ml")], 30),
    line("2024-03-07", "2024-03-07T10:00", "Compute", "cpu", [("env", "prod"), ("used_by", "ops")], -15),
    line("2024-03-31", "2024-03-31T10:00", "Invoice", "vat", None, 9),
    # Late arrival: ingested in April, used in March.
    line("2024-04-01", "2024-03-31T23:00", "Compute", "cpu", [("env", "dev2"), ("used_by", "web")], 7),
    line("2024-03-08", "2024-03-08T10:00", "Compute", "cpu", [("env", "qa"), ("used_by", "web")], 2),
    line("2024-03-08", "2024-03-08T10:00", "Compute", "cpu", [("env", "qa"), ("used_by", "ml")], 20),
    line("2024-03-09", "2024-03-09T10:00", "Compute", "cpu", [("env", "idle"), ("used_by", "ops")], 0),
    line("2024-03-09", "2024-03-09T10:00", "Compute", "cpu", None, 3),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return (
        lines_df(spark, LINES),
        registry_df(spark, [("prod", "ops", "acme", "saas"), ("dev2", "web", None, "dev")]),
        skus_df(spark, [("cpu", "Compute"), ("disk", "Storage"), ("vat", "Tax")]),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_retro_internal_by_owner(inputs):
    out = retro.retro_internal_by_owner(*inputs, MARCH)
    assert out.columns == ["env_owner", "currency", "bpm", "pm", "cm"]
    assert rows(out) == [("?", "USD", 0.0, 0.0, 80.0), ("web", "USD", 0.0, 46.0, 11.0)]


def test_retro_internal_by_purpose(inputs):
    out = retro.retro_internal_by_purpose(*inputs, MARCH)
    assert rows(out) == [("?", "?", "USD", 0.0, 0.0, 80.0), ("web", "dev", "USD", 0.0, 46.0, 11.0)]


def test_retro_saas_by_customer(inputs):
    assert rows(retro.retro_saas_by_customer(*inputs, MARCH)) == [("ops", "acme", "USD", 100.0, 0.0, 50.0)]


def test_retro_fact_and_dataset(inputs):
    fact = retro.retro_fact(retro.attributed_lines(*inputs, MARCH.lookback_start))
    # Lines 12 and 13 share every key and merge.
    assert fact.count() == 11
    dataset = retro.retro_dataset(*inputs, MARCH)
    assert dataset.count() == 10
    assert sum(r["cost"] for r in dataset.collect()) == pytest.approx(287.0)


def test_retro_parts_add_up(inputs):
    """SaaS plus internal equals the whole retrospective, month by month."""
    lines, reg, skus = inputs
    whole = retro.monthly_pivot(
        retro.exclude_tax(retro.attributed_lines(lines, reg, skus, MARCH.lookback_start)),
        MARCH.retro_months,
        [],
        retro.MONTH_COLUMNS,
    ).first()
    saas = retro.retro_saas_by_customer(lines, reg, skus, MARCH).collect()
    internal = retro.retro_internal_by_owner(lines, reg, skus, MARCH).collect()
    for m in retro.MONTH_COLUMNS:
        assert whole[m] == pytest.approx(sum(r[m] for r in saas) + sum(r[m] for r in internal))


def test_cost_by_owner(inputs):
    assert rows(allocation.cost_by_owner(inputs[0], MARCH)) == [("ml", "USD", 50.0), ("ops", "USD", 20.0), ("web", "USD", 12.0)]


def test_cost_by_env(inputs):
    assert rows(allocation.cost_by_env(inputs[0], MARCH)) == [
        ("prod", "?", "USD", 50.0),
        ("dev", "ml", "USD", 30.0),
        ("qa", "ml", "USD", 20.0),
        ("dev2", "web", "USD", 10.0),
        ("qa", "web", "USD", 2.0),
    ]


def test_cost_by_service(inputs):
    assert rows(allocation.cost_by_service(inputs[0], MARCH)) == [("Compute", "USD", 115.0), ("Storage", "USD", 25.0)]
    assert rows(allocation.cost_by_labeled_service(inputs[0], MARCH)) == [("Compute", "USD", 112.0)]


def test_label_coverage(inputs):
    assert rows(allocation.label_coverage(inputs[0], MARCH)) == [
        ("Compute", "USD", 115.0, 112.0, 3.0),
        ("Storage", "USD", 25.0, None, 25.0),
    ]


def test_repeated_label_multiplies(spark):
    one = lines_df(
        spark,
        [line("2024-03-02", "2024-03-02T10:00", "Compute", "cpu", [("env", "a"), ("env", "b"), ("used_by", None)], 10)],
    )
    assert rows(allocation.label_coverage(one, MARCH)) == [("Compute", "USD", 10.0, 20.0, -10.0)]
    assert rows(allocation.cost_by_owner(one, MARCH)) == [(None, "USD", 10.0)]


def test_registry_sync(inputs):
    lines, reg, _ = inputs
    pairs = registry.distinct_env_owners(lines)
    assert sorted(rows(pairs)) == sorted(
        [("prod", "ops"), ("dev2", "web"), ("dev", "ml"), ("qa", "web"), ("qa", "ml")]
    )
    assert sorted(rows(registry.new_environments(pairs, reg))) == [("dev", "ml"), ("qa", "ml")]
    assert rows(registry.new_environments(pairs, reg, match="substring")) == [("qa", "ml")]
    synced = registry.append_registry(reg, registry.new_environments(pairs, reg))
    assert synced.count() == 4
    # A second sync adds nothing.
    assert registry.new_environments(pairs, synced).count() == 0


def test_summary_sections(inputs):
    material = summary.material_cost(allocation.cost_by_env(inputs[0], MARCH))
    assert sorted(r["env"] for r in material.collect()) == ["dev", "prod", "qa"]
    totals = summary.report_totals(material, ["env", "owner"], ["cost"]).collect()
    total = [r for r in totals if r["is_total"]]
    assert len(total) == 1 and total[0]["env"] == "Total" and total[0]["cost"] == 100.0
    shares = {r["owner"]: r["share_pct"] for r in summary.owner_cost_share(material).collect()}
    assert shares == {"?": 50.0, "ml": 50.0}


def test_monthly_summary_and_report_read_back(spark, inputs, tmp_path):
    for name, df in zip(("billing_lines", "env_registry", "sku_categories"), inputs):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    totals = {(r["section"], r["month"], r["currency"]): r["amount"] for r in cost_jobs.monthly_summary(spark, str(tmp_path), "2024-03").where("is_total").collect()}
    months = ("2024-01", "2024-02", "2024-03")
    want = {"saas_by_customer": (100.0, 0.0, 50.0), "internal_by_owner": (0.0, 46.0, 91.0), "internal_by_purpose": (0.0, 46.0, 91.0)}
    assert totals == {(s, m, "USD"): a for s, amounts in want.items() for m, a in zip(months, amounts)} | {("env_owner", "2024-03", "USD"): 100.0}
    back = cost_jobs.read_back_env_report(spark, str(tmp_path), "2024-03")
    assert sorted(rows(back.where("not is_total").select("env", "owner", "currency", "cost"))) == [
        ("dev", "ml", "USD", 30.0), ("prod", "?", "USD", 50.0), ("qa", "ml", "USD", 20.0),
    ]
    assert rows(back.where("is_total").select("env", "currency", "cost")) == [("Total", "USD", 100.0)]


def test_totals_add_rounded_cells(spark):
    df = spark.createDataFrame([("a", "EUR", 1.005), ("b", "EUR", 2.675), ("c", "EUR", 0.004)], "k string, currency string, cost double")
    out = summary.report_totals(df, ["k"], ["cost"]).collect()
    body = {r["k"]: r["cost"] for r in out if not r["is_total"]}
    assert body == {"a": 1.0, "b": 2.68, "c": 0.0}
    assert [r["cost"] for r in out if r["is_total"]] == [3.68]


def test_empty_section_has_no_total(spark):
    df = spark.createDataFrame([], "k string, currency string, cost double")
    out = summary.report_totals(df, ["k"], ["cost"]).collect()
    assert [(r["k"], r["cost"], r["is_total"]) for r in out] == []


def test_display_text(spark):
    df = spark.createDataFrame([("a", "EUR", 1234.5), ("b", "EUR", 0.125)], "k string, currency string, cost double")
    shown = summary.as_display_text(summary.report_totals(df, ["k"], ["cost"]), ["cost"]).collect()
    assert [(r["k"], r["cost"]) for r in shown] == [("a", "1,234.50"), ("b", "0.12"), ("Total", "1,234.6")]
    share = spark.createDataFrame([(12.5,)], "share_pct double").select(summary.share_text().alias("s")).first()
    assert share["s"] == "12.5%"


def test_purpose_section_rolls_up_to_owner_section(spark, sf001):
    by_owner = {(r["env_owner"], r["currency"]): r for r in cost_jobs.retro_internal_by_owner(spark, sf001, "2024-12").collect()}
    rolled = {}
    for r in cost_jobs.retro_internal_by_purpose(spark, sf001, "2024-12").collect():
        acc = rolled.setdefault((r["env_owner"], r["currency"]), [0.0, 0.0, 0.0])
        for i, m in enumerate(retro.MONTH_COLUMNS):
            acc[i] += r[m]
    assert set(rolled) == set(by_owner)
    for owner, sums in rolled.items():
        for i, m in enumerate(retro.MONTH_COLUMNS):
            assert sums[i] == pytest.approx(by_owner[owner][m], abs=1e-6)


def test_env_allocation_sums_to_labeled_spend(spark, sf001):
    from pyspark.sql import functions as F

    from costlens.functions.labels import label_count
    from costlens.sources.tables import scan_line_items

    lines = scan_line_items(spark, f"{sf001}/billing_lines.parquet")
    by_env = sum(r["cost"] for r in allocation.cost_by_env(lines, Period(2024, 12)).collect())
    month = allocation.positive_cost(allocation.in_month(lines, Period(2024, 12)))
    # Each line counts once per (env value, used_by value or none) pair.
    pairs = F.col("cost") * label_count("env") * F.greatest(label_count("used_by"), F.lit(1))
    expected = month.agg(F.sum(pairs)).first()[0]
    assert by_env == pytest.approx(expected, rel=1e-9)


def test_currencies_are_never_added(spark):
    def charge(currency, cost):
        row = line("2024-03-02", "2024-03-02T10:00", "Compute", "cpu", [("env", "prod"), ("used_by", "ops")], cost)
        return tuple(currency if field.name == "currency" else value for field, value in zip(schemas.LINE_ITEMS, row))

    lines = lines_df(spark, [charge("USD", 30), charge("EUR", 12), charge("EUR", 8), charge("EUR", -5)])
    assert rows(allocation.cost_by_owner(lines, MARCH)) == [("ops", "USD", 30.0), ("ops", "EUR", 20.0)]
    material = summary.material_cost(allocation.cost_by_env(lines, MARCH))
    totals = summary.report_totals(material, ["env", "owner"], ["cost"]).where("is_total")
    assert sorted((r["currency"], r["cost"]) for r in totals.collect()) == [("EUR", 20.0), ("USD", 30.0)]
    assert {r["share_pct"] for r in summary.owner_cost_share(material).collect()} == {100.0}
    owned = registry_df(spark, [("prod", "ops", None, "dev")])
    out = retro.retro_internal_by_owner(lines, owned, skus_df(spark, []), MARCH)
    assert rows(out) == [("ops", "EUR", 0.0, 0.0, 20.0), ("ops", "USD", 0.0, 0.0, 30.0)]


def test_tiny_charges_count(spark):
    tiny = lines_df(spark, [line("2024-03-02", "2024-03-02T10:00", "Compute", "cpu", None, 0.0000001)] * 1000)
    assert rows(allocation.cost_by_service(tiny, MARCH)) == [("Compute", "USD", pytest.approx(0.0001))]
