"""Column helpers: money text and environment tags, on made-up values."""

from __future__ import annotations

from pyspark.sql import functions as F

from costlens.functions.money import format_amount, parse_amount
from costlens.functions.tags import env_tag, env_tag_missing, env_tag_usable, has_kind


def test_amount_text_round_trip(spark):
    df = spark.createDataFrame([(12.5,), (-0.000001,), (None,), (1234567.125,), (100.0,), (0.0,)], "v double")
    out = df.select(
        format_amount("v").alias("comma"),
        format_amount("v", decimal_comma=False).alias("dot"),
        parse_amount(format_amount("v")).cast("double").alias("back"),
    ).collect()
    assert [r["comma"] for r in out] == ["12,5", "-0,000001", None, "1234567,125", "100", "0"]
    assert [r["dot"] for r in out] == ["12.5", "-0.000001", None, "1234567.125", "100", "0"]
    assert [r["back"] for r in out] == [12.5, -0.000001, None, 1234567.125, 100.0, 0.0]


def test_env_tag_predicates(spark):
    rows = [({"env": "prod"},), ({"env": ""},), ({"env": None},), ({"Env": "prod"},), ({},), (None,)]
    df = spark.createDataFrame(rows, "tags map<string,string>")
    out = df.select(
        env_tag("tags").alias("v"), env_tag_missing("tags").alias("missing"), env_tag_usable("tags").alias("usable")
    ).collect()
    assert [r["v"] for r in out] == ["prod", "", None, None, None, None]
    assert [r["missing"] for r in out] == [False, False, True, True, True, True]
    assert [r["usable"] for r in out] == [True, False, False, False, False, False]


def test_has_kind_matches_supertypes(spark):
    df = spark.createDataFrame([(["gcp_disk", "volume"],), ([],), (None,)], "kinds array<string>")
    got = [r[0] for r in df.select(has_kind("volume")).collect()]
    assert got == [True, False, False]
    got = [r[0] for r in df.select(has_kind("gcp_disk", F.col("kinds"))).collect()]
    assert got == [True, False, False]
