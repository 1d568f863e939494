"""Label lookups on made-up label arrays, under both ANSI settings."""

from __future__ import annotations

import pytest

from costlens.functions.labels import label_count, label_values

ROWS = [
    (1, None),
    (2, []),
    (3, [("env", "a"), ("env", None), ("Env", "b")]),
    (4, [("used_by", "x")]),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_label_count_and_values(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [(i, None if l is None else [{"key": k, "value": v} for k, v in l]) for i, l in ROWS],
            "id int, labels array<struct<key:string,value:string>>",
        )
        got = {r["id"]: (r["n"], r["v"]) for r in df.select("id", label_count("env").alias("n"), label_values("env").alias("v")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == {1: (0, None), 2: (0, []), 3: (2, ["a", None]), 4: (0, [])}
