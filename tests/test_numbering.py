"""Distributed numbering within groups against a brute-force numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from costlens.operators.numbering import number_within


def test_numbers_follow_order_within_groups(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        # One hot group holds most rows; null headlines and ties included.
        group = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        head = None if rnd.random() < 0.05 else f"h{rnd.randint(0, 80):03d}"
        rows.append((group, head, i))
    df = spark.createDataFrame(rows, "g string, h string, i int")
    out = number_within(df, ["g"], [F.col("h").asc_nulls_last(), F.col("i").asc()], partitions=7).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r)
    assert sum(len(v) for v in by_group.values()) == len(rows)
    for group, members in by_group.items():
        members.sort(key=lambda r: r["ordinal"])
        assert [r["ordinal"] for r in members] == list(range(1, len(members) + 1))
        keys = [((r["h"] is None), r["h"] or "", r["i"]) for r in members]
        assert keys == sorted(keys), group
