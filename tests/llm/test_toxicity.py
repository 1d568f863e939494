"""Held-out accuracy of the toxicity classifier."""

from __future__ import annotations

import os

from costlens.llm import jobs


def test_finds_most_toxic_texts_where_they_are_rare(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic in (0, 1)")
    found = jobs.toxic_documents(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    toxic = found["toxic"] == 1
    assert toxic.mean() < 0.15
    assert found["predicted"][toxic].mean() >= 0.85
    assert found["predicted"][~toxic].mean() <= 0.03
