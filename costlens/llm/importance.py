"""Choosing documents that read like a target, by importance resampling.

Two bag-of-n-grams models over hashed buckets, one of the target texts and
one of all texts, give each document a ratio of likelihoods. Adding Gumbel
noise and taking the largest samples without replacement in proportion to
that ratio (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import Workspace
from costlens.llm.text import gram_hashes, portions, word_hashes

BITS = 14
# Cells per unit of the noisy score, for finding the cut.
CELLS = 64


def _buckets(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the texts' words, then of their word pairs, and where each
    document's begin; pairs over the end of a document are left out."""
    words, at = word_hashes(offsets, data)
    yield (words >> np.uint64(64 - BITS)).astype(np.int64), at
    inside = np.ones(max(0, len(words) - 1), bool)
    ends = at[1:-1] - 1
    inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    pairs = (gram_hashes(words, 2) >> np.uint64(64 - BITS)).astype(np.int64)
    yield pairs[inside], np.append(0, np.cumsum(inside))[np.minimum(at, len(inside))]


def log_ratios(documents: DataFrame, target: DataFrame, rows: int = 20_000) -> np.ndarray:
    """Per bucket, the log of its share in the target texts over that in all
    texts. ``target`` lists doc_ids, of which the ``rows`` with the smallest
    hash count; all documents do."""
    picked = target.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    marked = documents.select("doc_id", "text").join(F.broadcast(picked.withColumn("wanted", F.lit(True))), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            wanted = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            for row, end, offsets, data in portions(batch.column(0)):
                for bucket, at in _buckets(offsets, data):
                    counts[0] += np.bincount(bucket, minlength=1 << BITS)
                    counts[1] += np.bincount(bucket[np.repeat(wanted[row:end], np.diff(at))], minlength=1 << BITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << BITS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "all", "target"])

    sums = marked.select("text", "wanted").mapInArrow(run, "bucket long, all long, target long").groupBy("bucket").agg(F.sum("all"), F.sum("target"))
    shares = np.ones((2, 1 << BITS))
    for bucket, total, wanted in sums.collect():  # a row per bucket
        shares[:, bucket] += total, wanted
    shares /= shares.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def resample(documents: DataFrame, target: DataFrame, share: float = 0.5, sharpness: float = 100.0, seed: int = 1) -> DataFrame:
    """doc_id, score, keep: all documents, of which ``share`` are sampled.

    ``score`` is the mean log ratio of the text's words and word pairs, so
    long texts have no advantage; ``sharpness`` times it is the log of the
    sampling weight. Null and blank texts score 0. Noise depends on doc_id
    and ``seed`` alone. Other columns are not read.
    """
    spark = documents.sparkSession
    ratios = spark.sparkContext.broadcast(log_ratios(documents, target))

    @F.arrow_udf("double")
    def ratio(text: pa.Array) -> pa.Array:
        out = np.zeros(len(text))
        for row, end, offsets, data in portions(text):
            total, count = np.zeros(end - row), np.zeros(end - row)
            for bucket, at in _buckets(offsets, data):
                sums = np.append(0, np.cumsum(ratios.value[bucket]))
                total += sums[at[1:]] - sums[at[:-1]]
                count += np.diff(at)
            out[row:end] = total / np.maximum(count, 1)
        return pa.array(out)

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2**53
    scored = documents.select("doc_id", ratio("text").alias("score"))
    scored = Workspace(spark, "importance").put(scored.withColumn("noisy", F.col("score") * sharpness - F.log(-F.log(uniform))))
    # The cut lies in one narrow cell: all above it stay, and only its rows are ranked.
    cell = F.floor(F.col("noisy") * CELLS)
    left, cut = round(scored.count() * share), None
    for at, n in scored.groupBy(cell.alias("cell")).count().orderBy(F.desc("cell")).toLocalIterator():
        cut = at
        if n >= left:
            break
        left -= n
    if cut is None:
        return scored.select("doc_id", "score", F.lit(False).alias("keep"))
    last = scored.where(cell == cut).orderBy(F.desc("noisy"), "doc_id").select("noisy", "doc_id").limit(left)
    edge = last.orderBy("noisy", F.desc("doc_id")).first()
    keep = cell > cut
    if edge is not None:
        keep |= (F.col("noisy") > edge["noisy"]) | ((F.col("noisy") == edge["noisy"]) & (F.col("doc_id") <= edge["doc_id"]))
    return scored.select("doc_id", "score", F.coalesce(keep, F.lit(False)).alias("keep"))
