"""Toxic text by subword embeddings averaged into a linear softmax.

A text is the average of the vectors of its words' character n-grams, and a
softmax over that average gives the class (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017). Vectors and softmax are trained
jointly. A misspelt insult that training never saw shares most n-grams with
the right spelling, and so its vectors.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.text import LOWER, SPACE, portions, prefix_hash, span_hash

LENGTHS = (3, 4, 5, 6)  # bytes of a character n-gram, word borders included
BUCKETS = 1 << 17
DIMENSIONS = 8
RARE = 4  # n-grams of fewer training documents have no vector
DECAY = 3e-4  # pull of the vectors towards zero
SHARPNESS = 100.0  # temperature: a few words in a hundred decide a text


def _subwords(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at each place of the padded text,
    and the number of n-grams before each document's start.

    N-grams lie in one word; a border on either side counts as a character.
    """
    docs = len(offsets) - 1
    padded = np.full(len(data) + docs + 1, 0x20, np.uint8)
    place = np.arange(len(data)) + np.repeat(np.arange(docs), np.diff(offsets)) + 1
    padded[place] = np.where(SPACE[data], np.uint8(0x20), LOWER[data])
    begin = offsets + np.arange(docs + 1)
    sums = prefix_hash(padded)
    spaces = np.append(0, np.cumsum(padded == 0x20))
    for n in LENGTHS:
        start = np.arange(max(0, len(padded) - n + 1))
        start = start[spaces[start + n - 1] == spaces[start + 1]]  # no space but at the ends
        yield (span_hash(sums, start, start + n) >> np.uint64(47)).astype(np.int64), np.searchsorted(start, begin)


def _bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text, and how often it has them."""
    for _, _, offsets, data in portions(texts, 1 << 18):
        found = list(_subwords(offsets, data))
        for i in range(len(offsets) - 1):
            yield np.unique(np.concatenate([b[at[i] : at[i + 1]] for b, at in found]), return_counts=True)


@dataclass
class ToxicityModel:
    """What is left of vectors and softmax for scoring: as both are linear,
    each bucket's share in the log-odds is one number."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        out = np.empty(len(column))
        for row, end, offsets, data in portions(column):
            total, count = np.zeros(end - row), np.zeros(end - row)
            for bucket, at in _subwords(offsets, data):
                sums = np.append(0, np.cumsum(self.weights[bucket]))
                total += sums[at[1:]] - sums[at[:-1]]
                count += np.diff(at)
            out[row:end] = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))
        return out


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 30, rate: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax on labelled texts with Adam. Both classes weigh
    alike however rare one is, so that a score of one half lies between them.
    With no text of one class, every score is the other class."""
    positives = float(toxic.sum())
    if positives in (0.0, float(len(toxic))):
        return ToxicityModel(np.zeros(BUCKETS), 30.0 if positives else -30.0)
    # What only a few documents contain says who wrote them, not what class they are.
    rows = np.zeros(BUCKETS, np.int64)
    for bucket, _ in _bags(texts):
        rows[bucket] += 1
    common = rows >= RARE
    bags = []
    for bucket, n in _bags(texts):
        used = common[bucket]
        bags.append((bucket[used].astype(np.int32), np.minimum(n[used], 65535).astype(np.uint16), SHARPNESS / max(1, n.sum())))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 1, DIMENSIONS + 1).astype(np.float32)  # toxic minus clean; the last is the bias
    weight = np.where(toxic == 1, len(toxic) / (2 * positives), len(toxic) / (2 * (len(toxic) - positives)))
    state = [np.zeros_like(x) for x in (vectors, vectors, softmax, softmax)]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(toxic))
        for batch in np.array_split(order, max(1, len(order) // 512)):
            doc = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            bucket = np.concatenate([bags[i][0] for i in batch])
            share = np.concatenate([bags[i][1] * np.float32(bags[i][2]) for i in batch])
            odds = np.bincount(doc, share * (vectors @ softmax[:-1])[bucket], len(batch)) + softmax[-1]
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[batch]) * weight[batch] / len(batch)
            pull = np.bincount(bucket, share * error[doc], BUCKETS).astype(np.float32)
            slopes = (np.outer(pull, softmax[:-1]) + np.float32(DECAY) * vectors, np.append(pull @ vectors, error.sum()).astype(np.float32))
            step += 1
            fade = rate * (1 - epoch / epochs)
            for x, slope, mean, square in zip((vectors, softmax), slopes, state[::2], state[1::2]):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                x -= fade * 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    del bags
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)  # thousands of small arrays: hand their memory back
    weights = np.where(common, vectors @ softmax[:-1], 0).astype(np.float64) * SHARPNESS
    return ToxicityModel(weights, float(softmax[-1]))


def fit(documents: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled documents of each class,
    those with the smallest hash of doc_id. Labels other than 0 and 1 and
    labels without a document don't count."""
    pick = None
    for toxic in (0, 1):
        rows = labels.where(F.col("toxic") == toxic).select("doc_id", F.lit(toxic).alias("toxic")).distinct()
        rows = rows.join(documents.select("doc_id"), "doc_id", "left_semi")
        rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        pick = rows if pick is None else pick.unionByName(rows)
    found = documents.select("doc_id", "text").join(F.broadcast(pick), "doc_id").select("doc_id", "text", "toxic").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("text", "ascending")]).combine_chunks()
    text = found.column("text").combine_chunks() if len(found) else pa.array([], pa.string())
    model = train(text, found.column("toxic").to_numpy().astype(np.float64))
    del found, text
    pa.default_memory_pool().release_unused()
    return model


def score_documents(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """The documents with a column ``name``: the probability that the text is
    toxic. Null and empty texts get the model's bias. A column of that name
    is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(text))

    return documents.withColumn(name, toxicity("text"))
