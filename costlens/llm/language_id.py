"""The language of a text, by one character n-gram model per language.

Each language has an interpolated Kneser-Ney model over four characters. The
counts of the longest n-grams lie in sorted arrays, those of shorter ones in
small dense tables. A text goes to the language with the lowest cross-entropy
per character; texts that are odd for that language too are not relied on.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.text import portions

LETTERS = 62  # most frequent letters of all languages; others share a symbol
SIZE = 64
DISCOUNT = 0.75
UNKNOWN = "und"
_tables: dict[str, np.ndarray] = {}


def _symbols(alphabet: str) -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter."""
    if alphabet not in _tables:
        table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000) * np.uint8(SIZE - 1)
        for i, letter in enumerate(alphabet, 1):
            table[[ord(x) for x in (letter, letter.upper()) if len(x) == 1]] = i
        _tables[alphabet] = table
    return _tables[alphabet]


def _grams(offsets: np.ndarray, data: np.ndarray, alphabet: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of every four symbols, where each document's begin, and its
    number of letters. Runs of other characters are one border."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begin = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    symbol = _symbols(alphabet)[points]
    docs = len(offsets) - 1
    line = np.zeros(len(points) + 5 * docs, np.uint8)  # four borders before each text, one after
    line[np.arange(len(points)) + np.repeat(np.arange(docs), np.diff(begin)) * 5 + 4] = symbol
    keep = np.append(True, (line[1:] != 0) | (line[:-1] != 0))
    first = begin[:-1] + 5 * np.arange(docs)
    keep[(first[:, None] + np.arange(4)).ravel()] = True
    at = np.append(0, np.cumsum(keep))[np.append(first, len(line))]
    line = line[keep].astype(np.int32)
    code = np.zeros(len(line), np.int32)
    code[3:] = (line[:-3] << 18) | (line[1:-2] << 12) | (line[2:-1] << 6) | line[3:]
    code[(at[:-1, None] + np.arange(3)).ravel()] = 0
    letters = np.diff(np.append(0, np.cumsum(symbol != 0))[begin])
    return code, at, letters


def _kneser_ney(codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of one language: sorted four-grams, their probability beyond what
    shorter ones give, the weight of shorter ones per context, and the dense
    probabilities of three-grams."""
    keys, counts = np.unique(codes, return_counts=True)
    lower = np.full(SIZE, 1 / SIZE)
    types = keys
    levels = []
    for n in (3, 2, 1):  # how many different symbols stand before each n-gram
        types, seen = np.unique(types & (SIZE**n - 1), return_counts=True)
        levels.append((n, types, seen))
    for n, types, seen in reversed(levels):
        dense = np.zeros(SIZE**n)
        dense[types] = seen
        dense = dense.reshape(-1, SIZE)
        total = np.maximum(dense.sum(1, keepdims=True), 1)
        weight = np.where(dense.sum(1, keepdims=True) > 0, DISCOUNT * (dense > 0).sum(1, keepdims=True) / total, 1)
        rest = lower.reshape(-1, SIZE) if n < 3 else np.tile(lower.reshape(-1, SIZE), (SIZE, 1))
        rest = np.tile(rest, (len(dense) // len(rest), 1))
        lower = np.maximum(dense - DISCOUNT, 0) / total + weight * rest
    context, begin = np.unique(keys >> 6, return_index=True)
    total = np.add.reduceat(counts, begin)
    weight = np.ones(SIZE**3)
    weight[context] = DISCOUNT * np.diff(np.append(begin, len(keys))) / total
    own = (counts - DISCOUNT) / total[np.searchsorted(context, keys >> 6)]
    return keys.astype(np.int32), own.astype(np.float32), weight.astype(np.float32), lower.ravel().astype(np.float32)


@dataclass
class LanguageModel:
    """One model per language, and the cross-entropy above which a text is
    not like the language's training texts."""

    languages: list[str]
    alphabet: str
    models: list[tuple[np.ndarray, ...]]
    limits: np.ndarray

    def _log(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of the last symbol of each code, per language."""
        out = np.empty((len(codes), len(self.models)), np.float32)
        for i, (keys, own, weight, lower) in enumerate(self.models):
            p = weight[codes >> 6] * lower[codes & (SIZE**3 - 1)]
            at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
            out[:, i] = np.log(p + np.where(keys[at] == codes, own[at], 0))
        return out

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and
        whether the text has letters."""
        out, lettered = np.zeros((len(column), len(self.models))), np.zeros(len(column), bool)
        place = np.empty(SIZE**4, np.int32)
        for row, end, offsets, data in portions(column):
            codes, at, letters = _grams(offsets, data, self.alphabet)
            there = np.zeros(SIZE**4, bool)
            there[codes] = True
            distinct = np.flatnonzero(there)
            place[distinct] = np.arange(len(distinct))
            log = self._log(distinct)[place[codes]]
            out[row:end] = -np.add.reduceat(log, at[:-1], axis=0, dtype=np.float64) / np.diff(at)[:, None]
            lettered[row:end] = letters > 0
        return out, lettered


def train(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Fit one model per language that the texts are labelled with."""
    letters = Counter()
    for text in texts.to_pylist():
        letters.update((text or "").lower())
    alphabet = "".join(x for x, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0])) if x.isalpha())[:LETTERS]
    known, models = sorted(set(languages)), []
    for language in known:
        own = texts.filter(pa.array([x == language for x in languages]))
        models.append(_kneser_ney(np.concatenate([_grams(offsets, data, alphabet)[0] for _, _, offsets, data in portions(own)])))
    model = LanguageModel(known, alphabet, models, np.zeros(len(known)))
    entropy, _ = model.entropies(texts)
    of = np.array([known.index(x) for x in languages], int)
    for i in range(len(known)):
        own = entropy[of == i, i]
        model.limits[i] = own.mean() + 4 * own.std() + 0.1
    return model


def fit(documents: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Fit on at most ``rows_per_language`` documents of each value of
    ``lang``, those with the smallest hash of doc_id."""
    known = documents.where("lang is not null and text is not null")
    languages = [r[0] for r in known.select("lang").distinct().collect()]
    ids = None
    for language in sorted(languages):
        rows = known.where(F.col("lang") == language).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_language)
        ids = rows if ids is None else ids.unionByName(rows)
    if ids is None:
        return LanguageModel([], "", [], np.zeros(0))
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id", "left_semi").toArrow().sort_by("doc_id")
    return train(rows.column("text").combine_chunks(), rows.column("lang").to_pylist())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with a column ``language``: its ``name``, a ``score`` from
    0 to 1 (the share of the best language, entropies weighed as for 20
    characters), and whether it is ``reliable``.

    Null texts, texts without a letter and models without a language give
    ``und`` with score 0. A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("name string, score double, reliable boolean")
    def language(text: pa.Array) -> pa.Array:
        m = shared.value
        if not m.languages:
            return pa.array([{"name": UNKNOWN, "score": 0.0, "reliable": False}] * len(text))
        entropy, lettered = m.entropies(text)
        best = entropy.argmin(1)
        least = entropy[np.arange(len(best)), best]
        score = np.where(lettered, 1 / np.exp(-20 * (entropy - least[:, None])).sum(1), 0.0)
        name = np.where(lettered, np.array(m.languages, object)[best], UNKNOWN)
        return pa.StructArray.from_arrays(
            [pa.array(name, pa.string()), pa.array(score), pa.array(lettered & (least <= m.limits[best]))], ["name", "score", "reliable"]
        )

    return documents.withColumn("language", language("text"))
