"""Runs of repeated words against all pairs of places and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from costlens.llm.periodic_runs import CommonWords, periodic_runs, summarise_runs

SCHEMA = "doc_id long, text string, runs string"


def brute_force(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length, period of each run, straight from its definition."""
    n, found = len(words), {}
    for p in range(1, n // repeats + 1):
        start = 0
        while start + p < n:
            stop = start
            while stop + p < n and words[stop] == words[stop + p]:
                stop += 1
            length = stop + p - start
            if stop > start and length >= max(shortest, repeats * p):
                found.setdefault((start, length), p)
            start = stop + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_texts() -> list[list[str]]:
    r = random.Random(5)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 500, ["a", "b"] * 30 + ["a", "c"] * 40]
    for letters in ("ab", "abc", "abcdefgh"):
        texts += [r.choices(letters, k=r.randint(1, 300)) for _ in range(40)]
    for _ in range(60):
        words = r.choices([f"w{i}" for i in range(60)], k=r.randint(0, 80))
        for _ in range(r.randint(1, 3)):
            words += r.choices("pqrstuvw", k=r.randint(1, 30)) * r.randint(2, 6)
            words += words[-r.randint(1, 9):]
        texts.append(words)
    return texts


def test_common_words_equal_a_plain_comparison():
    r = random.Random(3)
    words = np.array([*r.choices(range(2), k=300), *([0, 1, 1] * 60), *([7] * 200), -5])
    i, j = (np.array(x) for x in zip(*[(a, b) for a in range(0, len(words), 3) for b in range(0, len(words), 7) if a != b]))
    plain = [next(k for k in range(len(words)) if max(a, b) + k == len(words) or words[a + k] != words[b + k]) for a, b in zip(i, j)]
    assert CommonWords(words)(i, j).tolist() == plain


@pytest.mark.parametrize(("shortest", "repeats"), [(24, 3), (2, 2), (9, 4)])
def test_runs_equal_brute_force(spark, shortest, repeats):
    texts = made_up_texts()
    rows = [(i, "\t ".join(t) + "\n", "clashing name") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3), shortest, repeats).collect()}
    for i, words in enumerate(texts):
        expected = brute_force(words, shortest, repeats)
        assert [tuple(r) for r in found[i]["runs"]] == expected, i
        assert found[i]["n_words"] == len(words)
        assert found[i]["collapsed"] == collapse(words, expected)


def test_summary_and_odd_rows(spark):
    long = " ".join(map(str, range(150_000))) + " x y" * 50_000
    text = "go " * 30 + "x y z w " * 12 + "x"
    rows = [(1, text, None), (1, text, None), (None, "b " * 24, None), (3, None, None), (4, "", None), (5, long, None), (6, "Go go " * 12, None)]
    found = summarise_runs(periodic_runs(spark.createDataFrame(rows, SCHEMA))).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == 7 and found[0] == found[1]
    assert by_id[1][1:6] == (2, 0, 30, 1, 30_000)
    assert by_id[1]["runs_sha256"] == hashlib.sha256(b"0,30,1\n30,49,4\n").hexdigest()
    assert by_id[1]["collapsed_sha256"] == hashlib.sha256(b"go x y z w").hexdigest()
    assert by_id[None][1:6] == (1, 0, 24, 1, 24_000)
    empty = hashlib.sha256(b"").hexdigest()
    assert by_id[3][1:] == by_id[4][1:] == (0, None, None, None, None, empty, empty)
    assert by_id[5][1:6] == (1, 150_000, 100_000, 2, 50_000_000)
    assert by_id[6][1:6] == (1, 0, 24, 2, 12_000)
    assert summarise_runs(periodic_runs(spark.createDataFrame([], SCHEMA))).collect() == []
