"""Aligned tokens against a plain comparison of byte offsets."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from functools import reduce
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm import alignment, jobs
from costlens.llm.tokens import byte_tokens, piece_tokens, tokenizer_file

SCHEMA = "doc_id long, text string, links string"


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_groups(files, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text, one byte after another."""
    a, b = byte_tokens(files[0]), piece_tokens(files[1])
    ids = (a.encode(" " + text).tolist(), b.encode(text).tolist()) if text else ([], [])
    if any(b"".join(t.token[i] for i in x) != (" " + text).encode() for t, x in zip((a, b), ids) if text):
        return []
    ends = []
    for t, x in zip((a, b), ids):
        total, at = 0, {}
        for i in x:
            total += len(t.token[i])
            at[total] = i
        ends.append(at)
    shared = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in shared]
    for side, at in enumerate(ends):
        for end, i in at.items():
            groups[bisect_left(shared, end)][side].append(i)
    return groups


def made_up_texts() -> list[str | None]:
    r = random.Random(4)
    words = ["naïve", "tokenization", "don't", "  ", "\n", "12,345.67", "日本語", "x" * 40, "Привет", "😀", "\t\t", "é", "<|endoftext|>", "<s>", "the", " ", "\r\n"]
    texts = [" ".join(r.choices(words, k=r.randint(1, 40))) for _ in range(40)]
    return [None, "", " ", "a", " a ", "a▁b", "\n", "no_space" * 100, *texts, "one two  three\n" * 3000, "日本" * 3000 + " x y  z " * 100]


def as_lists(groups: alignment.Groups) -> list[tuple[list[int], list[int]]]:
    a, b, a_sizes, b_sizes = (list(x) for x in groups)
    assert (len(a), len(b)) == (sum(a_sizes), sum(b_sizes))
    a, b = iter(a), iter(b)
    return [(list(islice(a, n)), list(islice(b, m))) for n, m in zip(a_sizes, b_sizes)]


def test_any_order_of_joining_gives_the_same_groups(files):
    r = random.Random(6)
    for text in filter(None, made_up_texts()[:50]):
        cut = [alignment.parts(" " + text, border, 5) for border in (alignment.BYTE_BORDER, alignment.PIECE_BORDER)]
        found = [alignment.part_fragment(*files, *a, *b) for a, b in zip(*cut)]
        left = reduce(alignment.join, found)
        while len(found) > 1:
            i = r.randrange(len(found) - 1)
            found[i : i + 2] = [alignment.join(*found[i : i + 2])]
        for whole in (left, found[0]):
            assert (as_lists(alignment._as_groups(whole)) if whole.valid else []) == plain_groups(files, text), text


def test_fragments_close_across_parts():
    """Tokens (made up) that end together only with those of the next part."""
    tokens = lambda *ends: alignment.Tokens(np.array(ends), np.array(ends))
    x = alignment.fragment(alignment.Open(tokens(2, 5, 9), tokens(5, 7)))
    y = alignment.fragment(alignment.Open(tokens(14, 20), tokens(9, 11, 20)))
    assert as_lists(alignment._as_groups(alignment.join(x, y))) == [([2, 5], [5]), ([9], [7, 9]), ([14, 20], [11, 20])]


def test_aligned_documents_and_counts(spark, files):
    texts = [*made_up_texts(), "the the", "the the"]
    rows = [(None if i == 9 else i, t, "clashing name") for i, t in enumerate(texts)]
    aligned = alignment.align_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), *files, part=1000)
    expected = {i: plain_groups(files, t) for i, t, _ in rows}
    counts = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    keyed = aligned.withColumn("key", F.xxhash64("doc_id", "groups")).dropDuplicates(["doc_id"])
    weights = {r["key"]: r for r in alignment.weigh_links(keyed, alignment.count_pairs(aligned), "key").collect()}
    found = keyed.collect()
    assert len(found) == len(rows)
    for r in found:
        groups = expected[r["doc_id"]]
        assert (r["n_a"], r["n_b"]) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        links = [(a[-1], b[-1]) for a, b in groups]
        assert [tuple(x) for x in r["links"]] == links
        assert r["groups"] == ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        if links:
            assert weights[r["key"]]["count_sum"] == sum(counts[x] for x in links)
            assert weights[r["key"]]["n_best"] == sum(counts[x] == most[x[1]] for x in links)


def test_job_over_a_table(spark, files):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    found = jobs.aligned_tokens(spark, tables).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert len(found) == len(texts)
    expected = {i: plain_groups(files, t) for i, t in texts.items()}
    counts = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    most = {b: 0 for _, b in counts}
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in found:
        groups = expected[r["doc_id"]]
        written = ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        links = [(a[-1], b[-1]) for a, b in groups]
        assert r["n_best"] == sum(counts[x] == most[x[1]] for x in links) and r["count_sum"] == sum(counts[x] for x in links)
        assert r["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_empty_table(spark, files):
    aligned = alignment.align_documents(spark.createDataFrame([], SCHEMA), *files)
    assert aligned.collect() == []
    assert alignment.weigh_links(aligned, alignment.count_pairs(aligned), "doc_id").collect() == []
