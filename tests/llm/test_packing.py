"""Packing: every token lies in one sequence, lengths are powers of two."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
import tokenizers

from costlens.llm.packing import binary_lengths, pack_documents, write_buckets
from costlens.llm.tokens import byte_tokens, tokenizer_file

SCHEMA = "doc_id long, text string, length string"


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


@lru_cache
def plain_tokenizer(path: str) -> tokenizers.Tokenizer:
    plain = tokenizers.Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return plain


def ids_of(path: str, text: str | None) -> list[int]:
    return [*plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1]


def test_binary_lengths():
    assert binary_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert binary_lengths(1, 2048) == [1]
    assert binary_lengths(2048, 2048) == [2048]


def test_sequences_hold_each_text_once(spark, tokenizer, tmp_path):
    texts = [None, "", "one", "one", "<|endoftext|> café ▁\n\n  x", "many words " * 4000, " " * 1_200_000 + "end"]
    rows = [(None if i == 2 else min(i, 5), t, "clashing name") for i, t in enumerate(texts)]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer)
    path = str(tmp_path / "buckets")
    write_buckets(packed, path, files=2)
    stored = spark.read.parquet(path).collect()
    assert len({r["sequence_id"] for r in stored}) == len(stored)
    assert all(r["length"] in {1 << k for k in range(12)} and r["offset"] == 0 for r in stored)
    by_id = sorted(stored, key=lambda r: r["sequence_id"])
    assert [r["length"] for r in by_id] == sorted(r["length"] for r in stored)
    # Rows that share an id are told apart by their number of tokens.
    found = defaultdict(list)
    for r in sorted(stored, key=lambda r: r["start"]):
        assert r["start"] == len(found[r["doc_id"], r["doc_tokens"]])
        found[r["doc_id"], r["doc_tokens"]] += np.frombuffer(r["ids"], "<u4").tolist()
    expected = {(i, len(ids)): ids for i, t, _ in rows for ids in [ids_of(tokenizer, t)]}
    assert found == expected


def test_empty_table_and_wrong_length(spark, tokenizer):
    nothing = spark.createDataFrame([], SCHEMA)
    assert pack_documents(nothing, tokenizer).collect() == []
    with pytest.raises(ValueError):
        pack_documents(nothing, tokenizer, longest=1000)


def test_tokens_are_those_of_the_reference_library(tokenizer):
    samples = [f"a{chr(c)} b{chr(c)}{chr(c)}1 {chr(c)}x" for c in range(1, 0xD800, 7)]
    tokens = byte_tokens(tokenizer)
    for text in samples:
        ids = tokens.encode(text).tolist()
        assert ids == ids_of(tokenizer, text)[:-1]
        assert b"".join(tokens.token[i] for i in ids).decode() == text
