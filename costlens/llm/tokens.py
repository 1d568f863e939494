"""Token ids of whole texts by the files of public tokenizers.

Files lie in a folder that every machine has; ``TOKENIZER_DIR`` names it where
a caller doesn't. Strings of special tokens inside a text are plain text, so a
document can't forge a boundary.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

# How byte-level BPE vocabularies of this kind cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file, by default in the folder of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable bytes are themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b and b != 0xAD]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteTokens:
    """Byte-level BPE from a ``tokenizers`` JSON file. ``token`` lists the
    bytes of each id, ``length`` their number."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        vocabulary = saved["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"])
        merged = [vocabulary[a + b] for a, b in merges]
        if saved.get("normalizer") or merged != sorted(merged):
            raise ValueError(f"{path}: not a plain byte-level BPE with ids in the order of its merges")
        special = {t["content"] for t in saved["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.token = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.token[i] = token
        self.length = np.array([len(t) for t in self.token])
        self._encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

        self._path = path

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a run of white space too long for its pattern matcher
            slower = tokenizers.Tokenizer.from_file(self._path)
            slower.encode_special_tokens = True
            return np.array(slower.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceTokens:
    """A ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token = [self._bytes(i) for i in range(self._model.vocab_size())]
        self.length = np.array([len(t) for t in self.token])

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        if self._model.is_control(i) or self._model.is_unknown(i):
            return b""
        return bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.uint32)


@lru_cache(maxsize=None)
def byte_tokens(path: str) -> ByteTokens:
    """The tokenizer of a file, loaded once a process."""
    return ByteTokens(path)


@lru_cache(maxsize=None)
def piece_tokens(path: str) -> PieceTokens:
    """The tokenizer of a file, loaded once a process."""
    return PieceTokens(path)
