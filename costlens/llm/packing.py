"""Training sequences without padding, by splitting texts into powers of two.

A document of n tokens is cut by the binary digits of n, the longest pieces
first, and each piece is a sequence of its own (Pouransari et al., "Dataset
Decomposition: Faster LLM Training with Variable Sequence Length Curriculum",
2024). No sequence holds tokens of two documents, none is padded, and training
takes each batch from one bucket of equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.text import portions
from costlens.llm.tokens import byte_tokens

SEQUENCES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, descending."""
    rest = tokens % longest
    digits = [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]
    return [longest] * (tokens // longest) + digits


def pack_documents(documents: DataFrame, tokenizer: str, longest: int = 2048, end: int = 1) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE file, ``longest`` a power of
    two, ``end`` the id that closes each document. ``start`` counts the
    document's tokens before the sequence and ``ids`` holds the tokens as
    little-endian 32-bit numbers. ``sequence_id`` is unique and ascends by
    length: each bucket is one range of ids. ``offset`` is where the piece lies
    in its sequence, always 0.

    Each row of the documents is packed on its own, also where doc_id is null
    or repeated; a null or empty text has only its end. Texts are tokenised
    whole, one at a time, however long. An empty table gives no rows. Columns
    other than doc_id and text are not read. Nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(tokenizer)
        # Room for 2^34 sequences of a length in each of 2^24 tasks.
        first, made = TaskContext.get().partitionId() << 34, np.zeros(longest.bit_length(), np.int64)
        for batch in batches:
            for row, stop, _, _ in portions(batch.column(1)):
                of, start, length, ids, total = [], [], [], [], []
                for i in range(row, stop):
                    text = np.append(tokens.encode(batch.column(1)[i].as_py() or ""), end).astype("<u4")
                    at = 0
                    for n in binary_lengths(len(text), longest):
                        of.append(i)
                        start.append(at)
                        length.append(n)
                        ids.append(text[at : at + n].tobytes())
                        total.append(len(text))
                        at += n
                bucket = np.log2(length).astype(np.int64)
                number = np.empty(len(bucket), np.int64)
                for k in np.unique(bucket):
                    here = np.flatnonzero(bucket == k)
                    number[here] = (k << 58) + first + made[k] + np.arange(len(here))
                    made[k] += len(here)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(total, pa.int64()), pa.array(number), pa.array(np.zeros(len(of), np.int64))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SEQUENCES)


def write_buckets(sequences: DataFrame, path: str, files: int = 64, seed: int = 0) -> None:
    """Write the sequences for training: a folder for each length, in it at
    most ``files`` files, and in those the sequences in random order. Reruns
    with one seed give the same order."""
    order = F.xxhash64("sequence_id", F.lit(seed))
    dealt = sequences.repartition("length", F.pmod(order, F.lit(files)))
    dealt.sortWithinPartitions("length", order).write.partitionBy("length").parquet(path)
