"""Long strings that occur more than once in a corpus, cut from every text.

The corpus is parsed like a prefix-free parsing of a suffix array (Boucher et
al., "Prefix-free parsing for building big BWTs", 2019): a rolling hash picks
triggers that depend on the bytes around them alone, so equal strings are cut
into equal phrases wherever they stand. All windows that start within one
phrase are decided together:

- A phrase whose trigger string occurs once holds no repeated window.
- A phrase that occurs more than once, taken with the bytes that its last
  window reaches, holds only repeated windows.
- What is left are phrases at the ends of repeated passages. They form the
  dictionary; the windows in each distinct phrase are compared one by one.

Repeated text thus costs a few rows per phrase, not one per position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import Workspace
from costlens.llm.text import mix, portions, power, prefix_hash, signed, span_hash

# Bytes of the string that a trigger is chosen by; less than a window.
TRIGGER = 96


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def _phrases(offsets: np.ndarray, data: np.ndarray, window: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Document, first and last window start, trigger hash and phrase hash of
    each phrase; starts count from the document's first byte.

    The trigger of a window is the string of ``trigger`` bytes in it with the
    smallest hash, the leftmost of equals. A phrase is a longest run of
    window starts that have the same trigger.
    """
    if len(data) < window:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    sums = prefix_hash(data)
    grams = mix((sums[trigger:] - sums[:-trigger]) * power(len(sums), inverse=True)[: len(data) - trigger + 1])
    low = np.uint64((1 << len(data).bit_length()) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    least = _window_minimum((grams & ~low) | place, window - trigger + 1)
    inside = np.zeros(len(least) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= window)
    inside[offsets[long]] = 1
    inside[offsets[long + 1] - window + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(starts):
        return starts, starts, starts, grams[:0], grams[:0]
    at = (least[starts] & low).astype(np.int64)
    new = np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    doc = np.searchsorted(offsets, first, "right") - 1
    return doc, first - offsets[doc], last - offsets[doc], grams[at[new]], span_hash(sums, first, last + window)


def phrases(documents: DataFrame, window: int, trigger: int = TRIGGER) -> DataFrame:
    """key, first, last, trigger, phrase: the parse of every text of at
    least ``window`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for row, _, offsets, data in portions(batch.column(1)):
                doc, first, last, key, phrase = _phrases(offsets, data, window, trigger)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(doc + row)), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                     pa.array(signed(key)), pa.array(signed(phrase))],
                    ["key", "first", "last", "trigger", "phrase"],
                )

    return documents.mapInArrow(run, "key long, first int, last int, trigger long, phrase long")


def _lists(spans: DataFrame) -> DataFrame:
    """key, spans: each text's list of its other columns."""
    values = [c for c in spans.columns if c != "key"]
    return spans.groupBy("key").agg(F.collect_list(F.struct(*values)).alias("spans"))


def _span_arrays(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last of every span of a batch."""
    count = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    flat = column.flatten()
    count = np.where(column.is_valid().to_numpy(zero_copy_only=False), count, 0)
    return np.repeat(np.arange(len(column)), count), flat.field("first").to_numpy(), flat.field("last").to_numpy()


def _windows(documents: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """key, start, hash: the windows that start in the given spans. Where a
    span is ``settled``, nobody asks about its windows and start is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            of, first, last = _span_arrays(batch.column(2))
            settled = batch.column(2).flatten().field("settled").to_numpy(zero_copy_only=False)
            for row, end, offsets, data in portions(batch.column(1)):
                a, b = np.searchsorted(of, [row, end])
                size = (last[a:b] - first[a:b] + 1).astype(np.int64)
                doc = np.repeat(of[a:b], size)
                start = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[a:b], size)
                begin = offsets[doc - row] + start
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(doc)), pa.array(start, pa.int32(), mask=np.repeat(settled[a:b], size)), pa.array(signed(span_hash(prefix_hash(data), begin, begin + window)))],
                    ["key", "start", "hash"],
                )

    texts = documents.select("key", "text").join(_lists(spans), "key")
    return texts.mapInArrow(run, "key long, start int, hash long")


def repeated_spans(documents: DataFrame, window: int = 200, space: Workspace | None = None) -> DataFrame:
    """key, spans: for the texts that have any, the runs (first, last) of
    positions at which a string of ``window`` bytes starts that starts
    anywhere else too. ``key`` names each text."""
    space = space or Workspace(documents.sparkSession, "repeated-text")
    parse = space.put(phrases(documents, window))
    # Triggers that occur again; mixed: in phrases that differ. Written out, as
    # Spark splits a frequent trigger only where no aggregate feeds the join.
    again = space.put(
        parse.groupBy("trigger")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("phrase") != F.max("phrase")).alias("mixed"))
        .where("n > 1")
        .select("trigger", "mixed")
    )
    open_ = space.put(parse.join(again, "trigger").drop("trigger"))
    space.drop(parse, again)
    dictionary = space.put(
        open_.groupBy("phrase").agg(
            F.count(F.lit(1)).alias("n"), F.first("mixed").alias("mixed"), F.min(F.struct("key", "first", "last")).alias("at")
        )
    )
    whole = open_.join(dictionary.where("n > 1").select("phrase"), "phrase").select("key", "first", "last")
    # A distinct phrase is looked at once, wherever it occurs.
    ends = dictionary.where("mixed").select("at.*", (F.col("n") > 1).alias("settled"))
    windows = space.put(_windows(documents, ends, window))
    repeated = space.put(windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    single = space.put(
        windows.where("start is not null").join(repeated, "hash").select("key", F.col("start").alias("first"), F.col("start").alias("last"))
    )
    space.drop(windows, repeated)
    spans = space.put(_lists(whole.unionByName(single)))
    space.drop(open_, dictionary, single)
    return spans


def _covered(first: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte runs that the windows starting in the spans cover."""
    order = np.argsort(first)
    begin, end = first[order].astype(np.int64), np.maximum.accumulate(last[order].astype(np.int64) + window)
    new = np.append(True, begin[1:] > end[:-1])
    return begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def remove_repeated(documents: DataFrame, window: int = 200, as_text: bool = False) -> DataFrame:
    """doc_id, kept, n_bytes, removed: every text without the bytes that a
    repeated string of ``window`` bytes covers.

    Strings are compared as UTF-8 bytes, within and across documents, never
    over the end of one; all occurrences are removed. ``kept`` is binary,
    as a cut may fall inside a character; ``as_text`` makes it a string
    without the rest of such characters. ``removed`` lists the cut runs as
    (begin, end). Null texts are empty; texts under ``window`` bytes return
    whole. One row returns per input row, also where doc_id is null or
    repeated. Columns other than doc_id and text are not read.
    """
    space = Workspace(documents.sparkSession, "repeated-text")
    docs = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("string"), F.col("doc_id").cast("long"))
    kind = "string" if as_text else "binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, first, last = _span_arrays(batch.column(3))
            at = np.searchsorted(of, np.arange(len(batch) + 1))
            for row, end, offsets, data in portions(batch.column(1)):
                kept, sizes, cuts = [], [], []
                for i in range(row, end):
                    text = data[offsets[i - row] : offsets[i - row + 1]]
                    sizes.append(len(text))
                    if at[i] == at[i + 1]:
                        kept.append(text.tobytes())
                        cuts.append([])
                        continue
                    begin, stop = _covered(first[at[i] : at[i + 1]], last[at[i] : at[i + 1]], window)
                    pieces = zip(np.append(0, stop), np.append(begin, len(text)))
                    kept.append(b"".join(text[a:b].tobytes() for a, b in pieces))
                    cuts.append([{"begin": int(a), "end": int(b)} for a, b in zip(begin, stop)])
                kept = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(row, end - row), kept, pa.array(sizes, pa.int64()),
                     pa.array(cuts, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))],
                    ["doc_id", "kept", "n_bytes", "removed"],
                )

    return docs.join(repeated_spans(docs, window, space), "key", "left").mapInArrow(
        run, f"doc_id long, kept {kind}, n_bytes long, removed array<struct<begin:int,end:int>>"
    )
