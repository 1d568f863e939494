"""Log-probabilities of texts under a word model learnt from the corpus.

The model is a backoff automaton: a state for each one or two words seen in a
row, an arc for each word that followed them, and a failure arc to the state
of one word less, down to the root, which knows single words. A text is read
once from left to right; each word takes an arc of the current state and the
weight that its failure arc passes on. That weight comes from the state's own
counts by absolute discounting (Ney, Essen and Kneser, 1994): every arc gives
up a part of one occurrence, so a state seen often trusts its arcs, and one
with many different arcs fails more.

The model is as large as the corpus and lies in no one place. Texts are
stored in blocks of bounded size, each read by one task. Each block asks for
the counts of its own distinct word runs, by hash range; the ranges add up what
all blocks have seen and answer, and the block walks the part of the automaton
that it needs. The longest runs go first: their ranges name one block for each
new arc, and these blocks report the arcs of each state with the next shorter
runs. So no range has to hold all arcs of a common word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import Workspace
from costlens.llm.text import mix, portions, word_hashes
from costlens.session import write_buckets

BLOCK_BYTES = 16 << 20
# Words of the longest runs counted; states remember one less.
ORDER = 3

_END, _START = np.uint64(0x6C62272E07BB0142), np.uint64(0xCBF29CE484222325)
_REQUEST = "range int, block long, size int, keys binary, counts binary, arcs binary"
_ANSWER = "order int, range int, block long, size int, totals binary, arcs binary, new binary, distinct long, seen long, once long, twice long"


def _pack(x: np.ndarray) -> bytes:
    """Whole numbers, compressed byte place by byte place."""
    return pa.compress(np.ascontiguousarray(x.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts, each text between a start and an end, and where
    each text begins."""
    streams, sizes = [], []
    for _, _, offsets, data in portions(texts):
        words, at = word_hashes(offsets, data)
        streams.append(np.insert(words, np.repeat(at, 2)[1:-1], np.tile([_START, _END], len(at) - 1)))
        sizes.append(np.diff(at) + 2)
    return np.concatenate(streams), np.append(0, np.cumsum(np.concatenate(sizes)))


def _distinct(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and which of them each entry is; as
    ``np.unique``, with fewer long arrays in memory at once."""
    order = np.argsort(x)
    x = x[order]
    fresh = np.append(True, x[1:] != x[:-1])[: len(x)]
    x = x[fresh]
    which = np.empty(len(order), np.int32)
    which[order] = np.cumsum(fresh, dtype=np.int32) - np.int32(1)
    return x, which


def _runs(word: np.ndarray, begin: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of ``order`` tokens in a row, in hash order; whether such
    a run ends at each place; and, where one does, which."""
    run = word
    for _ in range(order - 1):
        run = mix(np.append(_START, run[:-1]) * np.uint64(0x9FB21C651E98DF25) + word)
    whole = np.ones(len(word), bool)
    for i in range(order - 1):
        whole[np.minimum(begin[:-1] + i, begin[1:] - 1)] = False
    run = run[whole]
    distinct, which = _distinct(run)
    return distinct, whole, which


def _requests(order: int, ranges: int):
    """Of one block: its distinct runs in hash order, cut at the ranges, with
    how often its training texts have them and how many new arcs leave them."""
    shift = np.uint64(64 - ranges.bit_length() + 1)

    def run(block: pa.Table, longer: pa.Table | None) -> pa.Table:
        word, begin = _tokens(block.column("text").combine_chunks())
        learn = np.repeat(block.column("learn").to_numpy() > 0, np.diff(begin))
        keys, whole, which = _runs(word, begin, order)
        counts = np.bincount(which[learn[whole]], minlength=len(keys))
        arcs = np.zeros(len(keys), np.int64)
        if longer is not None:
            at = np.zeros(len(word), np.int32)
            at[whole] = which
            del which, learn
            _, whole, arc = _runs(word, begin, order + 1)
            new = _answered(longer, order + 1, "new", bool)
            state = np.zeros(len(new), np.int32)
            state[arc] = at[:-1][whole[1:]]
            arcs = np.bincount(state[new], minlength=len(keys))
            del word, at, arc, state
        home = (keys >> shift).astype(np.int64) if ranges > 1 else np.zeros(len(keys), np.int64)
        cuts = np.append(np.flatnonzero(np.diff(home, prepend=-1)), len(home))
        rows = [
            # Steps between sorted hashes have fewer bytes than the hashes.
            (int(home[a]), block.column("block")[0].as_py(), b - a, _pack(np.diff(keys[a:b], prepend=np.uint64(0)).view(np.int64)), _pack(counts[a:b]), _pack(arcs[a:b]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())
        ]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.table([pa.array(x, t) for x, t in zip(columns, types)], ["range", "block", "size", "keys", "counts", "arcs"])

    return run


def _answers(order: int):
    """Of one range: counts and arcs over all blocks, in the order each block
    asked, and which runs count as new there: each run of the training texts
    in one block. On the first row, how many runs training has, how often, and
    how many of them once and twice; starts don't count."""

    def run(asked: pa.Table) -> pa.Table:
        sizes = asked.column("size").to_pylist()
        column = lambda name: (_unpack(x.as_py(), n) for x, n in zip(asked.column(name), sizes))
        distinct, at = _distinct(np.concatenate([np.cumsum(x.view(np.uint64), dtype=np.uint64) for x in column("keys")]))
        counts, arcs = (np.concatenate([x.astype(np.int32) for x in column(name)]) for name in ("counts", "arcs"))
        total = np.bincount(at, counts, len(distinct)).astype(np.int64)
        leaving = np.bincount(at, arcs, len(distinct)).astype(np.int64)
        taught, owner = np.flatnonzero(counts), np.zeros(len(distinct), np.int64)
        owner[at[taught]] = taught
        new = np.zeros(len(at), bool)
        new[owner[total > 0]] = True
        del counts, arcs, taught, owner
        ends, first = np.cumsum(sizes)[:-1], np.arange(len(sizes)) == 0
        packed = lambda x: pa.array([_pack(x[part]) for part in np.split(at, ends)], pa.binary())
        total_of = total[distinct != _START]
        figures = [(total_of > 0).sum(), total_of.sum(), (total_of == 1).sum(), (total_of == 2).sum()]
        return pa.table(
            [pa.array(np.full(len(sizes), order, np.int32)), asked.column("range"), asked.column("block"), asked.column("size"),
             packed(total), packed(leaving), pa.array([_pack(part) for part in np.split(new, ends)], pa.binary()), *(pa.array(first * int(x)) for x in figures)],
            ["order", "range", "block", "size", "totals", "arcs", "new", "distinct", "seen", "once", "twice"],
        )

    return run


def _answered(answers: pa.Table, order: int, name: str, kind: type = np.int64) -> np.ndarray:
    """One column of a block's answers, in the hash order of its runs."""
    rows = answers.filter(pc.equal(answers["order"], order)).select(["range", "size", name]).sort_by("range")
    parts = [_unpack(x.as_py(), n).astype(kind, copy=False) for x, n in zip(rows[name], rows["size"].to_pylist())]
    return np.concatenate(parts or [np.zeros(0, kind)])


def _walk(tokens: int, types: int, discounts: dict[int, float]):
    """Scores of one block's texts with the answers that it got."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        word, begin = _tokens(block.column("text").combine_chunks())
        _, _, which = _runs(word, begin, 1)
        seen = _answered(answers, 1, "totals")[which]
        root = (seen + 0.5) / (tokens + 0.5 * (types + 1))
        total, arcs, chance = seen, _answered(answers, 1, "arcs")[which], root.copy()
        for order in range(2, ORDER + 1):
            _, whole, which = _runs(word, begin, order)
            followed, less = _answered(answers, order, "totals")[which], discounts[order]
            state, passed = total[:-1][whole[1:]], less * arcs[:-1][whole[1:]]
            del total, arcs
            passed *= chance[whole]
            passed += np.maximum(followed - less, 0)
            chance[whole] = np.where(state > 0, passed / np.maximum(state, 1), chance[whole])
            del state, passed
            total, arcs = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
            total[whole], arcs[whole] = followed, _answered(answers, order, "arcs")[which]
        # Each text's start is given, not read.
        root[begin[:-1]] = chance[begin[:-1]] = 1
        seen[begin[:-1]] = 0
        add = lambda x: np.add.reduceat(x, begin[:-1])
        return pa.table(
            [block.column("doc_id"), pa.array(np.diff(begin) - 1), pa.array(add((seen > 0).astype(np.int64))), pa.array(add(np.log10(root))), pa.array(add(np.log10(chance)))],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )

    return run


def _in_blocks(texts: DataFrame, blocks: int) -> DataFrame:
    """The texts with a ``block`` each, stored so that a block is read whole by
    one task, as often as needed, without moving texts between tasks.

    A block is a stretch of about BLOCK_BYTES of one partition.
    """
    block_bytes = BLOCK_BYTES

    @F.arrow_udf("long")
    def stretch(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passed = 0
        for size in sizes:
            ends = passed + np.cumsum(size.to_numpy(zero_copy_only=False), dtype=np.int64)
            passed = ends[-1] if len(ends) else passed
            yield pa.array(ends // block_bytes)

    # Small partitions are read together, or each would be a block. Texts also take room for their ids and ends.
    few = texts.coalesce(blocks)
    size = F.octet_length("text").cast("long") + 32
    block = F.shiftleft(F.spark_partition_id().cast("long"), 32) + stretch.asNondeterministic()(size)
    most = int(texts.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return write_buckets(few.withColumn("block", block), "block", min(2 * blocks, most))


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score: every text
    under the model of those for which ``learn`` holds.

    Tokens are the words, A-Z as a-z, and one end per text. ``n_known`` of
    them occur in training. Scores are log10 probabilities: ``base_score`` of
    the root state alone, single words with 0.5 added to each count and to
    that of one unknown word; ``score`` of the whole automaton, where runs of
    up to three tokens count, a text's start among them. Null and
    empty texts are an end alone. Rows with the same doc_id count each.
    """
    space = Workspace(documents.sparkSession, "language-model")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(-(-size // BLOCK_BYTES) or 1)
    ranges = 1 << (blocks - 1).bit_length()
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).cast("double").alias("learn")
    )
    dealt = _in_blocks(texts, blocks)
    longest = _requests(ORDER, ranges)
    asked = dealt.groupBy("block").applyInArrow(lambda block: longest(block, None), _REQUEST)
    answers: dict[int, DataFrame] = {}
    figures: dict[int, dict[str, int]] = {}
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            longer = answers[order + 1].select("order", "range", "block", "size", "new")
            asked = dealt.groupBy("block").cogroup(longer.groupBy("block")).applyInArrow(_requests(order, ranges), _REQUEST)
        answers[order] = space.put(asked.groupBy("range").applyInArrow(_answers(order), _ANSWER))
        sums = answers[order].agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("distinct", "seen", "once", "twice")))
        figures[order] = sums.first().asDict()
        del asked
        space.release()
    every = reduce(DataFrame.unionAll, answers.values())
    types, tokens = figures[1]["distinct"], figures[1]["seen"]
    # The part of one occurrence that each arc gives up, from how many arcs were seen once and twice.
    discounts = {k: (r["once"] + 0.5) / (r["once"] + 2 * r["twice"] + 1) for k, r in figures.items()}
    scored = dealt.groupBy("block").cogroup(every.select("order", "range", "block", "size", "totals", "arcs").groupBy("block")).applyInArrow(
        _walk(tokens, types, discounts), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
