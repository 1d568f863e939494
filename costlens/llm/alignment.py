"""Which tokens of two tokenizers stand for the same bytes of a text.

Where tokens of both end at one byte, the text falls into groups that hold the
same bytes in both. A group may cross the border between two parts of a long
text, so a part's result is a fragment: what is open at its start, the closed
groups, and what is open at its end. Joining neighbours closes what was open
between them, and the order of joining doesn't matter. Long texts are thus
tokenised in parts by many tasks, and their fragments are joined as a tree.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.tables import Workspace
from costlens.llm.text import portions
from costlens.llm.tokens import ByteTokens, PieceTokens, byte_tokens, piece_tokens

ALIGNED = "doc_id long, n_a long, n_b long, groups string, links array<struct<a:int,b:int>>"
# Characters of a part of a long text, and fragments that one step joins.
PART = 1 << 16
FAN = 16

# Places that no token crosses: byte-level tokens start anew at a single space
# between other characters, pieces at the first of any number of spaces.
BYTE_BORDER = re.compile(r"(?<=\S) (?=\S)")
PIECE_BORDER = re.compile(r"(?<=[^ ]) (?=.)", re.DOTALL)


class Tokens(NamedTuple):
    """Ids of some tokens of a text, and the bytes before the end of each."""

    ids: np.ndarray
    ends: np.ndarray

    def __add__(self, later: Tokens) -> Tokens:
        return Tokens(*(np.append(x, y) for x, y in zip(self, later)))


class Open(NamedTuple):
    """Tokens of both tokenizers that are not in a group yet."""

    a: Tokens
    b: Tokens

    def __add__(self, later: Open) -> Open:
        return Open(self.a + later.a, self.b + later.b)


class Groups(NamedTuple):
    """Ids in order, and how many of them each group has."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def __add__(self, later: Groups) -> Groups:
        return Groups(*(np.append(x, y) for x, y in zip(self, later)))


class Fragment(NamedTuple):
    """A part of a text. ``first`` ends with the first place at which tokens of
    both end; without such a place, it holds all tokens. ``valid``: the tokens
    hold the bytes of the text."""

    first: Open
    closed: Groups
    last: Open
    cut: bool
    valid: bool = True


def fragment(tokens: Open, valid: bool = True) -> Fragment:
    """Group tokens at the places where both tokenizers have an end."""
    ends = np.intersect1d(tokens.a.ends, tokens.b.ends, assume_unique=True)
    if not len(ends):
        none = np.zeros(0, np.int32)
        return Fragment(tokens, Groups(none, none, none, none), Open(*(Tokens(t.ids[:0], t.ends[:0]) for t in tokens)), False, valid)
    at = [np.searchsorted(t.ends, ends) + 1 for t in tokens]
    first, last = (Open(*(Tokens(t.ids[p], t.ends[p]) for t, p in zip(tokens, x))) for x in ([slice(k[0]) for k in at], [slice(k[-1], None) for k in at]))
    ids = (t.ids[k[0] : k[-1]] for t, k in zip(tokens, at))
    return Fragment(first, Groups(*ids, *(np.diff(k).astype(np.int32) for k in at)), last, True, valid)


def _as_groups(part: Fragment) -> Groups:
    """All groups of a fragment with nothing before it."""
    first = Groups(part.first.a.ids, part.first.b.ids, *(np.full(int(part.cut), len(t.ids), np.int32) for t in part.first))
    return first + part.closed


def join(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring parts."""
    valid = x.valid and y.valid
    if not x.cut:
        between = fragment(x.first + y.first)
        if not y.cut:
            return between._replace(valid=valid)
        return Fragment(between.first, between.closed + y.closed, y.last, True, valid)
    between = fragment(x.last + y.first)
    if not between.cut:
        return x._replace(last=between.first, valid=valid)
    return Fragment(x.first, x.closed + _as_groups(between) + y.closed, y.last if y.cut else between.last, True, valid)


def _tokens(tokenizer: ByteTokens | PieceTokens, text: str, start: int) -> tuple[Tokens, bool]:
    """Tokens of a part that begins with a space at byte ``start``."""
    if not text:
        return Tokens(np.zeros(0, np.int32), np.zeros(0, np.int64)), True
    ids = tokenizer.encode(text if isinstance(tokenizer, ByteTokens) else text[1:]).astype(np.int32)
    # Byte-level tokens always hold the bytes of the text.
    same = isinstance(tokenizer, ByteTokens) or b"".join(map(tokenizer.token.__getitem__, ids.tolist())) == text.encode()
    return Tokens(ids, start + np.cumsum(tokenizer.length[ids])), same


def part_fragment(byte_path: str, piece_path: str, a: str, a_start: int, b: str, b_start: int) -> Fragment:
    a_tokens, a_valid = _tokens(byte_tokens(byte_path), a, a_start)
    b_tokens, b_valid = _tokens(piece_tokens(piece_path), b, b_start)
    return fragment(Open(a_tokens, b_tokens), a_valid and b_valid)


def parts(text: str, border: re.Pattern, size: int) -> list[tuple[str, int]]:
    """A text cut at the first border from each multiple of ``size`` characters
    on, with the bytes before each part. Parts may be empty."""
    cuts = [0]
    for at in range(size, len(text), size):
        if cuts[-1] < at:
            found = border.search(text, at)
            cuts.append(found.start() if found else len(text))
        else:
            cuts.append(cuts[-1])
    out, start = [], 0
    for x, y in zip(cuts, [*cuts[1:], len(text)]):
        out.append((text[x:y], start))
        start += len(out[-1][0].encode())
    return out


@lru_cache(maxsize=None)
def _marked(ids: int) -> list[str]:
    """Every id with a comma, with a bar and with a semicolon after it."""
    return [f"{i}{mark}" for i in range(ids) for mark in ",|;"]


def written(groups: Groups) -> str:
    """The groups as text, like ``5,6|7;8|9,10``: a bar stands before the ids
    of b and a semicolon between groups."""
    code = np.empty(len(groups.a) + len(groups.b), np.int64)
    a_ends, b_ends = np.cumsum(groups.a_sizes), np.cumsum(groups.b_sizes)
    sides = (groups.a, groups.a_sizes, a_ends, b_ends - groups.b_sizes, 1), (groups.b, groups.b_sizes, b_ends, a_ends, 2)
    for ids, sizes, ends, others, mark in sides:
        marks = np.zeros(len(ids), np.int64)
        marks[ends - 1] = mark
        code[np.arange(len(ids)) + np.repeat(others, sizes)] = ids.astype(np.int64) * 3 + marks
    texts = _marked(1 << int(code.max(initial=0) // 3).bit_length())
    return "".join(map(texts.__getitem__, code.tolist()))[:-1]


def _table(doc_id: pa.Array, found: list[Fragment]) -> pa.RecordBatch:
    """Rows of ALIGNED from the fragments of whole texts."""
    none = np.zeros(0, np.int32)
    groups = [_as_groups(f) if f.valid else Groups(none, none, none, none) for f in found]
    a, b = (np.concatenate([none, *(ids[np.cumsum(sizes) - 1] for ids, sizes in side)]) for side in ([(g.a, g.a_sizes) for g in groups], [(g.b, g.b_sizes) for g in groups]))
    links = pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    offsets = pa.array(np.cumsum([0, *(len(g.a_sizes) for g in groups)]), pa.int32())
    sizes = (pa.array([len(x) for x in ids], pa.int64()) for ids in ([g.a for g in groups], [g.b for g in groups]))
    return pa.RecordBatch.from_arrays(
        [doc_id, *sizes, pa.array([written(g) for g in groups], pa.string()), pa.ListArray.from_arrays(offsets, links)],
        ["doc_id", "n_a", "n_b", "groups", "links"],
    )


def _align_long(documents: DataFrame, byte_path: str, piece_path: str, size: int, space: Workspace) -> DataFrame:
    """As ``align_documents``, for texts of more than one part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                both = [parts(" " + text, border, size) for border in (BYTE_BORDER, PIECE_BORDER)]
                for k, (a, b) in enumerate(zip(*both)):
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "part": k, "a": a[0], "a_start": a[1], "b": b[0], "b_start": b[1]}], schema=cut_schema)

    cut_schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("a", pa.string()), ("a_start", pa.int64()), ("b", pa.string()), ("b_start", pa.int64())])
    # Written out: row numbers are then the same for whoever reads them.
    numbered = space.put(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    pieces = space.put(numbered.mapInArrow(cut, "row long, doc_id long, part int, a string, a_start long, b string, b_start long"))
    count = (pieces.agg(F.max("part")).first()[0] or 0) + 1

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = part_fragment(byte_path, piece_path, *(batch.column(c)[i].as_py() for c in ("a", "a_start", "b", "b_start")))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, 1) for c in ("row", "doc_id", "part")), pa.array([pickle.dumps(found)], pa.binary())], ["row", "doc_id", "part", "fragment"])

    def join_neighbours(table: pa.Table) -> tuple[pa.Table, Fragment]:
        table = table.sort_by("part")
        return table.slice(0, 1), reduce(join, (pickle.loads(f.as_py()) for f in table.column("fragment")))

    def one_level(table: pa.Table) -> pa.Table:
        first, found = join_neighbours(table)
        number = first.column("part")[0].as_py() // FAN
        return first.select(["row", "doc_id"]).append_column("part", pa.array([number], pa.int32())).append_column("fragment", pa.array([pickle.dumps(found)], pa.binary()))

    def last_level(table: pa.Table) -> pa.Table:
        first, found = join_neighbours(table)
        return pa.Table.from_batches([_table(first.column("doc_id").combine_chunks(), [found])])

    schema = "row long, doc_id long, part int, fragment binary"
    fragments = pieces.repartition("row", "part").mapInArrow(tokenise, schema)
    while count > FAN:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(one_level, schema)
        count = -(-count // FAN)
    return fragments.groupBy("row").applyInArrow(last_level, ALIGNED)


def align_documents(documents: DataFrame, byte_path: str, piece_path: str, part: int = PART, space: Workspace | None = None) -> DataFrame:
    """doc_id, n_a, n_b, groups, links: the tokens of each text in groups.

    ``byte_path`` and ``piece_path`` are the files of a byte-level BPE (a) and
    of a sentencepiece model (b); both read the text after a space. ``n_a`` and
    ``n_b`` count their tokens, ``groups`` lists the ids as ``written`` does,
    and ``links`` holds the two tokens that end together, which are the last
    of each group.

    One row returns per input row, in no order, also where doc_id is null or
    repeated. Null and empty texts have no tokens; nor has a text that one of
    the tokenizers changes, as pieces do with U+2581. Texts of over ``part``
    characters are tokenised in parts by several tasks. Columns other than
    doc_id and text are not read.
    """
    space = space or Workspace(documents.sparkSession, "token-alignment")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") > part, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, _, _ in portions(batch.column(1), 1 << 19):
                texts = [" " + t if t else "" for t in batch.column(1).slice(row, stop - row).to_pylist()]
                yield _table(batch.column(0).slice(row, stop - row), [part_fragment(byte_path, piece_path, t, 0, t, 0) for t in texts])

    return documents.where(~is_long).mapInArrow(whole, ALIGNED).unionByName(_align_long(documents.where(is_long), byte_path, piece_path, part, space))


def count_pairs(links: DataFrame) -> DataFrame:
    """a, b, n, best: how often each pair of tokens is linked in a table with a
    column ``links``, and whether no other pair with that b is more frequent.

    Of two tokens that end together one is the end of the other, so there are
    at most as many pairs as the tokens of both vocabularies have bytes, twice
    that where a byte has two tokens. The result stays that small however
    large the table is.
    """
    counts = links.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def weigh_links(links: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """key, n_best, count_sum of each row of a table with a column ``links``:
    how many links have the best pair of their b, and the sum of how often
    each link's pair occurs. ``key`` names a column without repeats; rows
    without links are left out. ``counts`` comes from ``count_pairs`` over the
    same links, which bounds what is broadcast here."""
    pairs = links.select(key, F.explode("links").alias("link")).select(key, "link.a", "link.b")
    weights = F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("n").alias("count_sum")
    return pairs.join(F.broadcast(counts), ["a", "b"]).groupBy(key).agg(*weights)
