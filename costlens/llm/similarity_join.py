"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and partitioned vertically: shingles have one global order,
from rare to frequent, that is cut into fragments; the overlap of two
documents is counted fragment by fragment and summed (Rong et al., "Fast and
Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017).
Three things keep a corpus with large groups of copies affordable:

- Documents with equal shingle sets are one class and are compared once.
- A document with a partner shares most of its shingles. Counting the
  documents of a third of all shingle hashes is enough to set aside those
  that have too many shingles of their own; only the rest is compared.
- Within a group of near copies, each class is first compared with one hub:
  the class whose shingles are the most frequent, as the least edited copy is
  similar to more of the others than any edited one.
  Only pairs that those links leave in different components follow. Every
  pair above the threshold ends up in one component, and no group is
  expanded into all its pairs.
- Each set carries a parity sketch. Two sketches differ in no more bits than
  the sets differ in shingles, so most pairs below the threshold are ruled
  out while they are matched, before their shingles are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import Workspace
from costlens.llm.text import gram_hashes, mix, portions, power, signed, word_hashes
from costlens.operators.components import component_of

# Fragments that the global shingle order is cut into.
FRAGMENTS = 4
# 64-bit words of a parity sketch: 1024 bits tell sets of up to about a
# thousand shingles apart; larger ones are more often left to the full count.
SKETCH_WORDS = 16
# Bits of the filter that keeps most texts out of the shuffle: 8 MB, whatever
# the size of the corpus.
FILTER_BITS = 1 << 26


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, offsets, data in portions(column):
        words, at = word_hashes(offsets, data)
        grams = gram_hashes(words, width)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                found = np.sort(grams[a : b - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:  # one shingle: all its words; its length keeps it apart from others
                yield mix(np.array([(words[a:b] * power(b - a + 1)[1:]).sum() - np.uint64(b - a)], np.uint64))
            else:
                yield words[:0]


def _parity(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingle hashes: whether it holds an odd number."""
    buckets = (shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    odd = np.bincount(buckets, minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def shingle_sets(documents: DataFrame, width: int = 5, part: float = 1.0) -> DataFrame:
    """doc_id, n_shingles, signature, parity, shingles: each text's set of
    distinct ``width``-word shingles as 64-bit hashes, and its parity sketch.

    A text with fewer words is one shingle; one without words has none and a
    null signature. Equal sets have equal signatures. ``part`` keeps only the
    hashes in that lowest share of their range, the same for every text.
    """
    below = np.uint64(min(int(part * 2**64), 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signs, parity, kept = [], [], [], []
            for s in _sets(batch.column(1), width):
                sizes.append(len(s))
                signs.append(int(signed(mix(s ^ np.uint64(len(s)))).sum()) if len(s) else None)
                parity.append(_parity(s))
                kept.append(s[: np.searchsorted(s, below, "right")])
            ends = np.cumsum([0, *map(len, kept)])
            sketches = np.concatenate(parity) if parity else np.zeros(0, np.int64)
            sketch_ends = np.arange(len(parity) + 1) * SKETCH_WORDS
            values = signed(np.concatenate(kept)) if kept else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signs, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(sketch_ends, pa.int32()), pa.array(sketches)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["doc_id", "n_shingles", "signature", "parity", "shingles"],
            )

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n_shingles long, signature long, parity array<long>, shingles array<long>")


def _candidates_of(classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Classes that may have a partner: at most ``100 - percent`` percent of
    the set are shingles that no other class has. Only a third of the hash
    range is counted, so too few are set aside, never too many."""
    shingle = (
        shingle_sets(documents, width, part=1 / 3)
        .where("signature is not null")
        .select("signature", F.explode("shingles").alias("shingle"))
    )
    lonely = (
        shingle.groupBy("shingle")
        .agg(F.min("signature").alias("signature"), F.max("signature").alias("last"))
        .where("signature = last")
        .groupBy("signature")
        .agg(F.count(F.lit(1)).alias("lonely"))
    )
    return (
        classes.join(lonely, "signature", "left")
        .where(F.coalesce("lonely", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
        .select("signature", "n", "first_id")
    )


def possibly_among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id may be among ``ids``: all that are, and a few
    others (more, the more ids there are). Their hashes are looked up in a
    bitmap of fixed size, so no text is shuffled for it."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    part, bit = F.shiftright(place, 15), place.bitwiseAND(32767)
    bitmap = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        documents.withColumns({"part": part, "bit": bit})
        .join(F.broadcast(bitmap), "part")
        .where(byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int))")) != 0)
        .select(documents.columns)
    )


def _in_global_order(candidates: DataFrame, documents: DataFrame, width: int, space: Workspace) -> DataFrame:
    """signature, n, parity, centrality, keys: each candidate's shingles that others have
    too, in the global order. A key holds the shingle's frequency in its upper 16
    bits and 47 bits of its hash below them. Centrality is the mean frequency of
    the set's shingles."""
    ids = candidates.select(F.col("first_id").alias("doc_id")).distinct()
    # No semi-join: Spark would move it, and the shuffle of texts, before the filter.
    texts = possibly_among(documents.select(F.col("doc_id").cast("long"), "text"), ids).join(ids, "doc_id")
    sets = space.put(shingle_sets(texts, width).select("signature", "parity", "shingles"))
    shingle = sets.select("signature", F.explode("shingles").alias("shingle"))
    shared = shingle.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    key = F.shiftleft(F.least("df", F.lit(32767)), 47).bitwiseOR(F.shiftrightunsigned("shingle", 17))
    return (
        shingle.join(shared, "shingle")
        .groupBy("signature")
        .agg(F.array_sort(F.array_distinct(F.collect_list(key))).alias("keys"), F.sum("df").alias("frequency"))
        .join(candidates.select("signature", "n"), "signature")
        .withColumn("centrality", F.col("frequency") / F.col("n"))
        .join(sets.select("signature", "parity"), "signature")
    )


def _between(keys: str, low: int, high: int) -> Column:
    """The keys above ``low`` and up to ``high``."""
    return F.filter(keys, lambda k: (k > low) & (k <= high))


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """False only for rows ``x`` and ``y`` whose parity sketches differ in more
    bits than sets above the threshold differ in shingles."""
    bits = [F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(SKETCH_WORDS)]
    return sum(bits[1:], bits[0]) * (100 + percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent)


def _verified(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar: overlaps are counted in each
    fragment of the global order and summed per pair. Both sides are met by
    class and fragment, so the fragments are shuffled once for the two."""
    left = fragments.select(F.col("signature").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("keys").alias("keys_a"))
    right = fragments.select(F.col("signature").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("keys").alias("keys_b"))
    overlap = F.sum(F.size(F.array_intersect("keys_a", "keys_b")))
    return (
        pairs.withColumn("fragment", F.explode(F.array(*map(F.lit, range(FRAGMENTS)))))
        .join(left, ["a", "fragment"])
        .join(right, ["b", "fragment"])
        .groupBy("a", "b")
        .agg(overlap.alias("both"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
        .where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent)
        .select("a", "b")
    )


def jaccard_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id: near-duplicate groups of documents.

    Two documents link when the Jaccard similarity of their shingle sets is
    at least ``percent`` percent; ``component_id`` is the smallest doc_id
    that links lead to. One row returns per input row. A null, empty or
    blank text has no shingles and links with nothing. Rows without a doc_id
    return a null component and don't link others. Columns other than
    doc_id and text are not read.
    """
    space = Workspace(documents.sparkSession, "similarity-join")
    docs = documents.where("doc_id is not null")
    sets = space.put(shingle_sets(documents, width, part=0).drop("parity", "shingles"))
    classes = space.put(
        sets.where("signature is not null and doc_id is not null")
        .groupBy("signature")
        .agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    candidates = space.put(_candidates_of(classes, docs, width, percent))
    ordered = space.put(_in_global_order(candidates, docs, width, space))

    # A pair above the threshold shares one of the first keys of both sets;
    # shingles that no other candidate has come first and can't be shared.
    needed = F.ceil(F.col("n") * percent / 100)
    first = F.size("keys") - needed + 1
    prefix = space.put(
        ordered.where(first > 0).select("signature", "n", "centrality", F.size("keys").alias("size"), F.posexplode(F.slice("keys", F.lit(1), first.cast("int"))).alias("at", "key"))
        .select("signature", "n", "centrality", "key", (F.col("size") - F.col("at")).alias("left"))
    )
    cuts = ordered.select(F.explode("keys").alias("key")).approxQuantile("key", [i / FRAGMENTS for i in range(1, FRAGMENTS)], 0.01)
    edges = [-1, *sorted({int(c) for c in cuts}), 2**63 - 1]
    fragments = ordered.select(
        "signature",
        "n",
        F.explode(
            F.array(*(
                F.struct(F.lit(i).alias("fragment"), _between("keys", lo, hi).alias("keys"))
                for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
            ))
        ).alias("piece"),
    ).select("signature", "n", "piece.*")

    hubs = prefix.groupBy("key").agg(F.max(F.struct("centrality", "signature", "n")).alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    alike = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * percent
    stars = (
        prefix.join(hubs, "key")
        .where((F.col("hub.signature") != F.col("signature")) & alike(F.col("n"), F.col("hub.n")))
        .select(F.col("hub.signature").alias("a"), F.col("signature").alias("b"))
        .distinct()
    )
    links = space.put(_verified(stars, fragments, percent))
    joined = component_of(links).withColumnRenamed("node", "signature")

    # What the stars left apart: in each key's group, the classes outside its
    # largest component meet those of other components.
    member = space.put(
        prefix.join(hubs.select("key"), "key").join(joined, "signature", "left")
        .join(ordered.select("signature", "parity"), "signature")
        .select("key", "signature", "n", "left", "parity", F.coalesce("component", "signature").alias("component"))
    )
    largest = (
        member.groupBy("key", "component").agg(F.count(F.lit(1)).alias("members"))
        .groupBy("key").agg(F.max_by("component", "members").alias("largest"), F.count(F.lit(1)).alias("components"))
        .where("components > 1")
    )
    outside = member.join(largest, "key").where("component != largest")
    x, y = outside.alias("x"), member.alias("y")
    # At the first key that two sets share, all they share is still to come.
    most = F.least("x.left", "y.left")
    enough = most * 100 >= (F.col("x.n") + F.col("y.n") - most) * percent
    rest = (
        x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
               & ((F.col("y.component") == F.col("x.largest")) | (F.col("x.signature") < F.col("y.signature")))
               & enough & _may_be_similar("x", "y", percent))
        .select(F.least("x.signature", "y.signature").alias("a"), F.greatest("x.signature", "y.signature").alias("b"))
        .distinct()
    )
    links = links.unionByName(_verified(rest, fragments, percent))

    groups = (
        component_of(links).withColumnRenamed("node", "signature")
        .join(classes, "signature", "right")
        .select("signature", "first_id", F.coalesce("component", "signature").alias("component"), F.col("component").isNotNull().alias("linked"), "copies")
        .where("linked or copies > 1")
    )
    named = space.put(
        groups.join(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
        .select("signature", "component_id")
    )
    space.keep_only(sets, named)
    return sets.join(named, "signature", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
