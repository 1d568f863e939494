"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over a few neighbouring words: it hashes the words
under its ones and ignores the others, so a passage still matches where a
word was replaced (Ma et al., "PatternHunter", 2002). Hashes of documents and
benchmark are joined, without the texts; then, around each place that was hit,
the two texts are laid side by side and compared word by word. Everything runs
as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.joins import fits_broadcast, lookup
from costlens.llm.similarity_join import possibly_among
from costlens.llm.tables import Workspace

# Seeds: the least and most words of the items that each finds, and the word
# places that it hashes. However the words that may differ are spread over an
# item, one seed is left whole. Short items need shorter seeds, those under
# five words all of their words.
SEEDS = (
    *((n, n, tuple(range(n))) for n in range(1, 5)),
    *((5, 10, places) for places in ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))),
    *((11, 2**31 - 1, places) for places in ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 2, 3, 5))),
)

_SPACES = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    """Hashes of a text's lower-case words, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACES), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, used: list[int], own: bool = False) -> DataFrame:
    """The rows once per word place and seed that fits there, with its hash.
    ``own`` keeps each text to the seeds for its number of words."""
    # The outer form keeps Spark from splitting every text twice, first to see whether it has words.
    at = texts.select("*", F.posexplode_outer("words").alias("place", "word"))
    size = F.size("words")
    hashes = F.array(*(
        F.when(
            (F.col("place") + places[-1] < size) & (size.between(least, most) if own else F.lit(True)),
            F.xxhash64(F.lit(i), *(F.get("words", F.col("place") + o) for o in places)),
        )
        for i, (least, most, places) in enumerate(SEEDS)
        if i in used
    ))
    return at.select(*texts.columns, "place", F.explode(hashes).alias("seed")).where("seed is not null")


def _equal(word: Column, place: Column) -> Column:
    """1 where the document has the item's word at the same place."""
    at = F.col("first_word") + place
    return F.when((at >= 0) & (F.get("words", F.greatest(at, F.lit(0))) == word), 1).otherwise(0)


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, stretch: int = 13, percent: int = 80, broadcast_seeds: int = 500_000
) -> DataFrame:
    """doc_id, item_id, first_word, matched: benchmark items that documents
    contain, with the document's first word of the passage (from 0) and the
    number of equal words.

    A document contains an item when some ``stretch`` words in a row of the
    item (the whole item, if shorter) stand in the document with at least
    ``percent`` percent of them equal at their place. All such passages are
    found with the given ``stretch`` and ``percent`` or stricter ones. An item
    of one or two words is in every document that has them.

    Null and blank texts match nothing; rows without an id are left out. Rows
    with the same id count as one document or item, with its best passage; of
    equal ones, the first. Other columns are not read. Benchmarks of more than
    ``broadcast_seeds`` hashes are not copied to all executors: hashes are
    shuffled then. Either way, only documents with a hit meet their words again.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    words = _words(F.col("text")).alias("words")
    items = benchmark.where("item_id is not null").select("item_id", _words(F.col("text")).alias("item"))
    # Documents are hashed only by the seeds that some item needs.
    sizes = [r[0] for r in items.select(F.least(F.size("item"), F.lit(11))).distinct().collect()]
    used = [i for i, (least, most, _) in enumerate(SEEDS) if any(least <= n <= most for n in sizes)]
    if not used:
        return texts.where("false").select("doc_id", F.lit(0).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("first_word"), F.lit(0).alias("matched"))
    seeds = _seeds(items.withColumnRenamed("item", "words"), used, own=True).select("seed", "item_id", F.col("place").alias("item_place")).distinct()
    if fits_broadcast(seeds, broadcast_seeds):
        seeds = F.broadcast(seeds)
    # Where the item's first word would stand in the document. A long text can be
    # hit at every word, so hits are told apart before they meet its words.
    first_word = (F.col("place") - F.col("item_place")).alias("first_word")
    hits = _seeds(texts.select("doc_id", words), used).join(seeds, "seed").select("doc_id", "item_id", first_word).distinct()
    hits = Workspace(documents.sparkSession, "benchmark-leaks").put(hits)
    # A merge join holds one document and one hit at a time.
    hit_docs = possibly_among(texts, hits).select("doc_id", words)
    side_by_side = hits.join(lookup(items), "item_id").join(hit_docs.hint("merge"), "doc_id").select(
        "doc_id", "item_id", "first_word", F.transform("item", _equal).alias("equal")
    )
    width = F.least(F.lit(stretch), F.size("equal"))
    dense = F.exists(
        F.sequence(F.lit(1), F.size("equal") - width + 1),
        lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda n, x: n + x) * 100 >= width * percent,
    )
    return (
        side_by_side.where(dense)
        .select("doc_id", "item_id", "first_word", F.aggregate("equal", F.lit(0), lambda n, x: n + x).alias("matched"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched", -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.matched")
    )
