"""Mixing sources of documents to target weights.

The mix is a schedule of slots of equal length in words. A low-discrepancy
sequence (multiples of the golden ratio, modulo 1) runs through the sources'
cumulative weights, so that every stretch of the schedule, short or long,
holds each source in nearly its share. The slots of a source are numbered,
and slot ``k`` takes block ``k`` of the source's documents, laid end to end in
a shuffled order and repeated as often as the target asks for.

Everything runs as Spark SQL expressions. A source may hold most documents:
running numbers are taken in two levels, within a few thousand ranges and
then over the ranges, so no source is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.tables import Workspace

RANGES = 4096
# Cells that the cumulative weights are looked up by.
CELLS = 1024
GOLDEN = 0.6180339887498949


def _before(df: DataFrame, group: str, part: Column, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the group's rows before each row.

    ``part`` cuts a group into ranges that follow each other in ``order``.
    """
    rows = df.withColumn("_part", part)
    parts = rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(parts, [group, "_part"])
        .withColumn(name, F.col("_earlier") + F.col("_inside"))
        .drop("_part", "_earlier", "_inside")
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """source, number, source_size, target: the words each source should give.

    Sources in order of their names, null last, take the weights in turn and
    share the words of all sources. No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight. The table has
    a row per source and is handled in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * most).cast("double")
    ranked = sources.withColumn("number", number).withColumn("weight", weight).withColumn("limit", limit)
    # Filled in order of limit per weight, the first sources reach their limit;
    # the level is what a unit of weight gets once the next one doesn't.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    level = (
        F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))
    return ranked.withColumn("level", F.min(fits).over(Window.partitionBy()).getField("level")).select(
        "source", "number", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")
    )


def _slots(targets: DataFrame, block: int) -> DataFrame:
    """number, rank, slot: the schedule. Slot numbers order the mix; ranks
    count the slots of a source."""
    spark = targets.sparkSession
    needed = F.ceil(F.round("target") / block)
    order = Window.orderBy("number")
    shares = targets.withColumn("needed", needed).where("needed > 0")
    shares = shares.select(
        "number", "needed", F.sum("needed").over(order).alias("upto"), F.sum("needed").over(Window.partitionBy()).alias("all")
    ).select("number", "needed", ((F.col("upto") - F.col("needed")) / F.col("all")).alias("low"), (F.col("upto") / F.col("all")).alias("high"))
    total = shares.agg(F.sum("needed")).first()[0] or 0
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = spark.range(total).select(F.col("id").alias("slot"), ((F.col("id") + 1) * F.lit(GOLDEN) % 1).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where("point >= low and point < high")
        .select("number", "slot", F.lit(1).alias("one"))
    )
    ranked = _before(drawn, "number", F.floor(F.col("slot") * RANGES / max(total, 1)), ["slot"], "one", "rank")
    # The sequence misses a share by a few slots at most: those follow at the end.
    given = drawn.groupBy("number").agg(F.count(F.lit(1)).alias("given"))
    late = (
        shares.join(given, "number", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < needed")
        .select("number", F.explode(F.sequence("given", F.col("needed") - 1)).alias("rank"))
        .select("number", "rank", (F.col("rank") + total).alias("slot"))
    )
    return ranked.select("number", "rank", "slot").unionByName(late)


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block: int = 512, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the mix.

    First table: doc_id, source, size, begin, source_size, target. Second
    table: slot, number, doc_id, begin, first_word, words: in slot order, the
    pieces of documents that make up the mix. Each source gives its target,
    rounded to a word; no document is used more than ``most`` times. The same
    input and seed give the same mix.

    A word is a run of characters other than space and 0x09 to 0x0D; null and
    blank texts have none and are never taken. Null is a source of its own.
    Repeated rows count as documents of their own.
    """
    space = Workspace(documents.sparkSession, "mixing")
    size = F.size(F.split(F.trim(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\x0c\r", "     ")), " +"))
    blank = F.length(F.trim(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\x0c\r", "     "))) == 0
    sizes = space.put(documents.select("doc_id", "source", F.when(blank, 0).otherwise(size).cast("long").alias("size")))
    targets = space.put(source_targets(sizes, weights, most))
    named = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sizes["source"], "size", "number", "source_size", "target", F.xxhash64("doc_id", F.lit(seed)).alias("shuffle")
    )
    placed = space.put(
        _before(named, "number", F.shiftright("shuffle", 52), ["shuffle", "doc_id", "size"], "size", "begin").drop("shuffle")
    )
    # A document stands once in each round through its source, until the target is met.
    start = F.col("begin") + F.col("round") * F.col("source_size")
    copies = (
        placed.where("size > 0")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .withColumn("start", start)
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long")))
        .where("start < end")
    )
    pieces = copies.withColumn("rank", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    low, high = F.greatest("start", F.col("rank") * block), F.least("end", (F.col("rank") + 1) * block)
    mix = pieces.join(_slots(targets, block), ["number", "rank"]).select(
        "slot", "number", "doc_id", "begin", (low - F.col("start")).alias("first_word"), (high - low).alias("words")
    )
    return placed, mix


def taken_words(documents: DataFrame, **options) -> DataFrame:
    """doc_id, source, size, source_size, target, taken, first_slot: how many
    words of each document the mix takes, repeats counted, and where in the
    schedule it comes first (null where nothing is taken). One row per input
    row; options as for ``mix_sources``."""
    placed, mix = mix_sources(documents, **options)
    key = ["number", "begin", "doc_id"]
    taken = mix.groupBy(*key).agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    found = placed.join(taken.withColumnRenamed("doc_id", "id"), (placed["number"] == taken["number"]) & (placed["begin"] == taken["begin"]) & placed["doc_id"].eqNullSafe(F.col("id")) & (placed["size"] > 0), "left")
    return found.select(placed["doc_id"], "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
