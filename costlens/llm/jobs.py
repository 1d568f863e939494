"""Jobs over the tables of a folder; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import (
    alignment,
    decontamination,
    html_text,
    importance,
    language_id,
    language_model,
    mixing,
    nearest,
    packing,
    repeated_text,
    similarity_join,
    toxicity,
)
from costlens.llm.tables import Workspace
from costlens.llm.tokens import tokenizer_file


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from 0, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """query_id, rank, vec_id, score: the five nearest neighbours of every
    fiftieth vector among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score: how
    probable each text is under a model of four fifths of the documents."""
    held_out = _fold(5) == 1
    scored = language_model.score_texts(_documents(spark, tables_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, score, keep: half of the documents, sampled for reading like
    those that are labelled good."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    return importance.resample(_documents(spark, tables_dir), good)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score, reliable: each text's language, learnt
    from three quarters of the documents."""
    documents = _documents(spark, tables_dir)
    held_out = _fold(4) == 2
    found = language_id.identify(documents.select("doc_id", "text"), language_id.fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score", "language.reliable")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, text: what a reader sees of each page."""
    return html_text.extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).select("page_id", "url", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_shingles, component_id: groups of documents whose five-word
    shingles have a Jaccard similarity of 0.8 or more."""
    return similarity_join.jaccard_components(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, source, size, source_size, target, taken, first_slot: the words
    that a mix of sources weighted 1, 2, 3 in turn takes of each document, and
    where in its schedule the document comes first."""
    return mixing.taken_words(_documents(spark, tables_dir))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, item_id, first_word, matched: benchmark passages in documents."""
    return decontamination.benchmark_leaks(
        _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256: what is left of each
    text once strings of 200 bytes that occur twice are cut."""
    return repeated_text.remove_repeated(_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, cut: n + cut["end"] - cut["begin"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how toxic each text is, learnt from
    the labels of four fifths of the documents."""
    documents = _documents(spark, tables_dir)
    held_out = _fold(5) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = toxicity.score_documents(documents.select("doc_id", "text"), toxicity.fit(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset: all
    documents as sequences of 2048 tokens and smaller powers of two."""
    packed = packing.pack_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256: how
    the tokens of a byte-level and of a piece tokenizer match in each text."""
    space = Workspace(spark, "token-alignment")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_documents(_documents(spark, tables_dir), *files, space=space)
    n_groups = F.size("links").cast("long")
    digest = F.when(n_groups > 0, F.sha2("groups", 256)).otherwise("")
    # Written out, as the counts of the whole corpus are needed before the rest.
    columns = F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", n_groups.alias("n_groups"), "links", digest.alias("groups_sha256")
    stored = space.put(aligned.select(*columns))
    weights = alignment.weigh_links(stored, alignment.count_pairs(stored), "row")
    weighed = stored.drop("links").join(weights, "row", "left").fillna(0, ["n_best", "count_sum"])
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
