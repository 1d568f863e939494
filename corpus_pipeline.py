"""From a raw document table to a training mix, in five stages.

Each stage reads what its predecessor kept, as a table in the shared folder
that ``spark.checkpoint.dir`` names; an executor lost on the way costs a
reread. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.decontamination import benchmark_leaks
from costlens.llm.mixing import taken_words
from costlens.llm.repeated_text import remove_repeated
from costlens.llm.similarity_join import jaccard_components
from costlens.llm.tables import Workspace
from costlens.llm.toxicity import fit, score_documents

# Documents at least this likely to be toxic are dropped.
REJECT_AT = 0.5
# Equal words that tell a benchmark passage from an everyday phrase.
LEAKED_WORDS = 3


def _free(name: str, docs: DataFrame) -> str:
    """``name``, lengthened until no column of the documents has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _by_row(docs: DataFrame) -> tuple[str, DataFrame, DataFrame]:
    """The documents with a row number made of id and text, its name, and the
    table (doc_id, text) that uses the row number for the id. Documents
    without an id, or with the id of another text, are thus told apart."""
    row = _free("row", docs)
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    return row, keyed, keyed.select(F.col(row).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier, fitted on ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = _free("toxicity", docs)
    return score_documents(docs, fit(docs, labels), score).where(F.col(score) < REJECT_AT).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. A repeated row is a copy;
    documents without words are only copies of rows with the same id."""
    row, keyed, texts = _by_row(docs)
    copies = jaccard_components(texts).where("doc_id != component_id").select(F.col("doc_id").alias(row))
    return keyed.join(copies, row, "left_anti").dropDuplicates([row]).select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without strings of 200 bytes that occur anywhere else."""
    row, keyed, texts = _by_row(docs)
    kept = _free("kept", docs)
    cut = remove_repeated(texts, as_text=True).where(F.size("removed") > 0)
    cut = cut.select(F.col("doc_id").alias(row), F.col("kept").alias(kept)).dropDuplicates([row])
    changed = {"text": F.coalesce(kept, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(kept).isNull(), F.col("n_chars")).otherwise(F.length(kept).cast("long"))
    return keyed.join(cut, row, "left").withColumns(changed).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no passage of ``benchmark``. Items of one or
    two words are no passages: clean documents have them too."""
    row, keyed, texts = _by_row(docs)
    leaks = benchmark_leaks(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = leaks.where(F.col("matched") >= LEAKED_WORDS)
    return keyed.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return taken_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the document table of ``sf_dir``."""
    space = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = space.put(stage(spark, docs, sf_dir))
    return docs
