"""Scans of the input tables with declared schemas.

The cost export is read as Parquet. When it is laid out in
``partition_date=...`` folders, a date filter prunes whole partitions;
otherwise the filter is still pushed into the Parquet scan and skips row
groups by their statistics.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas

COST_LINES = "billing_lines"
ENV_REGISTRY = "env_registry"
SKU_CATEGORIES = "sku_categories"
RESOURCES = "resources"
RESOURCE_EDGES = "resource_edges"


def scan_line_items(spark: SparkSession, path: str) -> DataFrame:
    """The nested cost export, one row per usage charge."""
    return spark.read.schema(schemas.LINE_ITEMS).parquet(path)


def scan_env_registry(spark: SparkSession, path: str) -> DataFrame:
    """The environment ownership registry (env, owner, customer, purpose, ...)."""
    return spark.read.schema(schemas.ENV_REGISTRY).parquet(path)


def scan_sku_categories(spark: SparkSession, path: str) -> DataFrame:
    """SKU description to cost category."""
    return spark.read.schema(schemas.SKU_CATEGORIES).parquet(path)


def scan_resources(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Inventory nodes; per-kind properties are nullable.

    ``fmt="json"`` reads a JSON Lines dump (one node object per line) with
    the same declared schema.
    """
    return spark.read.schema(schemas.RESOURCES).format(fmt).load(path)


def scan_resource_edges(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Directed successor edges ``src -> dst`` between inventory nodes."""
    return spark.read.schema(schemas.RESOURCE_EDGES).format(fmt).load(path)


def write_flat_export(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write a flat export as Parquet to a new folder ``path``.

    The folder must not exist: an export never replaces an earlier one.
    ``partition_by`` (e.g. ``invoice_month``) lays the files out in
    folders a reader can prune.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def input_fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """A short key that changes whenever a file under ``path`` (one folder
    or file, or several) is added, removed, resized or rewritten.

    Built from one file listing (paths, sizes, modification times); no file
    content is read.
    """
    paths = [path] if isinstance(path, str) else list(path)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", "modificationTime")
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").cast("string").alias("latest"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("mix"),
    ).first()
    text = "|".join(str(v) for v in row)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class TableSet:
    """The five tables of one deployment, stored side by side in ``root``.

    Table ``name`` lives at ``{root}/{name}{suffix}``.
    """

    spark: SparkSession
    root: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def line_items(self) -> DataFrame:
        return scan_line_items(self.spark, self.path(COST_LINES))

    def env_registry(self) -> DataFrame:
        return scan_env_registry(self.spark, self.path(ENV_REGISTRY))

    def sku_categories(self) -> DataFrame:
        return scan_sku_categories(self.spark, self.path(SKU_CATEGORIES))

    def resources(self) -> DataFrame:
        return scan_resources(self.spark, self.path(RESOURCES))

    def resource_edges(self) -> DataFrame:
        return scan_resource_edges(self.spark, self.path(RESOURCE_EDGES))
