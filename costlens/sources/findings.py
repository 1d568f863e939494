"""Findings of the unlabeled-resource audit as JSON Lines, one table per kind.

Each write publishes a new version of the kind (see
:mod:`costlens.sources.versions`), which replaces the previous findings for
every reader. Reads use declared schemas, so a property absent from every
row still comes back as a typed null column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from costlens.sources.versions import latest_version, version_path

_STR = T.StringType()
_STRS = T.ArrayType(T.StringType())

FINDINGS_SCHEMAS = {
    "instances": T.StructType(
        [
            T.StructField("name", _STR),
            T.StructField("cpus", T.DoubleType()),
            T.StructField("ram", T.DoubleType()),
            T.StructField("project", _STR),
        ]
    ),
    "buckets": T.StructType([T.StructField("name", _STR), T.StructField("project", _STR)]),
    "volumes": T.StructType(
        [
            T.StructField("name", _STR),
            T.StructField("users", _STRS),
            T.StructField("size", T.LongType()),
            T.StructField("project", _STR),
        ]
    ),
    "ips": T.StructType(
        [T.StructField("name", _STR), T.StructField("users", _STRS), T.StructField("address", _STR)]
    ),
    "forwarding_rule": T.StructType(
        [T.StructField("id", _STR), T.StructField("ip_address", _STR), T.StructField("instances", _STRS)]
    ),
}


def write_findings(df: DataFrame, root: str, kind: str, version: str) -> str:
    """Publish ``df`` as version ``version`` of ``kind``'s findings; returns the path."""
    path = version_path(root, kind, version)
    df.select(*FINDINGS_SCHEMAS[kind].fieldNames()).write.mode("errorifexists").option(
        "ignoreNullFields", "false"
    ).json(path)
    return path


def read_findings_at(spark: SparkSession, kind: str, path: str) -> DataFrame | None:
    """Findings of ``kind`` stored at ``path``; None when nothing is there."""
    try:
        return spark.read.schema(FINDINGS_SCHEMAS[kind]).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_findings(
    spark: SparkSession, root: str, kinds: list[str] | None = None, version: str | None = None
) -> dict[str, DataFrame]:
    """Current (or the given version's) findings per kind, skipping kinds
    that have none stored."""
    out: dict[str, DataFrame] = {}
    for kind in kinds or list(FINDINGS_SCHEMAS):
        path = version_path(root, kind, version) if version else latest_version(spark, root, kind)
        if path is None:
            continue
        df = read_findings_at(spark, kind, path)
        if df is not None:
            out[kind] = df
    return out
