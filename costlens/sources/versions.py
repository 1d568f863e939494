"""Versioned outputs.

A report or findings table is published as a new version folder
``{root}/{name}/v={version}`` and never written over: the newest version
that finished (has ``_SUCCESS``) is the current one. Replacing a report is
publishing a newer version, so readers never see a half-written table and
nothing a run did not make itself is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def new_version() -> str:
    """A version id that sorts by creation time (UTC) and never repeats."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, name: str, version: str) -> str:
    """Folder of version ``version`` of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}/v={version}"


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder (or nothing yet)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def finished(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished write (its ``_SUCCESS`` marker)."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def _newest_first(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Finished versions of ``name``. Only the version folders of one table are
    listed, never its data files."""
    base = f"{root.rstrip('/')}/{name}"
    fs, hpath = _fs(spark, base)
    if fs.exists(hpath):
        folders = (st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
        for folder in sorted(folders, reverse=True):
            if folder.startswith("v=") and finished(spark, f"{base}/{folder}"):
                yield folder[2:]


def finished_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """All finished versions of ``name``, the newest first."""
    return list(_newest_first(spark, root, name))


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest finished version of ``name``, or None if none exists."""
    newest = next(_newest_first(spark, root, name), None)
    return newest and version_path(root, name, newest)


def next_sequence_version(spark: SparkSession, root: str, name: str) -> str:
    """The next number in a table whose versions are numbered ``000000000001``,
    ``000000000002``, ...: one past the highest folder present, finished or
    not, so a retry after an interrupted write never reuses its folder and
    the order does not depend on any clock."""
    base = f"{root.rstrip('/')}/{name}"
    fs, hpath = _fs(spark, base)
    highest = 0
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            folder = st.getPath().getName()
            if st.isDirectory() and folder.startswith("v=") and folder[2:].isdigit():
                highest = max(highest, int(folder[2:]))
    return f"{highest + 1:012d}"
