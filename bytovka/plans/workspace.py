"""Where jobs keep what they write: snapshots, quarantine, reports, models, copies.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of any one machine.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from ..sources.published import published_versions
from ..sources.tables import table_path


class NoWorkspaceError(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise NoWorkspaceError("set spark.checkpoint.dir to a shared folder for job outputs")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def dataset_key(tables_dir: str, *names: str) -> str:
    """Stable short key of a tables folder, used to find models trained on it."""
    text = "|".join([tables_dir.rstrip("/"), *names])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def _matches(spark: SparkSession, pattern: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.globStatus(path) or [])


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, oldest first."""
    found = [(f.getModificationTime(), f.getPath().toString()) for f in _matches(spark, pattern)]
    return [path for _, path in sorted(found)]


def table_version(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Short key of a table's present files: their names, sizes and times."""
    versions = published_versions(spark, tables_dir, table)
    root = versions[-1] if versions else table_path(tables_dir, table)
    files = [f for depth in ("", "/*", "/*/*") for f in _matches(spark, root + depth) if f.isFile()]
    seen = sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files)
    return hashlib.sha1(repr(seen).encode("utf-8")).hexdigest()[:16]
