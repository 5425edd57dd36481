"""Versioned snapshot folders for the maintenance jobs.

A job never overwrites data it reads: each run, or each stream batch, writes
a new version folder, and readers take the newest version that finished
(the one with a ``_SUCCESS`` marker that Spark writes last).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.session import ensure_checkpoint_dir


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/reelmetrics/{job}/{uuid.uuid4().hex}"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write finished, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of ``root`` (rewriting that version
    only, which a retried batch of the same number may do)."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


class Versions:
    """Versions of one table, written in this run; old ones can be deleted.

    Only what this object wrote is ever deleted. Versions of earlier runs in
    the same folder stay, as others may read them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root, []

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write the next version, or the given one, and return its number."""
        if version is None:
            newest = self.newest()
            version = 0 if newest is None else newest + 1
        write_version(df, self.root, version)
        self.written = sorted({*self.written, version})
        return version

    def newest(self) -> int | None:
        return latest_version(self.spark, self.root)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(version_path(self.root, version))

    def expire(self, keep: int = 2) -> list[int]:
        """Delete all but the ``keep`` newest versions; returns those deleted. The newest is never deleted.

        A version's marker goes first, so that a stop in between leaves no
        version that looks complete.
        """
        newest = committed_versions(self.spark, self.root)[-max(keep, 1):]
        old = [v for v in self.written if v not in newest]
        for version in old:
            for path in (f"{version_path(self.root, version)}/_SUCCESS", version_path(self.root, version)):
                fs, hpath = _fs(self.spark, path)
                fs.delete(hpath, True)
            self.written.remove(version)
        return old


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")
