"""A stored table divided by a column, of which only the parts that changed are written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.sources.snapshots import committed_versions, latest_version, version_path, write_version

_INDEX = "part string, version int, rows long, digest decimal(38,0)"


def parts_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each part's rows are: part, version, and the number and a digest of its rows."""
    newest = latest_version(spark, f"{root}/index")
    return spark.createDataFrame([], _INDEX) if newest is None else spark.read.schema(_INDEX).parquet(version_path(f"{root}/index", newest))


def write_changed_parts(df: DataFrame, root: str, by: str) -> list[str]:
    """Store ``df`` under ``root``, divided by the text column ``by``; returns the parts that were written.

    A part whose rows are all as stored keeps its files. The index is written
    last, so readers see either the old table or the new one.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    now = {r[0]: r for r in df.groupBy(F.col(by).alias("part")).agg(F.count(F.lit(1)), digest).collect()}  # one row per part
    old = {r.part: r for r in parts_index(spark, root).collect()}
    changed = sorted(p for p, r in now.items() if p not in old or (old[p].rows, old[p].digest) != (r[1], r[2]))
    version = max([*committed_versions(spark, f"{root}/data"), *(r.version for r in old.values())], default=0) + 1
    if changed:
        new = df.where(F.col(by).isin(changed)).repartition(F.col(by), F.pmod(F.xxhash64(*df.columns), F.lit(8)))
        new.write.partitionBy(by).parquet(version_path(f"{root}/data", version))
    if changed or set(old) - set(now):
        index = [(p, version if p in changed else old[p].version, r[1], r[2]) for p, r in now.items()]
        write_version(spark.createDataFrame(index, _INDEX), f"{root}/index", (latest_version(spark, f"{root}/index") or 0) + 1)
    return changed


def read_parts(spark: SparkSession, root: str, like: DataFrame, by: str) -> DataFrame:
    """The stored table, with the columns of ``like``. A filter on ``by`` reads only the parts it needs."""
    root = root.rstrip("/")
    paths = [f"{version_path(f'{root}/data', r.version)}/{by}={r.part}" for r in parts_index(spark, root).collect()]
    if not paths:
        return like.limit(0)
    return spark.read.schema(like.schema).option("basePath", f"{root}/data").parquet(*paths).select(*like.columns)
