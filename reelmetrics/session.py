"""Spark session settings the jobs are written for."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (runtime
# broadcast of small join sides, partition coalescing and skew-join splitting).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "reelmetrics", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, creating a local one only when none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
    system).  Only a local session that has neither that setting nor a
    SparkContext checkpoint folder gets a fresh temporary folder.  On a cluster
    every machine would see its own, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="reelmetrics-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_concurrently(tasks: Iterable[Callable[[], object]], workers: int = 4) -> list:
    """Run independent driver-side job submissions at the same time.

    Spark schedules jobs from several threads side by side, so small jobs
    (one per table or per report) keep the cluster busy instead of queueing.
    Results come back in task order; the first failure is raised.
    """
    tasks = list(tasks)
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]
