"""Streaming jobs equal their batch counterparts whatever the batch limits,
arrival order, replays or restarts."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from reelmetrics.operators import maintenance
from reelmetrics.streaming import jobs as streams
from reelmetrics.sources.schema import MODELS


def _split(spark, folder, name, scratch, parts, order_col):
    """Copy ``name`` into ``parts`` files, shuffled, with a few rows twice."""
    src = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    rows = src.withColumn("_k", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    again = src.orderBy(order_col).limit(5)
    target = os.path.join(scratch, "in", f"{name}.parquet")
    for k in range(parts):
        piece = rows.where(F.col("_k") == k).drop("_k")
        if k == parts - 1:
            piece = piece.unionByName(again)
        piece.coalesce(1).write.parquet(os.path.join(scratch, "parts", name, f"p{k}"))
    return target


def _deliver(scratch, name, upto):
    """Move part files 0..upto-1 into the watched folder, one file each."""
    target = os.path.join(scratch, "in", f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for k in range(upto):
        src = os.path.join(scratch, "parts", name, f"p{k}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                dst = os.path.join(target, f"p{k}.parquet")
                if not os.path.exists(dst):
                    shutil.copy(os.path.join(src, f), dst)


def _copy_dims(folder, scratch):
    for name in MODELS:
        if name not in ("film_change", "rental", "payment"):
            shutil.copy(os.path.join(folder, f"{name}.parquet"), os.path.join(scratch, "in", f"{name}.parquet"))


def test_film_text_stream_survives_restart(spark, folder_small, scratch):
    _split(spark, folder_small, "film_change", scratch, 4, "seq")
    os.makedirs(os.path.join(scratch, "in"), exist_ok=True)
    _copy_dims(folder_small, scratch)
    out = os.path.join(scratch, "out")
    _deliver(scratch, "film_change", 2)
    streams.film_text_sync_stream(spark, os.path.join(scratch, "in"), output=out, files_per_batch=1)
    _deliver(scratch, "film_change", 4)  # stopped, then restarted with more data
    got = streams.film_text_sync_stream(spark, os.path.join(scratch, "in"), output=out, files_per_batch=1)
    want = maintenance.film_text_sync(spark, folder_small)
    assert sorted(got.collect()) == sorted(want.collect())
