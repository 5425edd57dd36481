"""A keyed table that grows by small batches, without rewriting what is stored.

Each batch is written once, to a folder of its own. Reading takes every key's
newest row; merging writes these rows as one piece, which later readings start
from. Nothing is ever overwritten or deleted, so a writer that stops in between
leaves at most an unfinished folder that nobody reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.sources.snapshots import _fs


class DeltaTable:
    """Rows of ``schema`` with a unique ``key``, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema
        self.stored = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])

    def _finished(self, kind: str) -> dict[int, str]:
        """The finished folder of each number; several attempts at one hold the same rows."""
        fs, root = _fs(self.spark, f"{self.root}/{kind}")
        done = fs.globStatus(_fs(self.spark, f"{self.root}/{kind}/*/*/_SUCCESS")[1]) if fs.exists(root) else None
        paths = sorted(str(s.getPath().getParent().toString()) for s in done or [])
        return {int(p.split("/")[-2]): p for p in reversed(paths)}

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        df.write.parquet(f"{self.root}/{kind}/{number:020d}/{uuid.uuid4().hex}")

    def add(self, rows: DataFrame, batch: int) -> bool:
        """Store a batch (at most one row per key) under its number; False if it is stored already.

        A row replaces those of the same key in batches with smaller numbers.
        """
        if batch in self._finished("batches"):
            return False
        self._write(rows.select(*self.schema.names).withColumn("_batch", F.lit(batch).cast("long")), "batches", batch)
        return True

    def _pieces(self) -> list[str]:
        """The newest merged piece and the batches that it lacks."""
        batches, merged = self._finished("batches"), self._finished("merged")
        if not merged:
            return list(batches.values())
        newest = max(merged)
        held = self.spark.read.parquet(self._finished("held")[newest]).collect()  # one number per batch
        return [merged[newest], *(path for b, path in batches.items() if b not in {r[0] for r in held})]

    def _newest(self) -> DataFrame:
        pieces = self._pieces()
        if not pieces:
            return self.spark.createDataFrame([], self.stored)
        rows = self.spark.read.schema(self.stored).parquet(*pieces)
        if len(pieces) == 1:  # a single piece has one row per key
            return rows
        # One aggregate per column, so that readers of a few columns move only these.
        rest = [F.max_by(c, "_batch").alias(c) for c in self.stored.names if c != self.key]
        return rows.groupBy(self.key).agg(*rest).select(*self.stored.names)

    def read(self) -> DataFrame:
        """Every key once, as in the latest batch that has it."""
        return self._newest().drop("_batch")

    def unmerged(self) -> int:
        """Number of pieces that reading has to go through."""
        return len(self._pieces())

    def merge(self) -> None:
        """Write each key's newest row as one piece."""
        batches = self._finished("batches")
        if self.unmerged() < 2:
            return
        number = max(self._finished("merged"), default=0) + 1
        rows = self._newest()
        held = self.spark.createDataFrame([(b,) for b in batches], "batch long")
        self._write(held, "held", number)  # before the piece, whose folder makes the merge count
        self._write(rows, "merged", number)
