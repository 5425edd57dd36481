"""Typed, lazy access to the rental tables of one folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read uses the declared schema (no inference), so scans prune columns and
push filters down to Parquet.  Fact tables are re-delivered with exact
repeats; ``rentals`` and ``payments`` give their distinct rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.sources.schema import FIXED_TABLES, MODELS, RENTER_BATCH
from reelmetrics.sources.snapshots import exists

# Largest stored size of a fixed-size table that is broadcast by hint.  The
# hint only applies to the columns a job selects, so this is conservative.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Stored bytes of rentals and payments that one task removes repeats from and joins.
PART_BYTES = 4 * 1024 * 1024


class Tables:
    """The rental tables of one folder, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._broadcastable: dict[str, bool] = {}
        self._parts: list[int] | None = None
        self._kept: list[DataFrame] = []

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Tables given as DataFrames (for example rows built in memory).

        Each frame is aligned to its declared schema; missing columns are NULL
        and missing tables are empty.
        """
        t = cls(spark, "memory:")
        for name, model in {**MODELS, RENTER_BATCH.name: RENTER_BATCH}.items():
            df = frames.get(name)
            if df is None:
                df = spark.createDataFrame([], model.schema)
            else:
                df = df.select(*[
                    (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in model.schema.fields
                ])
            t._cache[name] = df
        return t

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """The raw table as stored, read with its declared schema."""
        if name not in self._cache:
            model = MODELS[name]
            self._cache[name] = self.spark.read.schema(model.schema).parquet(self.path(name))
        return self._cache[name]

    def stored_columns(self, name: str) -> list[str]:
        """Columns actually present in the stored table (all declared columns
        for tables given in memory)."""
        if self.folder == "memory:":
            return MODELS[name].column_names
        return self.spark.read.parquet(self.path(name)).columns

    def stored_bytes(self, name: str) -> int:
        """Bytes the stored table takes (file metadata only; 0 in memory)."""
        if self.folder == "memory:":
            return 0
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return int(fs.getContentSummary(path).getLength())

    def dim(self, name: str) -> DataFrame:
        """A dimension table.  The tables of fixed size (stores, staff,
        categories) carry a broadcast hint, after a check that their stored
        size really is small; otherwise Spark chooses the join by size."""
        df = self.table(name)
        if name in FIXED_TABLES:
            if name not in self._broadcastable:
                self._broadcastable[name] = self.stored_bytes(name) <= BROADCAST_LIMIT_BYTES
            if self._broadcastable[name]:
                return F.broadcast(df)
        return df

    def in_parts(self, df: DataFrame, *keys: str) -> DataFrame:
        """Rows as many as rentals or payments, dealt by ``keys``.

        The larger these tables, the more parts, so a task's memory stays the same.
        """
        if self._parts is None:
            stored = sum(self.stored_bytes(x) for x in ("rental", "payment") if self.folder != "memory:" and exists(self.spark, self.path(x)))
            self._parts = [-(-stored // PART_BYTES)] if stored else []
        return df.repartition(*self._parts, *keys)

    def by_rental(self, name: str) -> DataFrame:
        """``rental`` or ``payment`` dealt by rental_id, both into the same parts."""
        return self.in_parts(self.table(name), "rental_id")

    # Fact tables: a repeated key always repeats the whole row, so dropping
    # duplicate keys equals taking distinct rows, and it leaves the result
    # hash-partitioned on the key for the joins that follow.
    @property
    def rentals(self) -> DataFrame:
        if "_rentals" not in self._cache:
            self._cache["_rentals"] = self.by_rental("rental").dropDuplicates(["rental_id"])
        return self._cache["_rentals"]

    @property
    def rentals_paid(self) -> DataFrame:
        """Distinct rentals with number (``payments``) and sum (``paid``) of their distinct payments; NULL without any.

        Payments are shuffled once, on rental_id; the repeat removal and the sum
        both run inside that partitioning, which the join to rentals reuses.
        """
        if "_rentals_paid" not in self._cache:
            paid = (
                self.by_rental("payment").where(F.col("rental_id").isNotNull())
                .dropDuplicates(["rental_id", "payment_id"])
                .groupBy("rental_id")
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
            )
            self._cache["_rentals_paid"] = self.rentals.join(paid, "rental_id", "left")
        return self._cache["_rentals_paid"]

    @property
    def all_renter_lines(self) -> DataFrame:
        """Customer rows sent in by the stores (table renter_batch), as stored."""
        name = RENTER_BATCH.name
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(RENTER_BATCH.schema).parquet(self.path(name))
        return self._cache[name]

    @property
    def renter_lines(self) -> DataFrame:
        """Distinct customer rows sent in by the stores."""
        return self.all_renter_lines.dropDuplicates(["line_id"])

    @property
    def payments(self) -> DataFrame:
        if "_payments" not in self._cache:
            self._cache["_payments"] = self.table("payment").dropDuplicates(["payment_id"])
        return self._cache["_payments"]

    def rentals_where(self, condition) -> DataFrame:
        """Distinct rentals meeting ``condition``.  Copies of a row are equal,
        so filtering before removing repeats gives the same rows, and the
        filter reaches the Parquet scan.  Rentals kept for a run are read instead."""
        if self._kept:
            return self.rentals.where(condition)
        return self.table("rental").where(condition).dropDuplicates(["rental_id"])

    def payments_where(self, condition) -> DataFrame:
        """Distinct payments meeting ``condition`` (filtered at the scan)."""
        if self._kept:
            return self.payments.where(condition)
        return self.table("payment").where(condition).dropDuplicates(["payment_id"])

    def persist_facts(self) -> None:
        """Keep the distinct fact rows for a run of many jobs (memory, then disk).

        Rentals are kept once, with what was paid for them, so no job removes
        repeats or joins payments again.  A lost executor only costs
        recomputing its cached blocks from the scan.
        """
        self._kept = [self.rentals_paid.persist(), self.payments.persist()]
        self._cache["_rentals"] = self.rentals_paid.drop("payments", "paid")

    def unpersist_facts(self) -> None:
        for rows in self._kept:
            rows.unpersist()
        self._kept = []
        for name in ("_rentals", "_rentals_paid", "_payments"):
            self._cache.pop(name, None)

    def __getattr__(self, name: str) -> DataFrame:
        if name in MODELS:
            return self.table(name)
        raise AttributeError(name)

    def register_views(self) -> None:
        """Register every table as a temporary view under its own name."""
        for name in MODELS:
            self.table(name).createOrReplaceTempView(name)


def as_tables(source: Tables | SparkSession, folder: str | None = None) -> Tables:
    """Accept either a ``Tables`` or a session and a folder."""
    if isinstance(source, Tables):
        return source
    if folder is None:
        raise ValueError("a folder is needed when a SparkSession is given")
    return Tables(source, folder)
