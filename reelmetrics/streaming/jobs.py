"""Structured Streaming jobs: incremental loads and running aggregates.

Every job reads a table folder as a file stream with the declared schema,
keeps its progress in a checkpoint folder, and can be stopped and started
again with the same ``output`` folder: already committed micro-batches are
not read again, and a batch that was interrupted is run again with the same
batch id, which rewrites the same output version.

Results are written as numbered versions (``v=<batch>``); a batch reads the
previous version and writes a new one, never the one being read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.exprs import money, month_key, ratio
from reelmetrics.operators.maintenance import film_text
from reelmetrics.plans import changes as feed
from reelmetrics.sources import snapshots
from reelmetrics.sources.deltas import DeltaTable
from reelmetrics.sources.schema import MODELS
from reelmetrics.sources.tables import Tables, as_tables


def stream_path(folder: str, name: str) -> str:
    """Path to watch for a table: its folder of files, or the single file
    itself (as a one-file glob, which the file source accepts)."""
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MODELS[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(folder, name))


def _run(stream, output: str, handler, mode: str = "append", query_name: str | None = None) -> None:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", f"{output}/checkpoint").trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def _previous(spark: SparkSession, root: str, version: int) -> int | None:
    earlier = [v for v in snapshots.committed_versions(spark, root) if v < version]
    return earlier[-1] if earlier else None


def _latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = snapshots.latest_version(spark, root)
    return None if v is None else spark.read.parquet(snapshots.version_path(root, v))


def film_text_sync_stream(source: Tables | SparkSession, folder: str | None = None, output: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the film text table current from the change feed read as a stream.

    Each batch adds its distinct changes to a change log (one folder per
    batch), then recomputes only the keys it touches, together with every key
    linked to them by a re-key anywhere in the log, from the film projection
    and the log.  Late, out-of-order and replayed changes therefore give the
    same table as applying all changes at once in seq order.
    """
    t = as_tables(source, folder)
    spark = t.spark
    out = output or snapshots.job_folder(spark, "film_text_stream")
    log_root, text_root = f"{out}/log", f"{out}/text"
    base = film_text(t)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        feed.distinct_changes(batch).write.mode("overwrite").parquet(f"{log_root}/batch={batch_id:012d}")
        log = feed.distinct_changes(spark.read.schema(MODELS["film_change"].schema).parquet(
            f"{log_root}/batch=*"))
        ops = feed.keyed_ops(log)
        edges = feed.rekey_edges(ops)
        comp = feed.components(edges)
        batch_keys = (
            feed.keyed_ops(batch).select(F.col("k").alias("key"))
            .unionByName(feed.keyed_ops(batch).where(F.col("op") == "U").select(F.col("film_id").alias("key")))
            .distinct()
        )
        linked = batch_keys.join(comp, "key").select("comp").distinct().join(comp, "comp").select("key")
        keys = batch_keys.unionByName(linked).distinct().checkpoint(eager=True)
        touching = (
            log.join(keys.withColumnRenamed("key", "old_film_id"), "old_film_id", "left_semi")
            .unionByName(log.join(keys.withColumnRenamed("key", "film_id"), "film_id", "left_semi"))
            .dropDuplicates(["seq"])
        )
        start = base.join(keys.withColumnRenamed("key", "film_id"), "film_id", "left_semi")
        redone = feed.apply_changes(start, touching).select("film_id", "title", "description")
        prev_v = _previous(spark, text_root, version)
        prev = base if prev_v is None else spark.read.parquet(snapshots.version_path(text_root, prev_v))
        kept = prev.join(keys.withColumnRenamed("key", "film_id"), "film_id", "left_anti")
        snapshots.write_version(kept.unionByName(redone), text_root, version)

    _run(read_stream(spark, t.folder, "film_change", files_per_batch), out, handle)
    final = _latest(spark, text_root)
    if final is None:
        snapshots.write_version(base, text_root, 0)
        final = _latest(spark, text_root)
    return final


def rental_stream_upsert(source: Tables | SparkSession, folder: str | None = None, output: str | None = None,
                         files_per_batch: int | None = None, merge_after: int = 50) -> DataFrame:
    """Merge rentals read as a stream into a table keyed by rental_id.

    Each batch is stored on its own, with one row per rental_id, and the newest
    batch with a rental_id counts. So a batch writes no more than it brings.
    Every ``merge_after`` batches the stored pieces are merged, to keep reading
    fast. Re-delivered rows replace identical rows, so batch limits, arrival
    order and restarts do not change the final table.
    """
    t = as_tables(source, folder)
    spark = t.spark
    out = output or snapshots.job_folder(spark, "rental_upsert")
    table = DeltaTable(spark, f"{out}/table", MODELS["rental"].schema, "rental_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.dropDuplicates(["rental_id"]), batch_id)
        if table.unmerged() > merge_after:
            table.merge()

    _run(read_stream(spark, t.folder, "rental", files_per_batch), out, handle)
    return table.read()


def _aggregate_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    root = f"{out}/result"

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_version(batch, root, batch_id + 1)

    _run(stream, out, handle, mode="complete")
    return _latest(spark, root)


def monthly_revenue_stream(source: Tables | SparkSession, folder: str | None = None, output: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Monthly payment count and revenue, kept current from the payment stream.

    A payment_id counts once across all batches (streaming de-duplication
    state); there is no watermark, so a late payment is never dropped.  Each
    batch writes the updated result table as a new version.
    """
    t = as_tables(source, folder)
    spark = t.spark
    out = output or snapshots.job_folder(spark, "monthly_revenue_stream")
    stream = (
        read_stream(spark, t.folder, "payment", files_per_batch).dropDuplicates(["payment_id"])
        .groupBy(month_key("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("revenue"))
        .select("month", F.col("transactions").cast("bigint"), money("revenue"),
                ratio("revenue", "transactions", 2, num_scale=2).alias("avg_transaction"))
    )
    return _aggregate_stream(spark, stream, out)


def daily_rentals_by_store_stream(source: Tables | SparkSession, folder: str | None = None,
                                  output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily rentals and open rentals per owning store from the rental stream.

    Each rental is joined to the copy's store (a static table), counted once
    per rental_id across batches, and never dropped for arriving late.
    """
    t = as_tables(source, folder)
    spark = t.spark
    out = output or snapshots.job_folder(spark, "daily_rentals_by_store_stream")
    copies = t.table("inventory").select("inventory_id", "store_id")
    stream = (
        read_stream(spark, t.folder, "rental", files_per_batch).dropDuplicates(["rental_id"])
        .join(copies, "inventory_id")
        .groupBy("store_id", F.to_date("rental_date").alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rentals"),
             F.count_if(F.col("return_date").isNull()).cast("bigint").alias("open_rentals"))
    )
    return _aggregate_stream(spark, stream, out)
