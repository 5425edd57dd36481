"""Mixing the sources of a corpus to target sizes by entropy balancing.

Among all ways to weigh documents that meet each source's target number of
words, the one closest to the documents' prior rates (in relative entropy) is
an exponential tilt of the priors. Newton steps on the convex dual find the
tilt of every source at once; the rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored, table


def target_sizes(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Share ``share`` times all words among sources by weight.

    ``sources`` has source and source_size, one row per source. Sources take
    ``weights`` in turn, by code point, NULL last. None gets more than ``most``
    times its size; what it leaves goes to the others by weight.
    """
    everything = Window.partitionBy()  # one row per source
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * F.lit(float(most))
    full = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("fills_at", F.col("limit") / F.col("weight"))
    # Sources fill up in the order of fills_at; the level is what a unit of weight gets once those are full.
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = full.withColumn("level", (F.sum("source_size").over(everything) * share - before) / after)
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return full.withColumn("at", level).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("at") * F.col("weight"), "limit")).alias("target"))


def balance_rates(cells: DataFrame, most: float, tolerance: float = 1e-9) -> DataFrame:
    """Tilt of each source, by Newton steps on the dual.

    ``cells`` has source, target, prior and size: the words of a source whose
    documents share a prior rate. With tilt t a document's rate is
    min(most, prior * exp(t)). Returns source and tilt; sources that get
    nothing are left out.

    A source's words are a concave function of exp(t), piecewise linear where
    rates reach their limit. From a tilt that gives too few words, Newton steps
    in exp(t) therefore rise to the solution without passing it; the first
    solves a source without limited rates. Every step reads all cells and
    writes one row per source.
    """
    cells = stored(cells.where("target > 0 AND size > 0 AND prior > 0"), "source_mix_cells")
    factors = cells.groupBy("source").agg((F.first("target") / F.sum(F.col("size") * F.col("prior"))).alias("factor"))
    while True:
        free = F.col("prior") * F.col("factor")
        gap = F.first("target") - F.sum(F.col("size") * F.least(free, F.lit(most)))
        slope = F.sum(F.when(free < most, F.col("size") * F.col("prior")))
        state = stored(
            cells.alias("c").join(factors.alias("f"), F.col("c.source").eqNullSafe(F.col("f.source"))).groupBy("c.source").agg(
                F.first("factor").alias("factor"), (gap / F.first("target")).alias("gap"), (gap / slope).alias("step")),
            "source_mix_tilts")
        if (state.where("step > 0").agg(F.max("gap")).first()[0] or 0) < tolerance:
            return state.select("source", F.log("factor").alias("tilt"))
        factors = state.select("source", (F.col("factor") + F.greatest(F.coalesce("step", F.lit(0.0)), F.lit(0.0))).alias("factor"))


def whole_copies(rows: pa.Table) -> pa.Table:
    """Round the rates of one group of documents to copies, the longest first.

    The words that rounding one document gives away are made up for by the
    next, so the group misses its words by about half of its shortest text.
    """
    rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes, rates = rows["size"].to_pylist(), rows["rate"].to_pylist()
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(sizes, rates)):
        if size:
            low = int(rate + 1e-9)
            copies[i] = low + (rate - low > 1e-9 and owed + (rate - low) * size >= size / 2)
            owed += (rate - copies[i]) * size
    return rows.select(["doc_id", "source", "size"]).append_column("copies", pa.array(copies))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5,
                most: float = 2.0, group_rows: int = 1000) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    ``docs`` has doc_id, source and text, and may have prior, a document's
    preferred rate (default 1; NULL counts as 1). Returns doc_id, source, size
    (words of the text, 0 for NULL), copies, source_size and target. Documents
    without words are never taken. Reruns agree; repeated rows share out what
    they get together. An empty table gives an empty result.
    """
    prior = F.coalesce(F.col("prior").try_cast("double"), F.lit(1.0)) if "prior" in docs.columns else F.lit(1.0)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), prior.alias("prior")), "source_mix_sizes")
    cells = stored(sized.groupBy("source", "prior").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "source_mix_totals")
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("rows").alias("rows"))
    targets = stored(target_sizes(sources.drop("rows"), weights, share, most), "source_mix_targets")
    named = lambda other: F.col("d.source").eqNullSafe(F.col(f"{other}.source"))
    tilts = balance_rates(cells.alias("d").join(targets.alias("t"), named("t")).select("d.*", "t.target"), most)
    groups = F.ceil(F.col("s.rows") / group_rows)
    rated = (
        sized.alias("d").join(tilts.alias("t"), named("t"), "left")
        .join(sources.alias("s"), named("s"))
        .select("d.doc_id", "d.source", "d.size", F.pmod(F.xxhash64("d.doc_id", "d.size"), groups).alias("part"),
                F.coalesce(F.least(F.lit(most), F.col("d.prior") * F.exp("t.tilt")), F.lit(0.0)).alias("rate"))
    )
    copies = rated.groupBy("source", "part").applyInArrow(whole_copies, "doc_id long, source string, size long, copies long")
    return copies.alias("d").join(targets.alias("t"), named("t")).select("d.*", "t.source_size", "t.target")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's size and target."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns and the number of copies.

    The number replaces a column ``copies`` that the documents may have.
    Rows alike in doc_id, source and size get the largest number among them.
    """
    keys = ["doc_id", "source", "size"]
    taken = mix_sources(docs).where("copies > 0").groupBy(*keys).agg(F.max("copies").alias("copies")).alias("t")
    size = F.regexp_count("d.text", F.lit(r"[^\x20\x09-\x0D]+"))
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source")) & (size == F.col("t.size"))
    return docs.drop("copies").alias("d").join(taken, same).select("d.*", "t.copies")
