"""Exact top-k search by inner product with a Voronoi partition of the vectors.

Pivots cut the space into cells; every vector belongs to its nearest pivot.
From a cell's size and radius follow bounds on the scores its members can
reach for a group of queries. Only cells that can still hold a top-k member are
sent to the group and solved there, a block of queries against a block of data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored, table

Vectors = np.ndarray
#: What a block of queries and the block of data it is compared with have in common.
BLOCK = ["query_cell", "query_block", "cell", "block"]


def matrix(column: pa.Array, width: int) -> Vectors:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def assign(batches: Iterator[pa.RecordBatch], pivots: Vectors) -> Iterator[pa.RecordBatch]:
    """Add each vector's cell, its distance from the pivot and its length."""
    norms = (pivots**2).sum(1)
    for batch in batches:
        x = matrix(batch.column("vector"), pivots.shape[1]).astype(np.float64)
        cell = (norms - 2 * (x @ pivots.T)).argmin(1) if len(x) else np.empty(0, np.int64)
        columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(np.linalg.norm(x - pivots[cell], axis=1)), pa.array(np.linalg.norm(x, axis=1))]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cell", "distance", "length"])


def needed_cells(pivots: Vectors, cells: list, groups: list, k: int) -> list[tuple[int, int]]:
    """Pairs (query group, data cell) that can hold a top-k member.

    For a query q and a vector p + e of the cell with pivot p and radius r, the
    score is q.p + q.e, within |q| * r of q.p; q itself lies within the group's
    radius of its own pivot. The k-th best lower bound, over cells by size,
    limits what a cell must reach. A query may meet itself, so k + 1 are taken.
    """
    pairs = []
    at, size, radius = (np.array([c[i] for c in cells]) for i in range(3))
    p = pivots[at]
    for group, spread, longest in groups:
        middle = p @ pivots[group]
        slack = (longest * radius + spread * np.linalg.norm(p, axis=1)) * (1 + 1e-9) + 1e-6
        order = np.argsort(-(middle - slack))
        enough = np.searchsorted(np.cumsum(size[order]), k + 1)
        least = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        pairs += [(int(group), int(c)) for c in at[middle + slack >= least]]
    return pairs


def best(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """The k best rows of one block of data for each of a block of queries."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and data.num_rows:
        width = len(queries["query"][0])
        ids = data["vec_id"].to_numpy()
        x, q = matrix(data["vector"].combine_chunks(), width), matrix(queries["query"].combine_chunks(), width)
        if float(np.abs(x).max()) * float(np.abs(q).max()) * width < 2**53:  # doubles are exact then, and faster
            x, q = x.astype(np.float64), q.astype(np.float64)
        step = max(1, (1 << 22) // len(x))  # queries whose scores are in memory together
        for query, scores in zip(queries["query_id"].to_pylist(), (s for k in range(0, len(q), step) for s in q[k : k + step] @ x.T)):
            at = np.flatnonzero(ids != query)
            if len(at) > k:
                least = np.partition(scores[at], len(at) - k)[len(at) - k]
                at = at[scores[at] >= least]
                at = at[np.lexsort((ids[at], -scores[at]))[:k]]
            out["query_id"] += [query] * len(at)
            out["vec_id"] += ids[at].tolist()
            out["score"] += scores[at].astype(np.int64).tolist()
    return pa.table(out, schema=pa.schema([(n, pa.int64()) for n in out]))


def in_blocks(parts: DataFrame, is_query: str, pairs: DataFrame, cells: dict[int, int], groups: dict[int, int], block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Queries and data such that equal values of ``BLOCK`` bring every query together once with each row of the cells it needs.

    ``cells`` and ``groups`` have the number of rows and of queries of each cell. A block has about ``block_rows`` of either.
    """
    blocks = lambda sizes, cell: F.create_map(*[F.lit(v) for c, n in sizes.items() for v in (c, -(-n // block_rows))])[F.col(cell)]
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), (count - 1).cast("long")))
    pairs = F.broadcast(pairs)
    data = parts.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks(cells, "cell"))).join(pairs, "cell")
    data = data.select("vec_id", "vector", "query_cell", "cell", "block", every(blocks(groups, "query_cell")).alias("query_block"))
    asked = parts.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("cell").alias("query_cell"))
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("query_id"), blocks(groups, "query_cell"))).join(pairs, "query_cell")
    return asked.select("query_id", "query", "query_cell", "cell", "query_block", every(blocks(cells, "cell")).alias("block")), data


def nearest(vectors: DataFrame, is_query: str, k: int = 10, pivots: int = 64, seed: int = 7, block_rows: int = 20_000) -> DataFrame:
    """The ``k`` rows of highest inner product for every query row.

    ``vectors`` has vec_id and vector (array<long>, all of one length; NULL or
    of another length than most: left out); ``is_query`` is an SQL condition on
    vec_id. A row is no candidate for a query of its own vec_id. Ties go to the
    smaller vec_id; repeated rows count as one. Returns query_id, rank, vec_id and score.
    The pivots are a sample of fixed size; they steer only the work, not the
    result. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    widths = vectors.where("vector IS NOT NULL AND size(vector) > 0").groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    if widths is None:
        return empty
    usable = vectors.select("vec_id", "vector").where(F.size("vector") == widths.w).where("vec_id IS NOT NULL").dropDuplicates(["vec_id"])
    sample = usable.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(pivots).collect()
    centres = np.array([r.vector for r in sample], np.float64)
    parts = stored(usable.mapInArrow(lambda b: assign(b, centres), "vec_id long, vector array<long>, cell int, distance double, length double"), "nearest_cells")
    cells = parts.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()  # at most one row per pivot
    groups = parts.where(is_query).groupBy("cell").agg(F.max("distance"), F.max("length"), F.count("*")).collect()
    if not groups:
        return empty
    pairs = spark.createDataFrame(needed_cells(centres, cells, [g[:3] for g in groups], k), "query_cell int, cell int")
    asked, data = in_blocks(parts, is_query, pairs, {c[0]: c[1] for c in cells}, {g[0]: g[3] for g in groups}, block_rows)
    found = asked.groupBy(*BLOCK).cogroup(data.groupBy(*BLOCK)).applyInArrow(
        lambda q, d: best(q, d, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, components in steps of 1/1024."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    vector = F.when(finite, F.transform(x, lambda v: F.floor(v.cast("double") * 1024)))
    return nearest(table(spark, folder, "embeddings").select("vec_id", vector.alias("vector")), "vec_id % 100 = 0")
