"""Links between vectors that point nearly the same way: an exact metric range join.

On unit vectors a least cosine is a largest distance. Pivots cut the space into
cells. By the triangle inequality a vector can only have partners in cells whose
distances from their pivot come near its own; it visits those and is compared
with their residents, each cell for itself. Vectors so close to a pivot that
they must all be linked to each other are counted, not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.components import connected_components
from reelmetrics.llm.common import attach, stored, table

#: Allowance for rounding in distances; pairs within it are compared exactly.
SLACK = 1e-7


def units(column: pa.Array, width: int) -> np.ndarray:
    """The vectors scaled to length 1, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ pivots.T), 0))


def assign(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, reach: float) -> Iterator[pa.RecordBatch]:
    """Add cell and distance: cell 2k holds what is nearest to pivot k, 2k + 1 what lies within half the reach of it."""
    for batch in batches:
        if batch.num_rows:
            far = distances(units(batch.column("vector"), pivots.shape[1]), pivots)
            nearest = far.argmin(1)
            far = far[np.arange(len(far)), nearest]
            cell = 2 * nearest + (far < reach / 2 - SLACK)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(far)], names=[*batch.schema.names, "cell", "distance"])


def meetings(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, reach: float, cells: dict[int, tuple[float, float, int]]) -> Iterator[pa.RecordBatch]:
    """Send each vector to its own block, and as a visitor to every block that may hold a partner.

    ``cells`` has the least and largest distance from the pivot and the number
    of blocks of each cell. Of two cells the wider one's vectors visit the
    narrower one; of two blocks of one cell the later one's visit the earlier.
    """
    order = sorted(cells, key=lambda c: (-cells[c][1], c))
    rank = np.zeros(2 * len(pivots), np.int64)
    rank[order] = np.arange(len(order))
    low, high, blocks = (np.array([cells[c][i] for c in order]) for i in range(3))
    pivot = np.array(order) // 2
    for batch in batches:
        if not batch.num_rows:
            continue
        home = rank[batch.column("cell").to_numpy()]
        block = batch.column("spread").to_numpy() % blocks[home]
        far = distances(units(batch.column("vector"), pivots.shape[1]), pivots)[:, pivot]
        own = batch.column("distance").to_numpy()[:, None]
        near = (far <= high + reach + SLACK) & (far >= low - reach - SLACK) & (far <= own + 2 * reach + SLACK)
        rows, to = np.nonzero(near & (np.arange(len(order)) > home[:, None]))
        inner = np.array(order)[home] % 2 == 1
        count = np.concatenate([blocks[to], np.where(inner, 0, block), np.ones(len(home), np.int64)])  # other cells, earlier blocks, own block
        rows, to = np.concatenate([rows, np.arange(len(home)), np.arange(len(home))]), np.concatenate([to, home, home])
        visitor = np.arange(len(rows)) < len(rows) - len(home)
        at = np.repeat(np.arange(len(rows)), count)
        which = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        which = np.where(visitor[at], which, block[rows[at]])
        kept = batch.select(["id", "n", "vector"])
        for k in range(0, len(at), 8192):
            part = slice(k, k + 8192)
            columns = [pa.array(np.array(order)[to[at[part]]], pa.int32()), pa.array(which[part], pa.int64()), pa.array(visitor[at[part]])]
            yield pa.RecordBatch.from_arrays([*columns, *kept.take(pa.array(rows[at[part]])).columns], names=["cell", "block", "visitor", "id", "n", "vector"])


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of a[i] and b[i]; a group's label is its smallest member."""
    while True:
        a_root, b_root = labels[a], labels[b]
        if (a_root == b_root).all():
            return labels
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(a_root, b_root), np.minimum(a_root, b_root))
        while (root[root] != root).any():
            root = root[root]
        labels = root[labels]


class Residents:
    """The vectors of one block, with the links found so far and groups of linked ones."""

    def __init__(self, batches: list[pa.RecordBatch], width: int, cosine: float):
        rows = pa.Table.from_batches(batches)
        self.ids, self.n, self.cosine = rows["id"].to_numpy(), rows["n"].to_numpy().astype(float), cosine
        self.x = units(rows["vector"].combine_chunks(), width)
        self.links, self.labels = np.zeros(len(self.ids)), np.arange(len(self.ids))
        if rows["cell"][0].as_py() % 2 == 0:  # elsewhere all are linked, which the cell's counts tell
            for k in range(0, len(self.ids), 1024):
                close = self.x[k : k + 1024] @ self.x.T >= cosine
                close[np.arange(len(close)), k + np.arange(len(close))] = False
                self.links[k : k + 1024] += close @ self.n
                row, other = np.nonzero(close)
                self.labels = join_labels(self.labels, other, k + row)

    def visit(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The links of some visitors."""
        close = units(batch.column("vector"), self.x.shape[1]) @ self.x.T >= self.cosine
        self.links += batch.column("n").to_numpy().astype(float) @ close
        first, row_other = close.argmax(1), np.nonzero(close)
        self.labels = join_labels(self.labels, row_other[1], first[row_other[0]])
        return linked(batch.column("id").to_numpy(), close @ self.n, self.ids[first])

    def result(self) -> pa.RecordBatch:
        return linked(self.ids, self.links, self.ids[self.labels])


def linked(ids: np.ndarray, links: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    use = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[use]), pa.array(links[use].astype(np.int64)), pa.array(other[use])], names=["id", "links", "other"])


def compare(batches: Iterator[pa.RecordBatch], width: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the residents of one block with each other and with its visitors, which come after them and stream past.

    Yields for each linked vector the number of its links found here and one
    vector of its group; together these lose no connection.
    """
    waiting, residents = [], None
    for batch in batches:
        own = batch.num_rows - batch.column("visitor").true_count
        if own:
            waiting.append(batch.slice(0, own))
        for k in range(own, batch.num_rows if waiting else 0, 1024):
            residents = residents or Residents(waiting, width, cosine)
            yield residents.visit(batch.slice(k, 1024))
    if waiting:
        yield (residents or Residents(waiting, width, cosine)).result()


def choose_pivots(sample: np.ndarray, count: int, reach: float) -> np.ndarray:
    """Up to ``count`` rows of the sample, none within reach of another, so that a dense group gets one."""
    chosen = sample[:1]
    for x in sample[1:]:
        if len(chosen) < count and distances(x[None], chosen).min() > reach:
            chosen = np.vstack([chosen, x])
    return chosen


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, cell_rows: int = 8000, most_pivots: int = 512, block_rows: int = 4000) -> DataFrame:
    """Number of links and group of every vector; vectors link at a cosine of ``cosine`` (over 0) or more.

    ``vectors`` has vec_id and vector (array of float or double). Returns
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable) and kept (is it its own component_id). Vectors that are
    NULL, zero, of another length than most, or hold NULL or non-finite
    components link with nothing. Rows with a NULL vec_id are left out; of rows
    that share a vec_id the one with the largest vector counts. Equal vectors
    are compared once and counted as often as they occur.

    The pivots are a sample; they steer the work, not the result.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max(F.when(finite, F.col("vector"))).alias("vector"))
    rows = stored(rows, "vector_rows")
    widths = rows.where("vector IS NOT NULL").groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if widths is None:
        return alone
    width, usable = widths.w, F.coalesce(F.size("vector") == widths.w, F.lit(False))
    classes = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = stored(classes.withColumn("spread", F.xxhash64("id").bitwiseAND(F.lit(2**62 - 1))), "vector_classes")
    count = min(most_pivots, 1 + classes.count() // cell_rows)
    sample = classes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(4 * count).select("vector").toArrow()
    reach = float(np.sqrt(2 - 2 * cosine))
    pivots = choose_pivots(units(sample["vector"].combine_chunks(), width), count, reach)
    kinds = f"id {rows.schema['vec_id'].dataType.simpleString()}, n long, vector {rows.schema['vector'].dataType.simpleString()}"
    parts = classes.select("id", "n", "vector", "spread").mapInArrow(lambda b: assign(b, pivots, reach), f"{kinds}, spread long, cell int, distance double")
    parts = stored(parts, "vector_cells")
    about = parts.groupBy("cell").agg(F.min("distance"), F.max("distance"), F.count("*"), F.sum("n"), F.min("id")).collect()  # two rows per pivot at most
    cells = {c[0]: (c[1], c[2], -(-c[3] // block_rows)) for c in about}
    sent = parts.mapInArrow(lambda b: meetings(b, pivots, reach, cells), f"cell int, block long, visitor boolean, {kinds}")
    sent = sent.repartition("cell", "block").sortWithinPartitions("cell", "block", "visitor")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compare(batches, width, cosine)

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = stored(sent.groupBy("cell", "block").applyInArrow(compared, f"id {kind}, links long, other {kind}"), "vector_links")
    inner = [(c[0], c[4], c[5]) for c in about if c[0] % 2 == 1]
    close = parts.join(F.broadcast(spark.createDataFrame(inner, f"cell int, members long, other {kind}")), "cell")
    close = close.select("id", (F.col("members") - F.col("n")).alias("links"), "other")
    found = found.unionByName(close)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.select("id", "n", "vector").join(links, "id", "left").join(groups, "id", "left")
    result = result.select("vector", "n", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = attach(rows.where(usable), stored(result, "vector_groups"), "vector").withColumn("kept", F.col("vec_id") == F.col("component_id"))
    return linked.select(alone.columns).unionByName(alone.join(rows.where(~usable).select("vec_id"), "vec_id", "left_semi"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return linked_vectors(table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
