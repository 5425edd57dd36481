"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a learned codebook.

The codebooks are learned by Lloyd's algorithm. Parts of vectors stay with the
owner of their entry, where an entry's new mean is summed. After each round only
the parts whose nearest entry changed move to their new owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.common import attach, stored, table

#: Components are held within this range, so that distances stay exact in 64 bits.
MOST = 1 << 26
OWNER = ["position", "entry", "salt"]


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (ties: the lowest) and the squared distance, for rows of integers."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * largest**2 * x.shape[1] < 2**53 else np.int64  # both exact, the first faster
    a, b = x.astype(kind), entries.astype(kind)
    far = (b**2).sum(1) - 2 * (a @ b.T)
    index = far.argmin(1)
    return index, (far[np.arange(len(x)), index] + (a**2).sum(1)).astype(np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cut(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts of each vector with their nearest entries; ``books`` is indexed by position, entry and component."""
    for batch in batches:
        if batch.num_rows:
            for position, (book, x) in enumerate(zip(books, np.split(matrix(batch.column("vector")), len(books), 1))):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(np.full(len(x), position, np.int32)), pa.array(nearest(x, book)[0], pa.int32()), batch.column("salt"),
                     pa.array(np.ones(len(x), bool)), pa.array(list(x), pa.list_(pa.int64()))], names=["vec_id", *OWNER, "moves", "part"])


def reassign(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Find the parts' nearest entries again, and mark the parts that must move."""
    for batch in batches:
        if batch.num_rows:
            position, entry, x = batch.column("position").to_numpy(), batch.column("entry").to_numpy().copy(), matrix(batch.column("part"))
            for p in np.unique(position):
                entry[position == p] = nearest(x[position == p], books[p])[0]
            moves = pa.array(entry != batch.column("entry").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "position"]).columns, pa.array(entry), batch.column("salt"), moves, batch.column("part")],
                                             names=["vec_id", *OWNER, "moves", "part"])


def settled(parts: DataFrame) -> DataFrame:
    """All parts at their owners: only those that move are shuffled."""
    return parts.where("NOT moves").unionByName(parts.where("moves").repartition(*OWNER))


def means(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """New codebooks: the floor of each entry's mean; entries without parts stay as they are.

    Owners sum their residents, then a row for each entry reaches the driver.
    """
    sums = [F.sum(F.col("part")[i]) for i in range(books.shape[2])]
    books = books.copy()
    for row in parts.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        books[row[0], row[1]] = [s // row[2] for s in row[3:]]
    return books


def learn_codebooks(vectors: DataFrame, positions: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of ``vectors`` (vec_id, vector: array<long>), which start as the parts of the smallest vec_ids."""
    first = vectors.orderBy("vec_id").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = np.stack(np.split(matrix(first), positions, 1))
    salts = 1 + vectors.count() // 1000  # so that an entry near very many vectors has many owners
    salted = vectors.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(salts)))
    kinds = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, position int, entry int, salt long, moves boolean, part array<long>"
    step, rows = cut, salted
    for _ in range(rounds):
        now = books
        parts = stored(rows.mapInArrow(lambda b, step=step, now=now: step(b, now), kinds), "vector_parts")
        rows, step = settled(parts), reassign
        books = means(rows, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """code (two hex digits for each part) and error (squared distance from what it stands for) in place of the vector."""
    others = [f for f in vectors.schema.fields if f.name != "vector"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest(x, book) for book, x in zip(books, np.split(matrix(batch.column("vector")), len(books), 1))]
                codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
                columns = [pa.array([c.tobytes().hex() for c in codes]), pa.array(reduce(np.add, (error for _, error in found)))]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *columns], names=[*(f.name for f in others), "code", "error"])

    return vectors.mapInArrow(encoded, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", code string, error long")


def compress_vectors(vectors: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks they refer to.

    ``vectors`` has vec_id, label and vector (array<long>). Returns vec_id,
    label, code and error for every vector, and an array indexed by position,
    entry and component. There are at most 256 ``entries``, or fewer if there
    are fewer vectors. Rows with a NULL vec_id or vector, or a vector of
    another length than most, are left out; of rows that share a vec_id the
    largest counts. If a length is no multiple of ``positions``, zeros are
    added at the end. Components beyond 2**26 are held at that. Without
    vectors there are no rows and no entries.
    """
    usable = vectors.where("vec_id IS NOT NULL AND size(vector) > 0")
    widths = usable.groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    width = widths.w if widths else positions
    held = F.transform("vector", lambda v: F.greatest(F.least(v, F.lit(MOST)), F.lit(-MOST)))
    held = F.concat(held, F.array_repeat(F.lit(0).cast("long"), -width % positions))
    usable = usable.where(F.size("vector") == width).groupBy("vec_id").agg(F.max(F.struct(held.alias("vector"), "label")).alias("row"))
    usable = stored(usable.select("vec_id", "row.label", "row.vector"), "vectors")
    books = learn_codebooks(usable, positions, entries, rounds) if widths else np.empty((positions, 0, 1), np.int64)
    return encode(usable, books), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, components in steps of 1/1024, with the error of each and of its label."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    vector = F.when(finite, F.transform("embedding", lambda v: F.floor(v.cast("double") * 1024)))
    codes, books = compress_vectors(table(spark, folder, "embeddings").select("vec_id", "label", vector.alias("vector")))
    codes = stored(codes, "vector_codes")
    errors = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return attach(codes, errors, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
