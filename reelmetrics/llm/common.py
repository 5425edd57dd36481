"""Reading tables, cutting lineage, and turning texts into words in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.sources.snapshots import job_folder

# Odd multiplier of the rolling polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: blanks only, or everything in ASCII but letters and digits.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.arange(256) < 0x80
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from the files: they do not repeat the work, and an
    executor lost meanwhile costs nothing that is already written.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, values: DataFrame, key: str, most: int = 1000, size: str = "n") -> DataFrame:
    """Join ``values`` to ``rows`` on ``key`` without sending the rows of a frequent key to one task.

    ``values`` has one row per key, with its number of rows in column ``size``. Keys with
    over 1/``most`` of all rows, fewer than ``most`` of them, are broadcast;
    only the others' rows are shuffled. NULL is a key like any other. Rows
    without a value are left out.
    """
    total = values.agg(F.sum(size)).first()[0] or 0
    often = F.col(size) * most > total
    few, same = F.broadcast(values.where(often).withColumnRenamed(key, "_key")), F.col(key).eqNullSafe(F.col("_key"))
    others = values.where(~often).withColumnRenamed(key, "_key")
    hot = rows.join(few, same).drop("_key")
    return hot.unionByName(rows.join(few, same, "left_anti").join(others, same).drop("_key"))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Hashes of any byte ranges of one buffer, equal for equal bytes."""

    _up = powers(_BASE, 1)
    _down = powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(Rolling._up) < n:
            Rolling._up, Rolling._down = powers(_BASE, n + n // 8), powers(_INVERSE, n + n // 8)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: n - 1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._down[starts])


@dataclass
class Block:
    """Some whole texts of a batch as one lower-cased buffer, with their words."""

    first: int  # row of the batch that holds the first text
    size: int  # number of texts
    data: np.ndarray  # the texts' bytes, A-Z lower-cased, a line feed after each
    starts: np.ndarray  # of each word
    ends: np.ndarray
    text: np.ndarray  # the text (0 .. size-1) of each word
    words: np.ndarray  # a 64-bit hash of each word

    def per_text(self) -> np.ndarray:
        """Offsets into the words: text i has words offsets[i] .. offsets[i+1]."""
        return np.searchsorted(self.text, np.arange(self.size + 1))


def blocks(texts: pa.Array, separators: np.ndarray, limit: int = 1 << 19) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``limit`` bytes; NULL is an empty text.

    A longer text is a block of its own, so memory follows the longest text.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    values = np.frombuffer(values or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + limit, "right")) - 1)
        ends = edges[first + 1 : last + 1] - edges[first]
        data = _LOWER[np.insert(values[edges[first] : edges[last]], ends, 0x0A)]
        turns = np.flatnonzero(np.diff(np.concatenate(([True], separators[data])).astype(np.int8)))
        starts, stops = turns[::2], turns[1::2]
        begins = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
        yield Block(first, last - first, data, starts, stops, np.searchsorted(begins, starts, "right") - 1, Rolling(data).ranges(starts, stops))
        first = last


def word_hash(word: str) -> int:
    """The hash that ``blocks`` gives the word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(Rolling(data).ranges(np.array([0]), np.array([len(data)]))[0])
