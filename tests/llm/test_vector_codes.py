"""Codebooks and codes against a plain loop over integers."""

import random

import pytest
from pyspark.sql import functions as F

from reelmetrics.llm import vector_codes
from reelmetrics.llm.vector_codes import compress_vectors


def plain_codes(rows, positions, entries, rounds):
    rows = sorted((i, v) for i, v in rows if v)
    size = len(rows[0][1]) // positions
    parts = [[v[p * size : (p + 1) * size] for _, v in rows] for p in range(positions)]
    books = [part[:entries] for part in parts]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda x, book: min((far(x, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, part in enumerate(parts):
            index = [best(x, books[p])[1] for x in part]
            members = [[x for x, k in zip(part, index) if k == e] for e in range(len(books[p]))]
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])]
    found = [[best(part[r], books[p]) for p, part in enumerate(parts)] for r in range(len(rows))]
    return [(i, bytes(k for _, k in f).hex(), sum(e for e, _ in f)) for (i, _), f in zip(rows, found)], books


@pytest.mark.parametrize("spread", [3, 60_000_000])
def test_equals_a_plain_loop(spark, spread):
    """Negative, tied and very large components; a third of the rows are equal."""
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(8)] if i % 3 else [1, -2, 3, -4, 5, 6, 7, 8]) for i in range(300)] + [(900, None)]
    df = spark.createDataFrame([(*r, r[0] % 3) for r in rows], "vec_id long, vector array<long>, label long").repartition(5)
    codes, books = compress_vectors(df.withColumns({"part": F.lit(1), "salt": F.lit("x")}), 4, 16, 4)
    want, want_books = plain_codes(rows, 4, 16, 4)
    if spread < vector_codes.MOST:
        assert books.tolist() == want_books
        assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == want
    else:
        assert codes.count() == 300 and codes.where("error < 0").count() == 0


def test_only_parts_that_change_their_entry_move(spark):
    parts = spark.createDataFrame([(i, 0, i % 4, 0, i % 10 == 0, [i]) for i in range(100)], "vec_id long, position int, entry int, salt long, moves boolean, part array<long>")
    settled = vector_codes.settled(parts)
    assert settled.count() == 100
    owners = settled.where("moves").withColumn("p", F.spark_partition_id()).groupBy("entry").agg(F.count_distinct("p").alias("n"))
    assert {r.n for r in owners.collect()} == {1}


def test_few_and_no_vectors_and_odd_lengths(spark):
    df = spark.createDataFrame([(1, [5, 5, 5], None), (1, [5, 5, 5], None), (2, [1, 2, 3], 4), (3, [1], 4)], "vec_id long, vector array<long>, label int")
    codes, books = compress_vectors(df)
    assert books.shape == (4, 2, 1)
    assert sorted(tuple(r) for r in codes.collect()) == [(1, None, "00000000", 0), (2, 4, "01010100", 0)]
    codes, books = compress_vectors(df.where("vec_id > 9"))
    assert codes.count() == 0 and books.size == 0
