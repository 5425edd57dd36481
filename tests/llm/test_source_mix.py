"""Mixing sources: targets, tilts and whole copies."""

import math

from pyspark.sql import functions as F

from reelmetrics.llm.source_mix import balance_rates, mix_sources, target_sizes


def by_hand(sizes, weights, share, most):
    """Targets by repeated sharing of what full sources leave."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def test_targets_equal_repeated_sharing(spark):
    sizes = {"b": 100, "a": 900, "B": 50, None: 300, "ä": 700, "zz": 10, "c": 5000}
    rows = target_sizes(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5.0, 2.0, 1.0), 1.5, 2.0).collect()
    expected = by_hand(sizes, (5, 2, 1), 1.5, 2)
    assert {r.source for r in rows} == set(sizes)
    for r in rows:
        assert math.isclose(r.target, expected[r.source], rel_tol=1e-9)
    assert math.isclose(sum(r.target for r in rows), 1.5 * sum(sizes.values()))


def test_tilts_meet_targets_with_limited_rates(spark):
    cells = spark.createDataFrame([("a", 150.0, 1.0, 50), ("a", 150.0, 4.0, 50), (None, 20.0, 0.5, 80), ("c", 199.9, 1.0, 100)],
                                  "source string, target double, prior double, size long")
    tilts = {r.source: r.tilt for r in balance_rates(cells, 2.0).collect()}
    words = lambda s, parts: sum(n * min(2.0, q * math.exp(tilts[s])) for q, n in parts)
    assert math.isclose(words("a", [(1, 50), (4, 50)]), 150, rel_tol=1e-6)
    assert math.isclose(words(None, [(0.5, 80)]), 20, rel_tol=1e-6)
    assert math.isclose(words("c", [(1, 100)]), 199.9, rel_tol=1e-6)


def test_mix_meets_targets_with_whole_copies(corpus):
    rows = [(i, "w " * (1 + i * i % 90), "abc"[i % 3] if i % 11 else None) for i in range(3000)] + [(None, None, "a"), (7, "", "a"), (7, "", "a")]
    out = mix_sources(corpus(rows), group_rows=100)
    assert out.count() == len(rows)
    assert out.where("copies < 0 OR copies > 2 OR (size = 0 AND copies > 0)").count() == 0
    for r in out.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target
    again = mix_sources(corpus(rows[::-1]), group_rows=100)
    assert out.exceptAll(again).count() == again.exceptAll(out).count() == 0


def test_mix_of_no_documents_is_empty(corpus):
    assert mix_sources(corpus([])).count() == 0
