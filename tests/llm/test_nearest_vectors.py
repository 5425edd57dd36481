"""Top-k search against brute force."""

import numpy as np
import pytest

from reelmetrics.llm.nearest_vectors import BLOCK, in_blocks, nearest, needed_cells


def brute(rows, k, every):
    rows = {i: v for i, v in rows if i is not None and v is not None}
    out = []
    for q in (i for i in rows if i % every == 0):
        scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 400])
def test_equals_brute_force_with_ties_and_copies(spark, spread):
    rng = np.random.default_rng(spread)
    rows = [(i, rng.integers(-spread, spread, 5).tolist() if i % 3 else [1, 2, 3, 4, 5]) for i in range(700)]
    rows += [(1000, None), (1001, [1, 2])] + rows[:3]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 AS cell", "2 AS length")
    out = nearest(df, "vec_id % 50 = 0", k=7, pivots=9, block_rows=40).collect()
    assert sorted(tuple(r) for r in out) == brute([r for r in rows if r[0] != 1001], 7, 50)


def test_fewer_candidates_than_k_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1, 1]), (1, [2, 2]), (2, [2, 2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in nearest(df, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 1, 4), (0, 2, 2, 4)]
    assert nearest(df.where("vec_id > 9"), "vec_id = 0").count() == 0


def test_queries_of_one_cell_are_dealt_over_blocks(spark):
    """All rows are queries of one cell; each must meet each row exactly once, in blocks of about 50."""
    parts = spark.range(400).selectExpr("id AS vec_id", "array(id) AS vector", "0 AS cell")
    pairs = spark.createDataFrame([(0, 0)], "query_cell int, cell int")
    asked, data = in_blocks(parts, "true", pairs, {0: 400}, {0: 400}, 50)
    assert max(r["count"] for r in asked.groupBy(*BLOCK).count().collect()) < 100
    assert max(r["count"] for r in data.groupBy(*BLOCK).count().collect()) < 100
    met = asked.join(data, BLOCK).select("query_id", "vec_id")
    assert met.count() == met.distinct().count() == 400 * 400


def test_far_cells_are_not_sent():
    pivots = np.array([[100.0, 0.0], [-100.0, 0.0]])
    assert needed_cells(pivots, [(0, 50, 1.0), (1, 50, 1.0)], [(0, 1.0, 101.0)], 10) == [(0, 0)]
