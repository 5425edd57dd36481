"""Links and groups of vectors against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmetrics.llm.vector_links import linked_vectors


def all_pairs(rows, cosine):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 6}
    ids = sorted(good)
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    close = x @ x.T >= cosine
    np.fill_diagonal(close, False)
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in np.flatnonzero(close[i]):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    out = {i: (i, int(close[k].sum()), ids[group[k]], ids[group[k]] == i) for k, i in enumerate(ids)}
    return sorted(out.get(i, (i, 0, i, True)) for i, _ in rows)


@pytest.mark.parametrize("cell_rows, block_rows", [(20, 15), (5000, 4000)])
def test_equals_all_pairs(spark, cell_rows, block_rows):
    """Chains, a dense group of near copies with a third of the rows, exact and scaled copies, and unusable vectors."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(400, 6))
    points[:60] = [np.cos(a) * np.eye(6)[0] + np.sin(a) * np.eye(6)[1] for a in np.arange(60) * 0.1]
    points[100:250] = points[100] + rng.normal(size=(150, 6)) * 0.02
    points[300:330], points[330:340] = points[299], points[299] * 3
    rows = [(i * 7 % 401, v.tolist()) for i, v in enumerate(points)]
    rows += [(500, None), (501, [0.0] * 6), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (503, [float("nan")] * 6), (504, [float("inf")] + [1.0] * 5), (505, [1.0]), (506, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumns({"id": F.lit(1), "cell": F.lit(2), "n": F.lit("x")}).repartition(4)
    out = linked_vectors(df, cell_rows=cell_rows, block_rows=block_rows).collect()
    assert sorted(tuple(r) for r in out) == all_pairs(rows, 0.95)


def test_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.1])], "vec_id long, vector array<float>")
    assert sorted(tuple(r) for r in linked_vectors(df).collect()) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert linked_vectors(df.where("vec_id > 5")).count() == 0
