"""Token counts, the base score and the model against plain counting; the model beats single tokens on unseen texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmetrics.llm.language_model import document_scores, learn_weights, score_texts


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w] + ["\n"]


@pytest.mark.parametrize("frequent", [2, 1000])
def test_base_score_equals_plain_counting(corpus, frequent):
    rows = [(0, None), (1, ""), (2, "A b\tc a"), (3, "a a new"), (4, "b\x0bc"), (5, "unseen only"), (6, "a b c"), (6, "a b c")]
    counts = Counter(w for i, t in rows if i % 5 for w in split(t))
    n, v = sum(counts.values()), len(counts)
    for r in score_texts(corpus(rows), F.col("doc_id") % 5 != 0, F.col("doc_id") == 6, frequent).collect():
        words = split(dict(rows)[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0


@pytest.mark.parametrize("common, frequent", [(1, 1000), (3, 1000), (1024, 1000), (1, 3), (1024, 2), (1, 0)])
def test_score_mixes_pairs_and_words(corpus, common, frequent):
    """Without held-back texts all three estimates weigh the same, wherever a pair is counted."""
    rows = [(1, "a b a b c"), (2, "b a"), (3, None), (4, "c a b d"), (5, "d zzz b")]
    seen, pairs = Counter(), Counter()
    for i, text in rows[:4]:
        words = split(text)
        seen.update(words)
        pairs.update(zip(["\n", *words], words))
    n, size = sum(seen.values()), len(seen) + 1

    def expected(text):
        words = split(text)
        return sum(math.log10(((pairs[h, w] / seen[h] if seen[h] else seen[w] / n) + seen[w] / n + 1 / size) / 3) for h, w in zip(["\n", *words], words))

    out = score_texts(corpus(rows), F.col("doc_id") < 5, F.lit(False), frequent, common, part_tokens=1).collect()
    assert len(out) == len(rows)
    for r in out:
        assert math.isclose(r.score, expected(dict(rows)[r.doc_id]), rel_tol=1e-9), r


def test_frequent_tokens_change_no_score(corpus):
    """Weights are learned from the same pairs, however many tokens have a code."""
    texts = ["a b c d", "a b e f a b", "c d a b", "g h c d", "e f g h", "a b c d zzz", "g h i"]
    rows = list(enumerate(texts * 3))
    score = lambda frequent: {r.doc_id: (r.n_known, r.base_score, r.score) for r in score_texts(
        corpus(rows), F.col("doc_id") % 7 != 5, F.col("doc_id") % 3 == 0, frequent, common=2).collect()}
    whole, few = score(1000), score(4)
    for i in whole:
        assert np.allclose(whole[i], few[i], rtol=1e-9), i


def test_weights_follow_the_better_estimate():
    cells, n = np.array([(5 << 16) + (0 << 8) + 40, (7 << 16) + (252 << 8) + 8]), np.array([10, 10])
    weights = learn_weights(cells, n, 1000)
    assert weights[5][0] > 0.99 and weights[7][1] > 0.99
    assert np.allclose(weights[6], weights[5]) and np.allclose(weights.sum(1), 1)


def test_no_rows_and_no_training_rows(corpus):
    assert score_texts(corpus([]), F.lit(True), F.lit(False)).count() == 0
    (row,) = score_texts(corpus([(1, "a b")]), F.lit(False), F.lit(False)).collect()
    assert (row.n_known, row.train_tokens) == (0, 0) and math.isfinite(row.score)


def test_model_beats_single_tokens_on_unseen_texts(spark, folder_mid):
    r = document_scores(spark, folder_mid).where("held_out").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b")).first()
    assert r.s > r.b
