"""Benchmark windows against a search for every window in every text."""

import re

from reelmetrics.llm.benchmark_overlap import benchmark_overlap


def test_equals_plain_search(spark, corpus):
    items = [(1, "one two three four five six"), (2, "Two, three! four five"), (3, "single"), (4, "a pair"), (5, None), (6, "..."), (7, "x x x x x x")]
    texts = [None, "", "zero ONE two three-four five", "two three four five six", "single pair a pair", "x x x x x x x x", "four five six one two three", "é single"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in benchmark_overlap(corpus(list(enumerate(texts))), benchmark, 4, 2).collect()}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            w = split(passage)
            n = min(4, len(w))
            for window in ([w[k : k + n] for k in range(len(w) - n + 1)] if n else []):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == window:
                        hit |= set(range(at, at + n))
                        found.add(item)
        assert out[i] == (len(words), len(hit), len(found), bool(hit) and 2 * len(hit) >= len(words)), text
    assert benchmark_overlap(corpus([(1, "a")]), benchmark.limit(0)).where("n_hit > 0").count() == 0
