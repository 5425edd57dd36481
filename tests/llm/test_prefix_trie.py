"""The conversation trie against one built turn by turn, and list ranking against a plain walk."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from reelmetrics.llm import prefix_trie as trie
from reelmetrics.llm.list_ranking import rank_list

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows):
    turns = {}
    for c, turn, role, text in rows:
        turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(x)] for c, x in turns.items()}
    rebuilt = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = turns.get(c - c % 5, [])[:h] + turns[c][h:]
    members = {}
    for c, x in rebuilt.items():
        for d in range(len(x) + 1):
            members.setdefault(tuple(x[:d]), []).append(c)
    out = []
    for node, m in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(k) == len(n) + 1 and k[:-1] == n for k in members)]
        ends = ",".join(str(c) for c in sorted(m) if len(rebuilt[c]) == len(node))
        out.append((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), sum(len(n) == len(node) + 1 for n in below), len(childless),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"place": F.lit(7), "node": F.lit("x"), "n": F.lit(1)})
    out = trie.prefix_trie(trie.shared_beginnings(trie.ordered_turns(df.repartition(5)))).select(COLUMNS).collect()
    return sorted((tuple(r) for r in out), key=str)


@pytest.mark.parametrize("block", [3, 1000])
def test_equals_a_plain_trie(spark, monkeypatch, block):
    """Made-up turns: many equal ones, NULLs, repeated rows, a long conversation and gaps in the ids."""
    monkeypatch.setattr(trie, "BLOCK", block)
    rng = random.Random(block)
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(["é", "hello", "", None]))
            for c in range(60) if c not in (20, 41) for t in range(rng.randint(1, 9))]
    rows += rows[:5] + [(7, t, "user", "a,b" if t % 2 else "x" * 50) for t in range(40)] + [(c, 0, "user", "hi") for c in range(100, 130)]
    assert built(spark, rows) == plain_trie(rows)


def test_no_rows_and_a_conversation_left_without_turns(spark):
    assert built(spark, []) == []
    lonely = next(c for c in range(1, 99) if c % 5 and zlib.crc32(str(c).encode()) % 9 > 0)  # it gives up its turn and has no neighbour
    assert built(spark, [(lonely, 0, "user", "hi")]) == [(lonely, 0, None, 1, 0, 1, 0, hashlib.sha256(str(lonely).encode()).hexdigest())]


def test_list_ranks_after_many_rounds(spark):
    order = random.Random(1).sample(range(500), 500)
    rows = [((i,), (n,) if n is not None else None, 1, i) for i, n in zip(order, [*order[1:], None])]
    df = spark.createDataFrame(rows, "id struct<k:long>, next struct<k:long>, steps long, sum long").repartition(7)
    ranks = {r.id.k: (r.steps, r["sum"]) for r in rank_list(df, ["steps", "sum"], most=20).collect()}
    assert ranks == {i: (k, sum(order[:k])) for k, i in enumerate(order)}
