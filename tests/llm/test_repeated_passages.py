"""Repeated passages against a count of every run, and the sorting by itself."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from reelmetrics.llm.repeated_passages import deep_shallow, frequent_repeats, remove_repeats, repeats, without_repeats


def brute(texts, length):
    texts = [(t or "").encode() for t in texts]
    runs = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if runs[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((len(t), bytes(c for c, g in zip(t, gone) if not g), spans))
    return out


@pytest.mark.parametrize("letters,length,gram,part_rows", [("ab", 12, 4, 60), ("abcdé", 9, 5, 60), ("ab\0", 20, 12, 60), ("ab", 12, 4, 5)])
def test_equals_a_count_of_all_runs(corpus, letters, length, gram, part_rows):
    rng = random.Random(length)
    make = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [make(rng.randrange(5, 60)) for _ in range(6)]
    texts = [None, "", make(3), "a" * 300, "ab" * 90, shared[0], shared[0]]
    texts += [make(rng.randrange(30)) + rng.choice(shared) + make(rng.randrange(30)) + rng.choice(shared) for _ in range(40)]
    out = {r["all"].doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in remove_repeats(corpus(list(enumerate(texts))), length, gram, part_rows).collect()}
    assert [out[i] for i in range(len(texts))] == brute(texts, length)


def test_frequent_gram_in_small_groups_equals_one_sort(spark):
    """One gram, "xyz", with many surroundings, of which no more than four may be sorted together."""
    rng = random.Random(5)
    make = lambda n: bytes(rng.choice(b"ab") for _ in range(n))
    around = {(make(rng.randrange(8)), b"xyz" + make(rng.randrange(8))) for _ in range(150)}
    rows = [(1, b"%d" % i, 1 + (i % 40 == 0), left, right) for i, (left, right) in enumerate(sorted(around))]
    names = ["gram", "around", "n", "left", "right"]
    whole = repeats(pa.table(dict(zip(names, map(list, zip(*rows))))), 10, 0, 7).to_pylist()
    split = frequent_repeats(spark.createDataFrame(rows, "gram long, around binary, n long, left binary, right binary"), 10, 3, 4).collect()
    assert 10 < len(whole) < len(rows)
    assert sorted((bytes(r.around), r.before, r.after) for r in split) == sorted((r["around"], r["before"], r["after"]) for r in whole)


def test_order_equals_sorting():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"\0ab") for _ in range(rng.randrange(40))) for _ in range(3000)] + [b"x" * 30 + bytes([i % 7]) for i in range(50)]
    order, common = deep_shallow(strings)
    assert [strings[i] for i in order] == sorted(strings)
    for k in range(1, len(order)):
        a, b = strings[order[k - 1]], strings[order[k]]
        assert common[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_repeated_rows_and_cut_characters(corpus):
    long = "é" * 150 + "".join(chr(0x400 + i) for i in range(300))
    docs = corpus([(1, long), (1, long), (None, "short"), (2, "é" + long[40:] + "end")])
    out = without_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(r.text for r in out.collect()) == ["", "", "end", "short"]
    assert without_repeats(corpus([])).count() == 0


def test_passages_of_many_short_words_go(corpus):
    """51 words repeat in fewer than 400 bytes; 40 such words are no passage."""
    words = lambda first, n: " ".join(f"w{i}" for i in range(first, first + n))
    long, short = words(100, 51), words(200, 40)
    docs = corpus([(1, f"{words(1000, 30)} {long} {words(2000, 30)}"), (2, long), (3, f"{words(3000, 60)} {short}"), (4, f"{short} {words(4000, 60)}")])
    out = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert len(long) < 400 and out == {1: f"{words(1000, 30)}  {words(2000, 30)}", 2: "", 3: f"{words(3000, 60)} {short}", 4: f"{short} {words(4000, 60)}"}
