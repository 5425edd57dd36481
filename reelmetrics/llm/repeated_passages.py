"""Removing passages that occur more than once, by sorting suffixes.

A corpus has too many suffixes to sort them all. Anchors thin them out: of each
run of ``length`` bytes the ``gram`` bytes with the smallest hash are chosen, so
equal runs have equal anchors at the same place. Only what stands around
anchors that occur more than once is sorted, to the right and, reversed, to the
left. From both orders follows how far each repeats elsewhere.

Sorting is deep-shallow: multikey quicksort up to a small depth, then blind
tries for groups of strings with a long common prefix. What stands around a very
frequent anchor is first told apart by parts that runs must share, until each
group is small enough to sort in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.llm.common import BLANKS, Rolling, attach, stored, table

LENGTH, GRAM = 400, 128
#: With its blank a word then counts as 8 bytes or more, so that any passage of over 50 words reaches ``LENGTH``.
WORD = 7
SHALLOW = 16


def slide(a: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` (minimum or maximum) of each run of ``width`` values."""
    out, size, n = a, 1, len(a) - width + 1
    while size * 2 <= width:
        out, size = best(out[:-size], out[size:]), size * 2
    return best(out[:n], out[width - size : width - size + n])


def anchors(text: bytes, length: int, gram: int) -> np.ndarray:
    """Where the chosen grams of a text begin; none for texts shorter than ``length``."""
    n = len(text) - gram + 1
    if len(text) < length:
        return np.empty(0, np.int64)
    starts, width = np.arange(n), length - gram + 1
    hashes = Rolling(np.frombuffer(text, np.uint8)).ranges(starts, starts + gram)
    pad = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(hashes == slide(np.concatenate((pad, slide(hashes, width, np.minimum), pad)), width, np.maximum))


def around(text: bytes, at: int, length: int, gram: int) -> tuple[bytes, bytes]:
    """What any run of ``length`` bytes over the gram at ``at`` can hold before and from there."""
    return text[max(0, at - length + gram) : at], text[at : at + length]


def widened(text: bytes, word: int) -> tuple[bytes, np.ndarray]:
    """The text with shorter words filled up to ``word`` bytes, and where each place in it is in ``text``."""
    data = np.frombuffer(text, np.uint8)
    turns = np.flatnonzero(np.diff(BLANKS[data], prepend=True, append=True))
    starts, ends = turns[::2], turns[1::2]
    fill = np.repeat(ends, np.maximum(0, word - (ends - starts)))
    # 0xFF stands in no UTF-8 text.
    return np.insert(data, fill, 0xFF).tobytes(), np.insert(np.arange(len(data) + 1), fill, fill)


def find_anchors(batches: Iterator[pa.RecordBatch], length: int, gram: int, word: int) -> Iterator[pa.RecordBatch]:
    """Anchors of each row with the hash of the gram and a digest of what stands around it."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch.column("text")[row].cast(pa.binary()).as_py() or b""
            text = widened(text, word)[0] if word else text
            at = anchors(text, length, gram)
            if not len(at):
                continue
            grams = [int.from_bytes(hashlib.blake2b(text[p : p + gram], digest_size=8).digest(), "little", signed=True) for p in at.tolist()]
            digests = []
            for p in at.tolist():
                left, right = around(text, p, length, gram)
                digests.append(hashlib.blake2b(left + right, digest_size=16, salt=len(left).to_bytes(4, "little")).digest())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch.column("row")[row], len(at)), pa.array(at, pa.int64()), pa.array(grams, pa.int64()), pa.array(digests, pa.binary())],
                names=["row", "at", "gram", "around"])


def blind_trie(numbers: list[int], items: list[int], bits: int) -> list[int]:
    """``items`` in the order of their ``numbers``.

    Inner nodes hold only the bit in which their halves differ. A new item walks
    down by those bits alone; the leaf it meets shows where it really branches.
    """
    root: list = [bits, [items[0]]]  # [bit, items] is a leaf, [bit, zeros, ones] an inner node
    for item in items[1:]:
        number, node = numbers[item], root
        while len(node) == 3:
            node = node[1 + (number >> (bits - 1 - node[0]) & 1)]
        differ = number ^ numbers[node[1][0]]
        if not differ:
            node[1].append(item)
            continue
        bit, node = bits - differ.bit_length(), root
        while len(node) == 3 and node[0] < bit:
            node = node[1 + (number >> (bits - 1 - node[0]) & 1)]
        old, new = list(node), [bits, [item]]
        node[:] = [bit, old, new] if number >> (bits - 1 - bit) & 1 else [bit, new, old]
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if len(node) == 3:
            todo += [node[2], node[1]]
        else:
            out += node[1]
    return out


def deep_shallow(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings, and how much each has in common with the one before it in that order."""
    width = max(map(len, strings), default=0)
    # Padded to one width; the length comes last, so that a prefix stands first.
    numbers = [int.from_bytes(s.ljust(width, b"\0") + len(s).to_bytes(4, "big"), "big") for s in strings]
    bits, order, todo = 8 * (width + 4), [], [(list(range(len(strings))), 0)]
    while todo:
        items, depth = todo.pop()
        if len(items) < 2:
            order += items
        elif depth >= SHALLOW:
            order += blind_trie(numbers, items, bits)
        else:
            keys = [strings[i][depth : depth + 8] for i in items]
            pivot = keys[len(keys) // 2]
            less, same, more = [], [], []
            for item, key in zip(items, keys):
                (less if key < pivot else same if key == pivot else more).append(item)
            todo += [(more, depth), (same, depth + 8), (less, depth)]
    common = [0] * len(order)
    for k in range(1, len(order)):
        a, b = order[k - 1], order[k]
        common[k] = min(len(strings[a]), len(strings[b]), (bits - (numbers[a] ^ numbers[b]).bit_length()) // 8)
    return np.array(order, np.int64), np.array(common, np.int64)


def repeats(rows: pa.Table, length: int, least: int, most: int) -> pa.Table:
    """How far repeated runs that begin ``least`` to ``most`` bytes before each anchor reach before and after it.

    A run that begins ``a`` bytes before its anchor repeats where another anchor
    has the same ``a`` bytes to its left and ``length - a`` to its right. Such
    runs all hold their anchor, so together they cover one stretch.
    """
    items = {(g, d): (n, left, right) for g, d, n, left, right in zip(*(rows[c].to_pylist() for c in ("gram", "around", "n", "left", "right")))}
    copies, lefts, rights = ([v[k] for v in items.values()] for k in range(3))
    size = len(items)
    (by_left, left_common), (by_right, right_common) = deep_shallow([x[::-1] for x in lefts]), deep_shallow(rights)
    left_size, right_size, many = np.array([len(x) for x in lefts]), np.array([len(x) for x in rights]), np.array(copies) > 1
    before, after = np.full(size, -1), np.full(size, -1)
    same_left, same_right = np.empty(size, np.int64), np.empty(size, np.int64)
    for a in range(least, most + 1):
        same_left[by_left] = np.cumsum(left_common < a)
        same_right[by_right] = np.cumsum(right_common < length - a)
        _, group, count = np.unique(same_left * (size + 1) + same_right, return_inverse=True, return_counts=True)
        hit = ((count[group] > 1) | many) & (left_size >= a) & (right_size >= length - a)
        before[hit] = a
        after[hit & (after < 0)] = length - a
    keys = list(items)
    out = pa.table({"gram": pa.array([k[0] for k in keys], pa.int64()), "around": pa.array([k[1] for k in keys], pa.binary()), "before": before, "after": after})
    return out.filter(pa.array(before >= 0))


def frequent_repeats(sides: DataFrame, length: int, gram: int, part_rows: int) -> DataFrame:
    """The same as ``repeats`` for grams with more surroundings than one task should sort.

    Runs that begin ``least`` to ``most`` bytes before their anchor all hold the
    ``least`` bytes before it and the ``length - most`` from there. Only rows that
    share these are compared. Where they are still too many, the range is halved;
    in a range of one value, sharing them is a repeated run.
    """
    kind = "gram long, around binary, before long, after long"
    # Surroundings that occur twice as a whole repeat in every run that fits in.
    out = [sides.where("n > 1").where(F.length("left") + F.length("right") >= length).select(
        "gram", "around", F.length("left").cast("long").alias("before"), F.length("right").cast("long").alias("after"))]
    todo = sides.withColumns({"least": F.lit(0), "most": F.lit(length - gram)})
    while not todo.isEmpty():
        halves = F.expr("inline(array(struct(least, shiftright(least + most, 1) AS most), struct(shiftright(least + most, 1) + 1 AS least, most)))")
        halved = todo.select("gram", "around", "n", "left", "right", halves).where("least <= most").where(
            (F.length("left") >= F.col("least")) & (F.length("right") >= length - F.col("most")))
        shared = F.concat(F.expr("substring(left, length(left) - least + 1, least)"), F.expr(f"substring(right, 1, {length} - most)"))
        halved = halved.withColumn("shared", F.struct("least", "most", F.unhex(F.sha2(shared, 256)).alias("bytes")))
        sizes = stored(halved.groupBy("shared").agg(F.count("*").alias("rows")).where("rows > 1"), "repeats_shared")
        level = stored(attach(halved, sizes, "shared", size="rows"), "repeats_halves")
        out.append(level.where("least = most").select("gram", "around", F.col("least").cast("long").alias("before"), (length - F.col("least")).cast("long").alias("after")))
        small = level.where("least < most").where(F.col("rows") <= part_rows)
        parts = max(1, -(-small.count() // part_rows))
        out.append(small.groupBy("least", "most", F.pmod(F.xxhash64("shared"), F.lit(parts))).applyInArrow(
            lambda key, rows: repeats(rows, length, key[0].as_py(), key[1].as_py()), kind))
        todo = level.where("least < most").where(F.col("rows") > part_rows)
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    return found.groupBy("gram", "around").agg(F.max("before").alias("before"), F.max("after").alias("after"))


def joined_spans(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans (row, start, stop) of a text as one; so their list is at most as long as the text."""
    order = Window.partitionBy("row").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")).withColumn("run", F.sum("opens").over(order))
    runs = runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return runs.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def cut(text: bytes, spans: list[dict]) -> tuple[list[bytes], int]:
    """The pieces of the text outside the spans, and the number of separate runs removed."""
    kept, end, runs = [], 0, 0
    for span in sorted(spans, key=lambda s: s["start"]):
        start, stop = max(0, span["start"]), min(len(text), span["stop"])
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        end = max(end, stop)
    return [*kept, text[end:]], runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, part_rows: int = 20_000,
                   as_text: bool = False, word: int = 0) -> DataFrame:
    """Every row of ``docs`` without the bytes that repeated runs cover.

    A byte goes if a run of ``length`` bytes over it also begins anywhere else,
    in the same text or another; all copies go, the first too. Runs never cross
    texts. Returns row (a struct of all columns of ``docs``), kept (the bytes
    left), n_bytes and n_spans (removed runs). NULL is an empty text and texts
    shorter than ``length`` stay whole. Repeated rows are separate texts. With
    ``as_text``, kept is a string, and of a character that a cut goes through
    nothing stays. Words of fewer than ``word`` bytes count as that many, so that
    passages of many short words are long enough too.
    """
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("row"), "text")
    kind = texts.schema["row"].dataType.simpleString()
    found = stored(texts.mapInArrow(lambda b: find_anchors(b, length, gram, word), f"row {kind}, at long, gram long, around binary"), "repeats_anchors")
    each = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("place"))
    total = each.groupBy("gram").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    each = stored(each.join(total, "gram"), "repeats_grams")
    whole = each.where("kinds = 1").select("gram", "around", F.lit(length - gram).cast("long").alias("before"), F.lit(length).cast("long").alias("after"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text").cast(pa.binary()), batch.column("places")):
                text, places = text.as_py(), places.as_py()
                text = widened(text, word)[0] if word else text
                sides = [around(text, p["at"], length, gram) for p in places]
                columns = [pa.array([p[c] for p in places], t) for c, t in (("gram", pa.int64()), ("around", pa.binary()), ("n", pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array([s[k] for s in sides], pa.binary()) for k in range(2))],
                                                 names=["gram", "around", "n", "left", "right"])

    unsure = each.where("kinds > 1")
    parts = max(1, -(-unsure.count() // part_rows))
    places = unsure.groupBy("place.row").agg(F.collect_list(F.struct("gram", "around", "n", "place.at")).alias("places"))
    same = lambda a, b: (F.col(f"{a}.row.version") == F.col(f"{b}.row.version")) & F.col(f"{a}.row.doc_id").eqNullSafe(F.col(f"{b}.row.doc_id"))
    sides = texts.alias("t").join(places.alias("p"), same("t", "p")).select("text", "places").mapInArrow(
        fetch, "gram long, around binary, n long, left binary, right binary")
    frequent = each.where(F.col("kinds") > part_rows).select("gram").distinct()
    any_frequent = not frequent.isEmpty()
    if any_frequent:
        sides = stored(sides, "repeats_sides")
    usual = sides.join(frequent, "gram", "left_anti") if any_frequent else sides
    sorted_ = usual.groupBy(F.pmod(F.xxhash64("gram"), F.lit(parts))).applyInArrow(
        lambda rows: repeats(rows, length, 0, length - gram), "gram long, around binary, before long, after long")
    covered = whole.unionByName(sorted_)
    if any_frequent:
        covered = covered.unionByName(frequent_repeats(sides.join(frequent, "gram", "left_semi"), length, gram, part_rows))
    spans = joined_spans(found.join(covered, ["gram", "around"]).select(
        "row", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("stop")))

    def in_text(text: bytes, spans: list[dict]) -> list[dict]:
        if not (word and spans):
            return spans
        at = widened(text, word)[1]
        return [{k: int(at[min(max(v, 0), len(at) - 1)]) for k, v in s.items()} for s in spans]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                out = [cut(t or b"", in_text(t or b"", s or [])) for t, s in zip(texts, part.column("spans").to_pylist())]
                kept = ["".join(x.decode("utf-8", "ignore") for x in o[0]) if as_text else b"".join(o[0]) for o in out]
                yield pa.RecordBatch.from_arrays(
                    [part.column("all"), pa.array(kept, pa.string() if as_text else pa.binary()), pa.array([len(t or b"") for t in texts], pa.int64()), pa.array([o[1] for o in out], pa.int64())],
                    names=["all", "kept", "n_bytes", "n_spans"])

    full = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("all"), F.struct("doc_id", F.xxhash64("text").alias("version")).alias("row"), "text")
    return full.alias("t").join(spans.alias("s"), same("t", "s"), "left").select("t.all", "t.text", "s.spans").mapInArrow(
        clean, f"all {full.schema['all'].dataType.simpleString()}, kept {'string' if as_text else 'binary'}, n_bytes long, n_spans long")


def kept_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents, as sizes and a digest; has_repeats marks those that lose text."""
    left = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("all.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       (F.col("n_spans") > 0).alias("has_repeats"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages of over 50 words or some 400 bytes cut from text; all columns stay. NULL becomes an empty text."""
    left = remove_repeats(docs, as_text=True, word=WORD)
    return left.select(*((F.col("kept") if c == "text" else F.col(f"all.`{c}`")).alias(c) for c in docs.columns))
