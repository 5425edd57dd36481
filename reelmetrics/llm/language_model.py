"""Scoring texts with an n-gram model by deleted interpolation.

Counts come from the training documents. A part of these is held back at
first: expectation-maximisation finds, for each class of contexts by
frequency, how much the estimates from pairs, from single words and from none
should weigh to predict the part held back. The final model uses all counts.

Every pair of neighbouring words is counted. Texts are first coded by the
``frequent`` most frequent tokens, whose counts every task can hold. Pairs of two
very common words are counted in a small matrix, as they occur everywhere. Other
pairs of coded words are dealt by pair over many tasks, which count them and
score them for each text. Pairs with a rarer word carry a 63-bit hash of it and
are dealt by that word. As every place where a word stands is in one pair as its
word, and in one as its context, the task that gets them counts the word too.
Which way a pair goes changes nothing in the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored, table

#: Stands for the end of a text; no word can be equal to it. Also the context of the first word.
END = b"\n"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
#: What a text serves for.
UNSEEN, KEPT, HELD = 0, 1, 2
#: Probabilities are told apart by this many steps for each factor of two while weights are learned.
STEPS = 4
_PAIR_BITS = 36
#: Packed columns of a pair with a rarer word; such words are negative, frequent ones are codes.
_PAIR = ("id", "use", "before", "now", "now_n", "now_held")
_DEALT = "part long, first long, keys binary, texts binary, uses binary, times binary"


def tokens(text: bytes | None) -> list[bytes]:
    """Words between blanks, A-Z lower-cased, then the end."""
    return [w for w in (text or b"").translate(_LOWER).split(b" ") if w] + [END]


def rare_key(word: bytes) -> int:
    """A negative number that stands for a word without a code."""
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little") % (1 << 63) - (1 << 63)


def pack(columns: np.ndarray) -> bytes:
    """Columns of whole numbers as bytes that compress well: bytes of equal weight side by side, the first column as steps."""
    columns = np.ascontiguousarray(np.concatenate((np.diff(columns[:1], prepend=columns.dtype.type(0)), columns[1:])))
    return columns.view(np.uint8).reshape(*columns.shape, columns.itemsize).transpose(0, 2, 1).tobytes()


def unpack(packed: bytes, columns: int, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(columns, np.dtype(kind).itemsize, -1)
    out = planes.transpose(0, 2, 1).copy().view(kind)[..., 0]
    out[0] = np.cumsum(out[0], dtype=kind)
    return out


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the positions of its rows, in their order."""
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]))


def count_tokens(batches: Iterator[pa.RecordBatch], most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Frequency of each token in kept and held-back texts, summed up while about ``most`` fit in memory."""
    seen: dict[int, Counter[bytes]] = {KEPT: Counter(), HELD: Counter()}

    def rows() -> Iterator[pa.RecordBatch]:
        for use, found in seen.items():
            n = pa.array(found.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), n, n if use == HELD else pa.array(np.zeros(len(n), np.int64))],
                                             names=["token", "n", "held"])
            found.clear()

    for batch in batches:
        for text, use in zip(batch.column("text").cast(pa.binary()), batch.column("use").to_pylist()):
            seen[use].update(tokens(text.as_py()))
            if len(seen[use]) >= most:
                yield from rows()
    yield from rows()


def encode(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """Texts as codes of the frequent tokens, with sums over these, and keys of the other tokens in their order."""
    index, logs = known.value
    for batch in batches:
        rows = []
        for text in batch.column("text").cast(pa.binary()):
            words = tokens(text.as_py())
            codes = np.array([index.get(w, len(index)) for w in words], np.int32)
            rare = np.flatnonzero(codes == len(index)).tolist()
            found = codes[codes < len(index)]
            rows.append((len(words), len(found), logs[found].sum(), codes.tobytes(), np.array([rare_key(words[k]) for k in rare], np.int64).tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "doc_id", "use")), *(pa.array(c, t) for c, t in zip(columns, types))],
                                         names=["id", "doc_id", "use", "n_tokens", "n_frequent", "logs", "codes", "rare"])


def neighbours(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Some whole texts with, for each token, the text's position, the code before and its own.

    A block has about ``limit`` tokens, and ids that differ in their lower 32 bits only.
    """
    for batch in batches:
        sizes = np.array([len(c) // 4 for c in batch.column("codes").to_pylist()], np.int64)
        high = batch.column("id").to_numpy() >> 32
        block = np.cumsum(sizes) // limit + np.cumsum(np.diff(high, prepend=high[:1]) != 0)
        starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(sizes)]):
            texts = batch.slice(a, b - a)
            now = np.frombuffer(b"".join(texts.column("codes").to_pylist()), np.int32).astype(np.int64)
            # Each text closes with the end, which is the context of the next text's first word.
            yield texts, np.repeat(np.arange(b - a), sizes[a:b]), np.concatenate((now[-1:], now[:-1])), now


def count_common(batches: Iterator[pa.RecordBatch], common: int) -> Iterator[pa.RecordBatch]:
    """Frequency of each pair of the ``common`` first codes in kept and in held-back texts."""
    counts = np.zeros((3, common * common), np.int64)
    for texts, owner, before, now in neighbours(batches):
        use = texts.column("use").to_numpy()[owner]
        at = (before < common) & (now < common)
        for k in (KEPT, HELD):
            here = at & (use == k)
            counts[k] += np.bincount(before[here] * common + now[here], minlength=common * common)
    at = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[KEPT][at]), pa.array(counts[HELD][at])], names=["pair", "kept", "held"])


def deal(batches: Iterator[pa.RecordBatch], size: int, common: int, parts: int, by_text: bool) -> Iterator[pa.RecordBatch]:
    """Deal all other pairs of frequent tokens into ``parts``, as packed arrays: once a text or, to learn from, once a block and use."""
    for texts, owner, before, now in neighbours(batches):
        ids, use = texts.column("id").to_numpy(), texts.column("use").to_numpy().astype(np.int64)
        at = ((before >= common) | (now >= common)) & (before < size) & (now < size)
        if not by_text:
            at &= use[owner] != UNSEEN
        label = owner[at] if by_text else use[owner[at]]
        both, times = np.unique(label << _PAIR_BITS | (before[at] * size + now[at]), return_counts=True)
        label, pairs = both >> _PAIR_BITS, both & ((1 << _PAIR_BITS) - 1)
        keys, times = (pairs // parts).astype(np.uint32), times.astype(np.uint32)
        low = (ids[label] - ids[0] if by_text else np.zeros(len(label))).astype(np.int32)
        uses = (use[label] if by_text else label).astype(np.uint8)
        rows = [(p, ids[0], keys[x].tobytes(), pack(low[None, x]), uses[x].tobytes(), times[x].tobytes()) for p, x in by_part(pairs % parts)]
        if rows:
            types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "first", "keys", "texts", "uses", "times"])


def gather(rows: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a part and, for each entry, its pair's position, use and frequency."""
    keys, uses, times = (np.concatenate([np.frombuffer(x, kind) for x in rows[name].to_pylist()])
                         for name, kind in (("keys", np.uint32), ("uses", np.uint8), ("times", np.uint32)))
    pairs, at = np.unique(keys, return_inverse=True)
    return pairs.astype(np.int64) * parts + rows["part"][0].as_py(), at, uses, times


def estimates(context: np.ndarray, word: np.ndarray, times: np.ndarray, total: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each pair's context, and the probability of its word from the pair, from the word alone and from neither.

    ``context``, ``word`` and ``times`` are the frequencies of both words and of the pair among ``total`` tokens.
    """
    single = word / max(total, 1)
    by_pair = np.where(context > 0, times / np.maximum(context, 1), single)
    return np.log2(context + 1).astype(np.int64), np.stack([by_pair, single, np.full(len(word), 1 / size)])


def to_cells(context: np.ndarray, word: np.ndarray, kept: np.ndarray, held: np.ndarray, total: int, size: int) -> pa.Table:
    """How often held-back pairs fall in each cell: class of context and rounded estimates from the kept texts."""
    at = held > 0
    classes, parts = estimates(context[at], word[at], kept[at], total, size)
    steps = np.rint(-STEPS * np.log2(np.clip(parts[:2], 2.0**-63, 1))).astype(np.int64)
    cells, where = np.unique((classes << 16) + (steps[0] << 8) + steps[1], return_inverse=True)
    return pa.table({"cell": cells, "n": np.bincount(where, held[at], len(cells)).astype(np.int64)})


def learn_weights(cells: np.ndarray, n: np.ndarray, size: int, rounds: int = 50) -> np.ndarray:
    """Weights of the three estimates for each class of contexts that make the held-back pairs most likely."""
    estimate = np.stack([2.0 ** -((cells >> 8 & 255) / STEPS), 2.0 ** -((cells & 255) / STEPS), np.full(len(cells), 1 / size)])
    weights = np.full((64, 3), 1 / 3)
    for k in range(64):
        at = cells >> 16 == k
        weights[k] = weights[max(k - 1, 0)]  # a class without held-back pairs is like the next rarer one
        for _ in range(rounds if at.any() else 0):
            share = weights[k][:, None] * estimate[:, at]
            weights[k] = (share / share.sum(0) * n[at]).sum(1) / n[at].sum()
        weights[k] = np.maximum(weights[k], 1e-6)  # nothing is impossible
        weights[k] /= weights[k].sum()
    return weights


def log_probability(context: np.ndarray, word: np.ndarray, times: np.ndarray, total: int, weights: np.ndarray, size: int) -> np.ndarray:
    classes, parts = estimates(context, word, times, total, size)
    return np.log10((weights[classes].T * parts).sum(0))


def score_part(rows: pa.Table, parts: int, model) -> pa.Table:
    """Each text's sum over the pairs of a part, packed by slots of the texts' ids."""
    counts, *rest = model.value
    pairs, at, uses, times = gather(rows, parts)
    before, now = np.divmod(pairs, len(counts))
    logs = log_probability(counts[before], counts[now], np.bincount(at, times * (uses != UNSEEN), len(pairs)), *rest)
    ids = np.concatenate([unpack(x, 1, np.int32)[0] + np.int64(first) for x, first in zip(rows["texts"].to_pylist(), rows["first"].to_pylist())])
    return text_sums(ids, (logs[at] * times)[None], parts)


def text_sums(ids: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """Sums of each column of ``values`` by text, packed by slots of the texts' ids."""
    ids, owner = np.unique(ids, return_inverse=True)
    sums = np.stack([np.bincount(owner, v, len(ids)) for v in values])
    rows = [(slot, ids[x].tobytes(), sums[:, x].tobytes()) for slot, x in by_part(ids % parts)]
    types = [pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 3, types)], names=["slot", "ids", "sums"])


def add_parts(rows: pa.Table, names: tuple[str, ...]) -> pa.Table:
    """Add up what the parts found for the texts of one slot."""
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in rows["ids"].to_pylist()])
    sums = np.concatenate([np.frombuffer(x).reshape(len(names), -1) for x in rows["sums"].to_pylist()], axis=1)
    order = np.lexsort((*sums, ids))  # one order of addition, so that reruns agree
    ids, at = np.unique(ids[order], return_inverse=True)
    return pa.table({"id": ids} | {name: np.bincount(at, x[order], len(ids)) for name, x in zip(names, sums)})


def score_common(batches: Iterator[pa.RecordBatch], common: int, logs) -> Iterator[pa.RecordBatch]:
    """Each text's sum over pairs of common tokens."""
    for texts, owner, before, now in neighbours(batches):
        at = (before < common) & (now < common)
        sums = np.bincount(owner[at], logs.value[before[at] * common + now[at]], texts.num_rows)
        yield pa.RecordBatch.from_arrays([*(texts.column(c) for c in ("id", "doc_id", "use", "n_tokens", "n_frequent", "logs")), pa.array(sums, pa.float64())],
                                         names=["id", "doc_id", "use", "n_tokens", "n_frequent", "logs", "model"])


def deal_others(batches: Iterator[pa.RecordBatch], size: int, parts: int, by_word: bool) -> Iterator[pa.RecordBatch]:
    """Deal pairs whose word has no code by the word, or those where only the context has none by the context."""
    for texts, owner, _, now in neighbours(batches):
        now[now == size] = np.frombuffer(b"".join(texts.column("rare").to_pylist()), np.int64)
        before = np.concatenate((now[-1:], now[:-1]))
        at = np.flatnonzero(now < 0 if by_word else (now >= 0) & (before < 0))
        ids, use = texts.column("id").to_numpy()[owner[at]], texts.column("use").to_numpy()[owner[at]]
        pairs = np.stack((ids, use, before[at], now[at], np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)))
        rows = list(by_part((now if by_word else before)[at] % parts))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.int64()), pa.array([pack(pairs[:, x]) for _, x in rows], pa.binary())],
                                         names=["part", "pairs"])


def tally(keys: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each entry's key occurs in all training texts and in held-back ones."""
    _, at = np.unique(keys, return_inverse=True)
    return tuple(np.bincount(at, x)[at].astype(np.int64) for x in (use != UNSEEN, use == HELD))


def count_others(rows: pa.Table, parts: int, by_word: bool, known, total: int, size: int) -> pa.Table:
    """Count the words that a part was dealt by, and their pairs.

    Returns complete pairs (text, context's and word's frequency, pair's
    frequency; a frequent word's is below 0) with their cells. Pairs whose context has no code
    either are returned with their word's frequency and the part that counts the context.
    """
    n, held = known.value
    pairs = np.concatenate([unpack(x, len(_PAIR)) for x in rows["pairs"].to_pylist()], axis=1)
    _, use, before, now, now_n, now_held = pairs  # views: filled in place
    if by_word:
        now_n[:], now_held[:] = tally(now, use)
    else:
        coded = now >= 0
        now_n[coded], now_held[coded] = n[now[coded]], held[now[coded]]
    far = (before < 0) & by_word
    out = [(part, pack(pairs[:, far][:, x]), None, None) for part, x in by_part(before[far] % parts)]
    ids, use, before, now, now_n, now_held = pairs[:, ~far]
    if len(ids):
        before_n, before_held = (n[before], held[before]) if by_word else tally(before, use)
        (firsts, a), (seconds, b) = (np.unique(x, return_inverse=True) for x in (before, now))
        times, times_held = tally(a * len(seconds) + b, use)
        cells = to_cells(before_n - before_held, now_n - now_held, times - times_held, use == HELD, total, size)
        done = np.stack((ids, before_n, np.where(now < 0, now_n, ~now_n), times))
        for k in range(0, len(ids), 1 << 16):
            out.append((None, pack(done[:, k : k + (1 << 16)]), *((cells[c].to_numpy().tobytes() if k == 0 else b"") for c in ("cell", "n"))))
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, types)], names=["part", "pairs", "cells", "n"])


def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64)) for c in ("cells", "n")], names=["cell", "n"])


def score_others(batches: Iterator[pa.RecordBatch], parts: int, model) -> Iterator[pa.RecordBatch]:
    """Each text's sums over pairs with a rarer word: scores, known rarer words, and logarithms of their frequencies."""
    for batch in batches:
        for packed in batch.column("pairs"):
            ids, before_n, now_n, times = unpack(packed.as_py(), 4)
            rare, now_n = now_n >= 0, np.where(now_n < 0, ~now_n, now_n)
            logs = log_probability(before_n, now_n, times, *model.value[1:])
            yield from text_sums(ids, np.stack((logs, rare & (now_n > 0), rare * np.log10(now_n + 1.0))), parts).to_batches()


def score_texts(docs: DataFrame, train: Column, held_back: Column, frequent: int = (1 << 18) - 1, common: int = 1024,
                part_tokens: int = 4_000_000) -> DataFrame:
    """Log10 probability of every row of ``docs`` (doc_id, text) under a model of its training rows.

    ``train`` says which rows to learn from, ``held_back`` which of these first
    serve to learn the weights. Returns doc_id, trained, n_tokens (words and the
    end), n_known (tokens seen in training), train_tokens, base_score (from
    single tokens, one added to each count) and score. NULL counts as an empty
    text; repeated rows stay, and other columns are ignored. Without training
    rows every token is unknown. ``frequent`` is below 2**18
    and, like ``common`` and ``part_tokens``, steers only the work, not the result.
    """
    spark = docs.sparkSession
    use = F.when(~F.coalesce(train, F.lit(False)), UNSEEN).when(F.coalesce(held_back, F.lit(False)), HELD).otherwise(KEPT)
    marked = docs.select("doc_id", "text", use.alias("use"))
    found = marked.where(F.col("use") != UNSEEN).select("text", "use").mapInArrow(count_tokens, "token binary, n long, held long")
    counts = stored(found.groupBy("token").agg(F.sum("n").alias("n"), F.sum("held").alias("held")), "model_tokens")
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "held")), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(frequent).toArrow()  # a table of bounded size
    vocabulary = {t: k for k, t in enumerate(top["token"].to_pylist())}
    n, held = (top[c].to_numpy().astype(np.int64) for c in ("n", "held"))
    coded_words, size = len(vocabulary), total.v + 1  # all unseen words count as one
    common = min(common, coded_words)

    known, frequencies = spark.sparkContext.broadcast((vocabulary, np.log10(n + 1.0))), spark.sparkContext.broadcast((n, held))
    kind = marked.schema["doc_id"].dataType.simpleString()
    # Written once, so that the rows' ids stay the same whatever runs again.
    coded = stored(marked.withColumn("id", F.monotonically_increasing_id()).mapInArrow(
        lambda b: encode(b, known), f"id long, doc_id {kind}, use int, n_tokens long, n_frequent long, logs double, codes binary, rare binary"), "model_codes")
    sequences = coded.select("id", "use", "codes")
    pairs = sequences.mapInArrow(lambda b: count_common(b, common), "pair long, kept long, held long").groupBy("pair").agg(
        F.sum("kept").alias("kept"), F.sum("held").alias("held")).toArrow()  # at most common * common rows
    # A part's keys have 32 bits, so there are 16 parts at least.
    parts = max(16, -(-(coded.agg(F.sum("n_tokens")).first()[0] or 0) // part_tokens))

    kept_total = total.n - total.held
    others = coded.where(F.octet_length("rare") > 0).select("id", "use", "codes", "rare")

    def counted(pairs: DataFrame, by_word: bool) -> DataFrame:
        return stored(pairs.groupBy("part").applyInArrow(lambda rows: count_others(rows, parts, by_word, frequencies, kept_total, size),
                                                         "part long, pairs binary, cells binary, n binary"), "model_others")

    by_word, by_context = (others.mapInArrow(lambda b, w=w: deal_others(b, coded_words, parts, w), "part long, pairs binary") for w in (True, False))
    words = counted(by_word, True)
    contexts = counted(by_context.unionByName(words.where("part IS NOT NULL").select("part", "pairs")), False)
    rest = words.where("part IS NULL").unionByName(contexts)

    kept_counts = spark.sparkContext.broadcast(n - held)

    def part_cells(rows: pa.Table) -> pa.Table:
        pairs, at, uses, times = gather(rows, parts)
        kept, held = (np.bincount(at, times * (uses == k), len(pairs)) for k in (KEPT, HELD))
        before, now = np.divmod(pairs, coded_words)
        return to_cells(kept_counts.value[before], kept_counts.value[now], kept, held, kept_total, size)

    cells = sequences.mapInArrow(lambda b: deal(b, coded_words, common, parts, False), _DEALT).groupBy("part").applyInArrow(part_cells, "cell long, n long")
    cells = cells.unionByName(rest.select("cells", "n").mapInArrow(other_cells, "cell long, n long"))
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # at most 64 * 256 * 256 rows
    before, now = np.divmod(pairs["pair"].to_numpy(), common)
    cells = pa.concat_tables([cells.select(["cell", "n"]), to_cells((n - held)[before], (n - held)[now], pairs["kept"].to_numpy(), pairs["held"].to_numpy(), kept_total, size)])
    weights = learn_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), size)

    before, now = np.divmod(np.arange(common * common), common)
    seen = np.zeros(common * common)
    seen[pairs["pair"].to_numpy()] = pairs["kept"].to_numpy() + pairs["held"].to_numpy()
    logs = spark.sparkContext.broadcast(log_probability(n[before], n[now], seen, total.n, weights, size))
    model = spark.sparkContext.broadcast((n, total.n, weights, size))
    packed = sequences.mapInArrow(lambda b: deal(b, coded_words, common, parts, True), _DEALT).groupBy("part").applyInArrow(
        lambda rows: score_part(rows, parts, model), "slot long, ids binary, sums binary").groupBy("slot").applyInArrow(
        lambda rows: add_parts(rows, ("others",)), "id long, others double")

    found = rest.select("pairs").mapInArrow(lambda b: score_others(b, parts, model), "slot long, ids binary, sums binary").groupBy("slot").applyInArrow(
        lambda rows: add_parts(rows, ("rest", "known", "more")), "id long, rest double, known double, more double")
    sums = coded.drop("rare").mapInArrow(lambda b: score_common(b, common, logs),
                                         f"id long, doc_id {kind}, use int, n_tokens long, n_frequent long, logs double, model double")
    given = lambda c: F.coalesce(c, F.lit(0))
    return sums.join(packed, "id", "left").join(found, "id", "left").select(
        "doc_id", (F.col("use") != UNSEEN).alias("trained"), "n_tokens", (F.col("n_frequent") + given("known").cast("long")).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("logs") + given("more") - F.col("n_tokens") * F.log10(F.lit(float(total.n + total.v + 1)))).alias("base_score"),
        (F.col("model") + given("others") + given("rest")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by doc_id, is held out of training."""
    number = F.crc32(F.col("doc_id").cast("string"))
    scored = score_texts(table(spark, folder, "documents"), number % 7 != 2, F.floor(number / 7) % 10 == 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
