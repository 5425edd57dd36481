"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other. Each model sees the words of
a text and the probabilities of all earlier categories. In training, those
probabilities come from models that have not seen the text (out of fold), as
they will for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.common import PUNCTUATION, Rolling, blocks, stored, table

BITS = 22
#: Besides whole words, beginnings of this many bytes are features: inflected forms share them.
BEGINNINGS = (4, 5, 6, 8)
#: A feature is used if it depends on a category at least so much; by chance one in a million does.
LEAST = 24


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts its first row, and the distinct features of each text.

    Features come as one sorted array with offsets; each is a number under 2**BITS.
    """
    for block in blocks(texts, PUNCTUATION):
        rolling = Rolling(block.data)
        found = [block.words, *(rolling.ranges(block.starts, np.minimum(block.ends, block.starts + n)) + np.uint64(n) for n in BEGINNINGS)]
        keys = np.concatenate([(block.text.astype(np.uint64) << np.uint64(BITS)) | (h >> np.uint64(64 - BITS)) for h in found])
        keys = np.unique(keys)
        offsets = np.searchsorted(keys, np.arange(block.size + 1, dtype=np.uint64) << np.uint64(BITS))
        yield block.first, (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), offsets


def dependence(seen: np.ndarray, hits: np.ndarray, n: int, ones: int) -> np.ndarray:
    """Likelihood ratio statistic of features and a class: high if they depend on each other.

    ``seen`` texts of ``n`` have the feature; ``hits`` of them are among the ``ones`` texts of the class.
    """
    share = ones / max(n, 1)
    cells = ((hits, seen * share), (seen - hits, seen * (1 - share)), (ones - hits, (n - seen) * share), (n - ones - seen + hits, (n - seen) * (1 - share)))
    return 2 * sum(found * np.log(np.maximum(found, 1e-9) / np.maximum(expected, 1e-9)) for found, expected in cells)


class Linear:
    """Logistic regression on binary features and earlier probabilities.

    Features independent of the class are left out. Each is scaled by its
    log-odds ratio between the classes, so that words typical of one class
    count although they are rare.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, width: int, y: np.ndarray, earlier: np.ndarray, steps: int = 150):
        n, ones = len(y), y.sum()
        seen, hits = (np.bincount(c, minlength=width).astype(float) for c in (columns, columns[y[rows] == 1]))
        ratio = np.log((hits + 0.1) / (ones + 0.2)) - np.log((seen - hits + 0.1) / (n - ones + 0.2))
        ratio[dependence(seen, hits, n, ones) < LEAST] = 0
        x = ratio[columns]
        dense = np.column_stack([np.ones(n), earlier])
        w, v = np.zeros(width), np.zeros(dense.shape[1])
        gw, gv = np.full(width, 1e-8), np.full(len(v), 1e-8)
        for _ in range(steps):  # AdaGrad over all rows
            error = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns] * x, n) + dense @ v, -30, 30))) - y
            dw, dv = np.bincount(columns, error[rows] * x, width) / n + 1e-4 * w, dense.T @ error / n
            gw, gv = gw + dw**2, gv + dv**2
            w, v = w - 0.2 * dw / np.sqrt(gw), v - 0.2 * dv / np.sqrt(gv)
        self.words, self.dense = w * ratio, v

    def predict(self, sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sums + np.column_stack([np.ones(len(sums)), earlier]) @ self.dense, -30, 30)))


def train_chain(rows: np.ndarray, columns: np.ndarray, width: int, labels: np.ndarray, folds: int = 3) -> list[Linear]:
    """One model per column of ``labels`` (rows with all labels given)."""
    n, fold = len(labels), np.arange(len(labels)) % folds
    chain, earlier = [], np.empty((n, 0))
    for y in labels.T:
        chain.append(Linear(rows, columns, width, y, earlier))
        if len(chain) < labels.shape[1]:
            unseen = np.empty(n)
            for f in range(folds):
                train = fold != f
                index = np.cumsum(train) - 1
                use = train[rows]
                model = Linear(index[rows[use]], columns[use], width, y[train], earlier[train])
                unseen[~train] = model.predict(np.bincount(rows, model.words[columns], n)[~train], earlier[~train])
            earlier = np.column_stack([earlier, unseen])
    return chain


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int) -> tuple[np.ndarray, list[Linear]]:
    """The features used and the chain, from the documents of at most ``sample`` rows of ``labels``.

    These are chosen by a hash of doc_id; being few, they go to the documents
    and no text is shuffled. Spark counts the features, and only those that
    depend on a category reach the driver.
    """
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, offsets in features(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, *(part.column(c).cast(pa.int64()) for c in categories)],
                                                 names=["doc_id", "features", *categories])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(numbered, f"doc_id {kind}, features array<int>, " + ", ".join(f"`{c}` long" for c in categories))
    found = stored(found.groupBy("doc_id", *categories).agg(F.min("features").alias("features")), "toxicity_features")  # a doc_id counts once
    given = found.select("doc_id", *categories).orderBy("doc_id").toArrow()
    if not given.num_rows:
        return np.empty(0, np.int64), []
    y = np.column_stack([given[c].to_numpy() for c in categories]).astype(np.float64)
    ones = y.sum(0)

    def dependent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("seen").to_numpy().astype(float)
            most = np.max([dependence(seen, batch.column(c).to_numpy().astype(float), len(y), k) for c, k in zip(categories, ones)], axis=0)
            yield batch.select(["feature"]).filter(pa.array(most >= LEAST))

    each = found.select("doc_id", *categories, F.explode("features").alias("feature"))
    counts = each.groupBy("feature").agg(F.count("*").alias("seen"), *(F.sum(c).alias(c) for c in categories))
    used = np.sort(counts.mapInArrow(dependent, "feature int").toArrow()["feature"].to_numpy())
    wanted = docs.sparkSession.createDataFrame(pa.table({"feature": pa.array(used, pa.int32())}))  # at most 2**BITS numbers
    pairs = each.join(F.broadcast(wanted), "feature").select("doc_id", "feature").toArrow()
    at = np.searchsorted(given["doc_id"].to_numpy(), pairs["doc_id"].to_numpy())
    return used, train_chain(at, np.searchsorted(used, pairs["feature"].to_numpy()), len(used), y)


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = 12_000) -> DataFrame:
    """Probability of each category for every row of ``docs``.

    Returns row (a struct of all columns of ``docs``) and probabilities (an
    array in the order of ``categories``, the last being the end of the
    chain). The chain learns from at most ``sample`` rows of ``labels`` (doc_id
    and a 0/1 column per category); rows with a NULL are left out. NULL and
    empty texts are scored as texts without words; without any labelled row all
    probabilities are 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, categories, sample))

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        used, chain = model.value
        place = np.full(1 << BITS, -1, np.int32)
        place[used] = np.arange(len(used))
        for texts in batches:
            out = np.zeros((len(texts), len(categories)))
            for first, found, offsets in features(texts):
                size = len(offsets) - 1
                at = place[found]
                text, at = np.repeat(np.arange(size), np.diff(offsets))[at >= 0], at[at >= 0]
                for k, linear in enumerate(chain):
                    rows = slice(first, first + size)
                    out[rows, k] = linear.predict(np.bincount(text, linear.words[at], size), out[rows, :k])
            yield pa.array(list(out), pa.list_(pa.float64()))

    # Only the text goes to Python; all columns wait in the JVM.
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), score("text").alias("probabilities"))


def chain_labels(labels: DataFrame) -> DataFrame:
    """Categories in their order: poor (of low quality), then toxic."""
    return labels.groupBy("doc_id").agg(F.max(1 - F.col("quality")).alias("poor"), F.max("toxic").alias("toxic"))


def toxic_documents(spark: SparkSession, folder: str, limit: float = 0.5) -> DataFrame:
    """Toxicity of all documents; toxic marks those over ``limit``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, chain_labels(table(spark, folder, "labels")), ["poor", "toxic"])
    return scored.select("row.doc_id", F.col("probabilities")[0].alias("poor_probability"), F.col("probabilities")[1].alias("toxic_probability"),
                         (F.col("probabilities")[1] > limit).alias("toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose toxicity is over ``limit``; all columns stay."""
    scored = score_toxicity(docs, chain_labels(labels), ["poor", "toxic"])
    return scored.where(F.col("probabilities")[1] <= limit).select("row.*")
