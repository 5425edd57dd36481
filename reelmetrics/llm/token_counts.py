"""Counting a tokenizer's tokens per document without tokenizing documents.

Tokenizers first cut texts into pre-tokens, such as words, digits and
punctuation, and then each of these into pieces. Each distinct run between
blanks is cut once for the whole corpus, and a task counts a pre-token's pieces
once for all runs that hold it. Documents then only add up the counts of their runs.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored, table

#: Runs are cut at these only; other white space inside a run is left to the tokenizer.
_BLANKS = bytes.maketrans(b"\t\n\r", b"   ")


def runs(text: bytes | None) -> list[bytes]:
    return [x for x in (text or b"").translate(_BLANKS).split(b" ") if x]


def load_tokenizer(path: str):
    """The tokenizer, after a check that blanks don't matter to it."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    if count(" ab \n cd\t") != count("ab") + count("cd"):
        raise ValueError(f"{path}: this tokenizer's tokens depend on white space, so runs cannot be counted apart")
    if any(t.normalized or " " in t.content for t in tokenizer.get_added_tokens_decoder().values()):
        raise ValueError(f"{path}: this tokenizer's added tokens may be found across runs or in altered text")
    return tokenizer


def distinct_runs(batches: Iterator[pa.RecordBatch], most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Runs with their frequency, summed up while at most ``most`` fit in memory."""
    seen: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["run", "n"])
        seen.clear()
        return out

    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            seen.update(runs(text.as_py()))
            if len(seen) >= most:
                yield flush()
    yield flush()


def pre_tokens(tokenizer) -> Callable[[bytes], list[str]]:
    """A function that cuts a run into pre-tokens. A run with an added token's string stays whole, marked by a blank before it."""
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    normalizer, cutter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def cut(run: bytes) -> list[str]:
        text = run.decode()
        if any(a in text for a in added):
            return [" " + text]
        text = normalizer.normalize_str(text) if normalizer else text
        return [x for x, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    return cut


def count_pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Each run's pieces, as the sum over its pre-tokens."""
    tokenizer = load_tokenizer(path)
    cut, model = pre_tokens(tokenizer), tokenizer.model

    @lru_cache(1 << 18)
    def pieces(x: str) -> int:
        return len(tokenizer.encode(x[1:], add_special_tokens=False).ids if x[:1] == " " else model.tokenize(x))

    for batch in batches:
        counts = [sum(map(pieces, cut(run))) for run in batch.column("run").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=["run", "n", "pieces"])


def add_known(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """Per document the tokens of frequent runs, and the other runs with their frequency."""
    pieces = known.value
    kinds = pa.list_(pa.struct([("run", pa.binary()), ("times", pa.int64())]))
    for batch in batches:
        sums, rest = [], []
        for text in batch.column("text").cast(pa.binary()):
            total, others = 0, []
            for run in runs(text.as_py()):
                n = pieces.get(run)
                if n is None:
                    others.append(run)
                else:
                    total += n
            sums.append(total)
            rest.append([{"run": r, "times": t} for r, t in Counter(others).items()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sums, pa.int64()), pa.array(rest, kinds)], names=["row", "known", "rest"])


def token_counts(docs: DataFrame, tokenizer: str, frequent: int = 1 << 18) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text) under the tokenizer file.

    Counts are those of the tokenizers library for the whole text, without
    added begin or end tokens; special tokens' strings inside a text count as
    such. Returns doc_id, n_bytes (UTF-8) and n_tokens. A NULL or empty text
    has 0 of both. Repeated rows stay, and other columns are ignored.

    The ``frequent`` most frequent runs go to every task, a bounded table that
    covers most text; the rest of each document's runs join the table of all runs.
    """
    spark = docs.sparkSession
    load_tokenizer(tokenizer)
    counted = docs.select("text").mapInArrow(distinct_runs, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n"))
    pieces = stored(counted.mapInArrow(lambda b: count_pieces(b, tokenizer), "run binary, n long, pieces long"), "token_pieces")
    top = pieces.orderBy(F.desc("n"), "run").limit(frequent).select("run", "pieces").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top["run"].to_pylist(), top["pieces"].to_pylist())))

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.struct("doc_id", size.alias("n_bytes"), F.monotonically_increasing_id().alias("id")).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    # Written once, so that the rows' numbers stay the same whatever runs again.
    sums = stored(rows.mapInArrow(lambda b: add_known(b, known), f"row {kind}, known long, rest array<struct<run:binary,times:long>>"), "token_sums")
    rare = sums.select("row.id", F.explode("rest").alias("r")).select("id", "r.run", "r.times")
    rare = rare.join(pieces.select("run", "pieces"), "run").groupBy("id").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    return sums.select("row.*", "known").join(rare, "id", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of all documents, flagging those over a model's ``limit``.

    ``tokenizer`` is a file's path; by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
