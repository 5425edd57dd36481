"""Finding benchmark passages in documents with a prefix-filtered join.

A window is a run of words of a benchmark item. It consists of overlapping
three-word shingles, and a document that holds the window holds its rarest one.
So only that shingle is joined; its position gives the only place where the
window can stand, which must lie within the text. There all of the window's
shingles must follow each other, which is exact word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE = 3
#: Up to this many distinct benchmark shingles (some 50 MB) go to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for NULL."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def shingles(column: str, size: int) -> Column:
    """The runs of ``size`` words of an array column, one for each word that begins one."""
    length = F.size(column)
    parts = [F.slice(column, k + 1, length).alias(f"w{k}") for k in range(size)]
    joined = F.transform(F.arrays_zip(*parts), lambda x: F.concat_ws(" ", *(x[f"w{k}"] for k in range(size))))
    return F.slice(joined, 1, F.greatest(length - (size - 1), F.lit(0)))


def benchmark_windows(benchmark: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window, n, size, parts) and the items that hold them (window, item_id)."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).withColumn("n", F.least(F.size("words"), F.lit(length))).where("n > 0")
    each = items.select("item_id", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("n") + 1), lambda at: F.slice("words", at, F.col("n")))).alias("window"))
    each = stored(each.select("item_id", "n", F.array_join("window", " ").alias("window")).distinct(), "benchmark_windows")
    size = F.least("n", F.lit(SHINGLE))
    held = each.select("window", "n", size.alias("size")).distinct().withColumn("words", F.split("window", " "))
    parts = F.when(F.col("size") == 1, shingles("words", 1)).when(F.col("size") == 2, shingles("words", 2)).otherwise(shingles("words", SHINGLE))
    return held.select("window", "n", "size", parts.alias("parts")), each.select("window", "item_id").where("item_id IS NOT NULL")


def occurrences(docs: DataFrame, benchmark: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Places (doc_id, version, start, n, window) of all windows, and the windows' items."""
    windows, items = benchmark_windows(benchmark, length)
    windows = stored(windows, "benchmark_shingles")
    known = windows.select("size", F.explode("parts").alias("shingle")).distinct()
    counts = {r["size"]: r["count"] for r in known.groupBy("size").count().collect()}  # three rows at most
    found = None
    for size, count in counts.items():
        texts = docs.select("doc_id", version(F.col("text")), words(F.col("text")).alias("words"))
        each = texts.select("doc_id", "version", F.size("words").alias("n_words"), F.posexplode(shingles("words", size)).alias("at", "shingle"))
        mine = known.where(F.col("size") == size)
        part = each.join(F.broadcast(mine) if count <= BROADCAST_ROWS else mine, "shingle")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return windows.limit(0).selectExpr("0L AS doc_id", "0L AS version", "0 AS start", "n", "window"), items
    found = stored(found.distinct(), "benchmark_matches")  # repeated rows of documents count once
    seen = found.groupBy("size", "shingle").agg(F.count("*").alias("seen"))
    parts = windows.select("window", "n", "size", F.size("parts").alias("needed"), F.posexplode("parts").alias("offset", "shingle"))
    rarity = F.row_number().over(Window.partitionBy("window").orderBy("seen", "offset"))  # at most one row per shingle of a window
    ranked = parts.join(seen, ["size", "shingle"]).withColumn("rarity", rarity)
    complete = F.count("*").over(Window.partitionBy("window")) == F.col("needed")  # a shingle never seen rules its window out
    ranked = stored(ranked.withColumn("complete", complete).where("complete").drop("complete", "seen"), "benchmark_prefixes")
    start = (F.col("at") - F.col("offset")).alias("start")
    places = found.join(ranked.where("rarity = 1"), ["size", "shingle"]).select("doc_id", "version", "n_words", start, "n", "window", "needed")
    places = places.where("start >= 0 AND start + n <= n_words")
    checks = places.join(ranked.select("window", "size", "offset", "shingle"), "window").withColumn("at", F.col("start") + F.col("offset"))
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("doc_id",)] + [F.col(f"c.{c}") == F.col(f"f.{c}") for c in ("version", "at", "size", "shingle")]
    whole = F.count("*") == F.first("needed")
    matched = checks.alias("c").join(found.alias("f"), same, "left_semi")
    return matched.groupBy("doc_id", "version", "start", "n", "window").agg(whole.alias("whole")).where("whole").drop("whole"), items


def version(text: Column) -> Column:
    """Tells apart texts that share a doc_id."""
    return F.xxhash64(text).alias("version")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, length: int = 13, least_share: int = 20) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) stands in ``benchmark`` (item_id, text).

    An item's windows are its runs of ``length`` words, or the whole item when
    it is shorter. Words inside any occurrence of a window are hit. Returns
    doc_id, version, n_words, n_hit, n_items (items with occurring windows),
    items_sha256 (of their sorted ids, joined by commas) and contaminated: at
    least one word in ``least_share`` is hit. NULL and empty texts have no
    words; items without words or id are never counted. Repeated rows stay and
    get equal results; an empty benchmark hits nothing.
    """
    places, items = occurrences(docs, benchmark, length)
    places = stored(places, "benchmark_places")
    hit = places.select("doc_id", "version", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")).distinct()
    hit = hit.groupBy("doc_id", "version").agg(F.count("*").alias("n_hit"))
    held = places.select("doc_id", "version", "window").distinct().join(items, "window").groupBy("doc_id", "version").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"))
    named = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))
    sizes = docs.select("doc_id", version(F.col("text")), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit, listed = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return (
        sizes.alias("d").join(hit.alias("h"), named("d", "h"), "left").join(held.alias("i"), named("d", "i"), "left")
        .select("d.doc_id", "d.version", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
                F.sha2(F.array_join(F.array_sort(listed), ","), 256).alias("items_sha256"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words")))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of all documents."""
    return benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("version")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated rows; all columns stay."""
    bad = benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id", "version").distinct().alias("b")
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.xxhash64("d.text") == F.col("b.version"))
    return docs.alias("d").join(bad, same, "left_anti")
