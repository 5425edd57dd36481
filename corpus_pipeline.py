"""From raw documents to a training mix.

Each stage reads what its predecessor kept, as a written table: toxic texts go,
one of each group of near duplicates stays, repeated passages and benchmark
texts are taken out, and what is left is mixed to the sources' target weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.llm.benchmark_overlap import without_benchmark
from reelmetrics.llm.common import stored, table
from reelmetrics.llm.near_duplicates import one_of_each_group
from reelmetrics.llm.repeated_passages import without_repeats
from reelmetrics.llm.source_mix import mixed_documents
from reelmetrics.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_repeats(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_overlap", drop_benchmark_texts),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Texts without words pass until the mix, which takes none of them. Of
    repeated rows one stays. All columns stay, whatever their names; the mix
    adds ``copies``. An empty table gives an empty mix.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
