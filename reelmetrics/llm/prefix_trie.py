"""The trie of conversation beginnings, and what storing each beginning once saves.

Conversations that start with the same turns share trie nodes. Two arcs per
node, one entered on the way down and one on the way up, make the tour around
the trie; sums over the tour up to a node's arcs give the sums over its
subtree, at any depth and for any number of children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.llm.common import attach, stored, table
from reelmetrics.llm.list_ranking import rank_list

#: Turns of one conversation, ids of one digest step and siblings that one task orders together.
BLOCK = 1000
ROOT = (0, 0)


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each conversation from 1, in a sorted partition."""
    last, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
        place = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff([*starts, len(ids)]))
        if ids[0] == last:
            place[: starts[1] if len(starts) > 1 else None] += count
        last, count = ids[-1], int(place[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*batch.schema.names, "place"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), bytes of the text and two hashes of role and text, x and y, for every turn.

    Rows are dealt by ranges of conversation, turn, role and text, so that a
    very long conversation is sorted by many tasks. Only the few conversations
    that cross a border between ranges need an offset.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(
        "conv_id", F.octet_length("text").cast("long").alias("bytes"), F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), "text", "role").alias("y"),
        F.spark_partition_id().alias("range"))
    rows = stored(rows.mapInArrow(number_runs, "conv_id long, bytes long, x long, y long, range int, place long"), "trie_turns")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("conv_id", "range").count().withColumn("before", F.sum("count").over(earlier)).where("before IS NOT NULL")
    rows = rows.join(F.broadcast(offsets.drop("count")), ["conv_id", "range"], "left")  # at most one row per range
    return rows.select("conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "bytes", "x", "y")


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """Give each conversation c the first turns of conversation c - c % 5 in place of its own.

    crc32(c) % 9 says how many. Returns the turns and a row without place for
    each conversation that is left without turns; ``last`` marks the last turn.
    """
    sizes = stored(turns.groupBy("conv_id").agg(F.count("*").alias("n")), "trie_sizes")
    head = F.crc32(F.col("conv_id").cast("string")) % 9
    lengths = sizes.select(F.col("conv_id").alias("base"), F.col("n").alias("given"))
    convs = sizes.withColumn("head", head).withColumn("base", F.col("conv_id") - F.col("conv_id") % 5).join(lengths, "base", "left")
    convs = convs.withColumn("given", F.least("head", F.coalesce("given", F.lit(0))))
    convs = stored(convs.withColumn("total", F.col("given") + F.greatest(F.col("n") - F.col("head"), F.lit(0))), "trie_conversations")
    own = attach(turns, convs.select("conv_id", "n", "head", "given", "total"), "conv_id").where("place > head")
    own = own.withColumn("place", F.col("place") - F.col("head") + F.col("given"))
    first = turns.where("place <= 8 AND conv_id % 5 = 0").withColumnRenamed("conv_id", "base")
    first = first.join(convs.select("conv_id", "base", "given", "total"), "base").where("place <= given")
    columns = ["conv_id", "place", "bytes", "x", "y", (F.col("place") == F.col("total")).alias("last")]
    none = convs.where("total = 0").selectExpr("conv_id", "CAST(NULL AS long) place", "0L bytes", "0L x", "0L y", "true last")
    return own.select(*columns).unionByName(first.select(*columns)).unionByName(none)


def with_nodes(turns: DataFrame) -> DataFrame:
    """Add the node of each turn and that node's parent.

    A node is known by two 64-bit sums (exclusive or) of its turns' hashes, each
    hashed with its place. They are summed in blocks, then over the blocks.
    """
    turns = turns.withColumn("x", F.xxhash64("place", "x", "y")).withColumn("y", F.xxhash64("y", "x", "place")).withColumn("block", F.floor(F.col("place") / BLOCK))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"))
    blocks = blocks.select("conv_id", "block", *(F.bit_xor(c).over(before).alias(c) for c in ("bx", "by"))).where("bx IS NOT NULL")
    within = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = turns.select("conv_id", "block", "place", "bytes", "last", "x", "y", *(F.bit_xor(c).over(within).alias(f"s{c}") for c in ("x", "y")))
    summed = summed.join(blocks, ["conv_id", "block"], "left")
    total = lambda c: F.col(f"s{c}").bitwiseXOR(F.coalesce(f"b{c}", F.lit(0)))
    return summed.select("conv_id", "place", "bytes", "last", F.struct(total("x").alias("x"), total("y").alias("y")).alias("node"),
                         F.struct(total("x").bitwiseXOR(F.col("x")).alias("x"), total("y").bitwiseXOR(F.col("y")).alias("y")).alias("parent"))


def digest(ids: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ids of one node, which come in order and are never in memory together."""
    node, sha, mark = [], hashlib.sha256(), b""
    for batch in ids:
        for text in batch.column("ids").to_pylist():
            sha.update(mark + text.encode())
            mark = b","
        node = batch.column("node").slice(0, 1).to_pylist() or node
    yield pa.RecordBatch.from_arrays([pa.array(node, pa.struct([("x", pa.int64()), ("y", pa.int64())])), pa.array([sha.hexdigest()])], names=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the ascending, comma-joined conv_ids of each node (ends: node, conv_id)."""
    texts = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("node", (F.col("conv_id") - F.pmod("conv_id", F.lit(BLOCK))).alias("piece")).agg(F.array_join(texts, ",").alias("ids"))
    pieces = pieces.repartition("node").sortWithinPartitions("node", "piece")
    return pieces.groupBy("node").applyInArrow(digest, "node struct<x:long,y:long>, ends_sha256 string")


def tour(nodes: DataFrame, root: Column) -> DataFrame:
    """The arcs of the walk around the trie, each with its successor.

    An arc is entered (up = false) or left (up = true). Children are taken in
    the order of a bucket, then of their key; a bucket holds about ``BLOCK``
    nodes, so that no task orders all children of a node that has very many.
    """
    arc = lambda node, up: F.struct(node["x"].alias("x"), node["y"].alias("y"), F.lit(up).alias("up"))
    below = nodes.where("depth > 0")
    buckets = 1 + below.count() // BLOCK
    below = below.select("node", "parent", F.pmod(F.xxhash64("node"), F.lit(buckets)).alias("bucket"))
    following = F.lead("node").over(Window.partitionBy("parent", "bucket").orderBy("node"))
    beside = below.withColumn("following", following).where("following IS NOT NULL")
    groups = below.groupBy("parent", "bucket").agg(F.min("node").alias("first"), F.max("node").alias("final"))
    order = Window.partitionBy("parent").orderBy("bucket")
    groups = groups.withColumn("following", F.lead("first").over(order)).withColumn("before", F.lag("first").over(order))
    weight = [F.col("leaf").cast("long").alias("leaves"), "saved"]
    down = groups.where("before IS NULL").select(arc(F.col("parent"), False).alias("id"), arc(F.col("first"), False).alias("next"))
    up = beside.select(arc(F.col("node"), True).alias("id"), arc(F.col("following"), False).alias("next")).unionByName(groups.select(
        arc(F.col("final"), True).alias("id"),
        F.when(F.col("following").isNotNull(), arc(F.col("following"), False)).otherwise(arc(F.col("parent"), True)).alias("next")))
    entered = nodes.select(arc(F.col("node"), False).alias("id"), F.when(F.col("leaf"), arc(F.col("node"), True)).alias("turn"), *weight)
    entered = entered.join(down, "id", "left").select("id", F.coalesce("turn", "next").alias("next"), "leaves", "saved")
    left = up.select("id", "next", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    last = nodes.where("depth = 0").select(arc(root, True).alias("id"), F.lit(None).cast("struct<x:long,y:long,up:boolean>").alias("next"),
                                           F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return entered.unionByName(left).unionByName(last).withColumn("steps", F.lit(1).cast("long"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of the given turns.

    ``turns`` has conv_id, place (1, 2, ... in each conversation; NULL in the
    only row of one without turns), bytes, last, and x and y, hashes of the
    turn's content. Returns conv_id (smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens and ends_sha256, and the
    positions entered and left in the tour. No rows give no nodes.
    """
    rows = stored(with_nodes(turns.where("place IS NOT NULL")), "trie_rows")
    root = F.struct(F.lit(ROOT[0]).cast("long").alias("x"), F.lit(ROOT[1]).cast("long").alias("y"))
    top = rows.where("place = 1").select("conv_id", F.lit(False).alias("last")).unionByName(turns.where("place IS NULL").select("conv_id", F.lit(True).alias("last")))
    top = top.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("bytes"), "last", root.alias("node"),
                     F.lit(None).cast("struct<x:long,y:long>").alias("parent"))
    every = rows.unionByName(top)
    nodes = every.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("place").cast("int").alias("depth"), F.min("parent").alias("parent"),
                                      F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.min("last").alias("leaf"))
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "trie_nodes")
    ranks = rank_list(tour(nodes, root), ["steps", "leaves", "saved"])
    node = F.struct("id.x", "id.y").alias("node")
    at = lambda c, up: F.max(F.when(F.col("id.up") == up, F.col(c)))
    sums = ranks.groupBy(node).agg(at("steps", False).alias("entered"), at("steps", True).alias("left"),
                                   *((at(c, True) - at(c, False)).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = end_digests(every.where("last").select("node", "conv_id"))
    nodes = stored(nodes.join(sums, "node").join(children, "node", "left").join(ends, "node", "left"), "trie_sums")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    below = attach(nodes.where("depth > 0"), parents, "parent").drop("n")
    full = below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return full.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                       "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), "entered", "left")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, after each took over the beginning of a neighbour.

    Turns are ordered by turn (NULL first), then by role and text; NULL role
    and text are empty, and repeated rows are turns of their own.
    """
    return prefix_trie(shared_beginnings(ordered_turns(table(spark, folder, "conversations"))))
