"""Ranking a linked list that is spread over a table.

Every element knows only its successor. In each round about a quarter of the
elements are absorbed by the element before them, which adds their weights to
its own. Once few are left, one task walks along them; then the absorbed
elements come back in the opposite order, each a fixed distance behind the one
that absorbed it. All rounds together move a few times the list's size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored


def absorb(elements: DataFrame, weights: Sequence[str], turn: int) -> DataFrame:
    """One round: ``left`` has the elements that remain, ``gone`` those absorbed, with the distance to their absorber.

    A coin is thrown for each element, from its id and the round's number.
    Heads absorb the tails right behind them. Every link is looked at once, so
    each element is kept or absorbed exactly once.
    """
    heads = lambda element: F.pmod(F.xxhash64(element, F.lit(turn)), F.lit(2)) == 1
    before = elements.select(F.struct("*").alias("p"))
    after = elements.select(F.struct("*").alias("v"))
    links = before.join(after, F.col("p.next") == F.col("v.id"), "full")
    first, second = F.coalesce(heads(F.col("p.id")) & F.col("p").isNotNull(), F.lit(False)), heads(F.col("v.id"))
    taken = first & F.col("v").isNotNull() & ~second
    merged = F.struct(F.col("p.id").alias("id"), F.col("v.next").alias("next"), *((F.col(f"p.{w}") + F.col(f"v.{w}")).alias(w) for w in weights))
    gone = F.struct(F.col("v.id").alias("id"), F.col("p.id").alias("by"), *(F.col(f"p.{w}").alias(w) for w in weights))
    kept = F.when(taken, merged).when(first, F.col("p")).when(F.col("v").isNotNull() & ~second, F.col("v"))
    return links.select(kept.alias("left"), F.when(taken, gone).alias("gone"))


def walk(elements: pa.Table, weights: Sequence[str]) -> pa.Table:
    """Sums of the weights before each element, from the list's head on."""
    ids, following = elements["id"].to_pylist(), elements["next"].to_pylist()
    place = {tuple(i.values()): k for k, i in enumerate(ids)}
    to = [None if n is None else place[tuple(n.values())] for n in following]
    at = next(iter(set(range(len(ids))) - set(to)), None)
    order = []
    while at is not None:
        order.append(at)
        at = to[at]
    kind = pa.struct([(f.name, f.type) for f in elements.schema.field("id").type])
    out = {"id": pa.array([ids[k] for k in order], kind)}
    for w in weights:
        x = elements[w].to_numpy()[order]
        out[w] = pa.array(np.cumsum(x) - x, pa.int64())
    return pa.table(out)


def rank_list(elements: DataFrame, weights: Sequence[str], most: int = 20_000) -> DataFrame:
    """For each element the sums of ``weights`` over all elements before it.

    ``elements`` has id (a struct of plain values, unique), next (the
    successor's id, NULL for the last) and the weights (long). They must form
    one list. A weight of 1 gives positions from 0. At most ``most`` elements
    are ranked in one task, however long the list is. An empty table gives an
    empty result.
    """
    elements, rounds = elements.select("id", "next", *weights), []
    while elements.count() > most:
        done = stored(absorb(elements, weights, len(rounds)), "list_rounds")
        rounds.append(done.where("gone IS NOT NULL").select("gone.*"))
        elements = done.where("left IS NOT NULL").select("left.*")
    kind = elements.schema["id"].dataType.simpleString()
    ranks = elements.groupBy().applyInArrow(lambda t: walk(t, weights), f"id {kind}, " + ", ".join(f"{w} long" for w in weights))
    for gone in reversed(rounds):
        gone = gone.select(F.struct("*").alias("gone"))
        behind = F.struct(F.col("gone.id").alias("id"), *((F.col(w) + F.col(f"gone.{w}")).alias(w) for w in weights))
        own: Column = F.struct("id", *weights)
        both = ranks.join(gone, F.col("id") == F.col("gone.by"), "left")
        both = both.select(F.explode(F.when(F.col("gone").isNull(), F.array(own)).otherwise(F.array(own, behind))).alias("rank"))
        ranks = stored(both.select("rank.*"), "list_ranks")
    return ranks
