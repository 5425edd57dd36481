"""Applying the film change feed to a keyed film state, exactly as if the
distinct changes ran one by one in ascending ``seq``.

Rules: ``I`` adds ``film_id`` when it is absent.  ``U`` applies when
``old_film_id`` is present and ``film_id`` equals it or is absent; it removes
``old_film_id`` and adds ``film_id`` with the row's title and description.
``D`` removes ``old_film_id`` when present.  Every other change does nothing.

Most keys never take part in a re-key (a ``U`` with two different ids).  For
those keys the final state follows from a few order-aware aggregates, with
partial aggregation, so even a key with a third of all changes never lands
in one task:

* after the last ``D`` the key is absent;
* from absent, the first later ``I`` adds it, and the last ``U`` after that
  sets its text;
* from present (no ``D`` and in the start state), the last ``U`` sets its text.

Keys linked by re-keys form small components (the connected
components of the re-key edges).  Each component is replayed in ``seq`` order by a
grouped pandas function, since a re-key's outcome depends on both keys.
Before the replay, each key's own changes between two of its re-keys are
cut to the few that decide their effect (``compress_local_changes``), so
the replay's size follows the number of re-keys, not of changes.

The result names, per final key, the start key whose other columns it
carries (``origin_id``, NULL for a key added by ``I``), the applied title and
description, and the time of the last applied change (NULL when none).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.functions.components import connected_components

# The grouped pandas functions below run in Python workers; pickling this
# module's functions by value means workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("origin_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq (a replayed seq is an exact copy of the first)."""
    return changes.dropDuplicates(["seq"])


def rekey_edges(changes: DataFrame) -> DataFrame:
    """(a, b) for every re-key, a U whose two ids are present and different."""
    return (
        changes.where((F.col("op") == "U") & F.col("old_film_id").isNotNull() & F.col("film_id").isNotNull()
                      & (F.col("old_film_id") != F.col("film_id")))
        .select(F.col("old_film_id").alias("a"), F.col("film_id").alias("b"))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """(key, comp): every key of a re-key edge with the smallest key of its
    connected component, however long its chain of re-keys."""
    return connected_components(edges).withColumnsRenamed({"node": "key", "component": "comp"})


def keyed_ops(changes: DataFrame) -> DataFrame:
    """Changes that can have an effect, with the key they act on: ``I`` acts on
    film_id; ``U`` and ``D`` act on old_film_id.  Changes missing a needed id
    are dropped, since they never change anything."""
    op = F.col("op")
    valid = (
        ((op == "I") & F.col("film_id").isNotNull())
        | ((op == "U") & F.col("old_film_id").isNotNull() & F.col("film_id").isNotNull())
        | ((op == "D") & F.col("old_film_id").isNotNull())
    )
    return changes.where(valid).withColumn(
        "k", F.when(op == "I", F.col("film_id")).otherwise(F.col("old_film_id")))


def _simple_keys(start: DataFrame, ops: DataFrame) -> DataFrame:
    """Final state of the keys of ``ops``, none of which is part of a re-key."""
    last_d = ops.where(F.col("op") == "D").groupBy("k").agg(F.max("seq").alias("d"))
    after = ops.join(last_d, "k", "left").where(F.col("d").isNull() | (F.col("seq") > F.col("d")))
    text = F.struct("title", "description", "changed_at")
    summary = after.groupBy("k").agg(
        F.min(F.when(F.col("op") == "I", F.col("seq"))).alias("i_seq"),
        F.min_by(text, F.when(F.col("op") == "I", F.col("seq"))).alias("i_val"),
        F.max(F.when(F.col("op") == "U", F.col("seq"))).alias("u_seq"),
        F.max_by(text, F.when(F.col("op") == "U", F.col("seq"))).alias("u_val"),
    )
    keys = ops.select("k").distinct().join(last_d, "k", "left").join(summary, "k", "left")
    start_rows = start.select(F.col("film_id").alias("k"), F.col("title").alias("t0"),
                              F.col("description").alias("d0"), F.lit(True).alias("present"))
    s = keys.join(start_rows, "k", "left")
    was_present = F.col("d").isNull() & F.col("present").isNotNull()
    added = ~was_present & F.col("i_seq").isNotNull()
    u_after_i = F.col("u_seq").isNotNull() & (F.col("u_seq") > F.col("i_seq"))
    val = (F.when(was_present & F.col("u_seq").isNotNull(), F.col("u_val"))
           .when(added & u_after_i, F.col("u_val"))
           .when(added, F.col("i_val")))
    return (
        s.where(was_present | added)
        .select(
            F.col("k").alias("film_id"),
            F.when(was_present, F.col("k")).alias("origin_id"),
            F.when(val.isNotNull(), val["title"]).otherwise(F.col("t0")).alias("title"),
            F.when(val.isNotNull(), val["description"]).otherwise(F.col("d0")).alias("description"),
            F.when(val.isNotNull(), val["changed_at"]).alias("changed_at"),
        )
    )


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one component: start rows (op 'S') then changes in seq order."""
    state: dict[int, tuple] = {}
    pdf = pdf.sort_values(["seq"], kind="stable")
    for row in pdf.itertuples(index=False):
        op = row.op
        if op == "S":
            state[int(row.film_id)] = (int(row.film_id), row.title, row.description, None)
        elif op == "I":
            if pd.notna(row.film_id) and int(row.film_id) not in state:
                state[int(row.film_id)] = (None, row.title, row.description, row.changed_at)
        elif op == "U":
            if pd.isna(row.old_film_id) or pd.isna(row.film_id):
                continue
            old, new = int(row.old_film_id), int(row.film_id)
            if old in state and (new == old or new not in state):
                origin = state.pop(old)[0]
                state[new] = (origin, row.title, row.description, row.changed_at)
        elif op == "D":
            if pd.notna(row.old_film_id):
                state.pop(int(row.old_film_id), None)
    out = [(k, v[0], v[1], v[2], v[3]) for k, v in state.items()]
    frame = pd.DataFrame(out, columns=["film_id", "origin_id", "title", "description", "changed_at"])
    frame["changed_at"] = pd.to_datetime(frame["changed_at"])
    return frame.astype({"film_id": "int64", "origin_id": "Int64"})


def compress_local_changes(tagged: DataFrame) -> DataFrame:
    """The changes of ``tagged`` (valid changes with a ``comp`` column) that a
    replay needs: every re-key, and of each key's own changes (``I``, ``D``
    and a ``U`` keeping the key) between two of its re-keys at most three.

    Such a run acts on one key, and from either state of that key (absent or
    present) it has the effect of the subsequence: last ``D``, first ``I``
    after it and last ``U`` after that ``I`` when the run has a ``D``; first
    ``I`` and last ``U`` otherwise.  So a key with very many changes adds
    only a few rows per re-key to its component's replay.  The runs are
    reduced with partial aggregates on (component, key, run).
    """
    op, seq = F.col("op"), F.col("seq")
    rekey = (op == "U") & (F.col("old_film_id") != F.col("film_id"))
    rekeys = tagged.where(rekey)
    own = tagged.where(~rekey).select(
        "comp", "seq", "op", F.when(op == "I", F.col("film_id")).otherwise(F.col("old_film_id")).alias("k"))
    # The seqs of the re-keys that touch a key cut its own changes into runs;
    # a key takes part in few re-keys, so the list per key is short.
    cuts = (
        rekeys.select(F.col("old_film_id").alias("k"), "seq")
        .unionByName(rekeys.select(F.col("film_id").alias("k"), "seq"))
        .groupBy("k").agg(F.collect_list("seq").alias("cuts"))
    )
    runs = (
        own.join(cuts, "k", "left")
        .withColumn("run", F.coalesce(F.size(F.filter("cuts", lambda c: c < seq)), F.lit(0)))
        .drop("cuts")
    )
    g = ["comp", "k", "run"]
    last_d = runs.groupBy(*g).agg(F.max(F.when(op == "D", seq)).alias("d"))
    after = runs.join(last_d, g).where(F.col("d").isNull() | (seq > F.col("d")))
    first_i = after.groupBy(*g).agg(F.min(F.when(op == "I", seq)).alias("i"))
    last_u = (
        after.join(first_i, g).where((op == "U") & (F.col("d").isNull() | (seq > F.col("i"))))
        .groupBy(*g).agg(F.max("seq").alias("u"))
    )
    keep = (
        last_d.select(F.col("d").alias("seq"))
        .unionByName(first_i.select(F.col("i").alias("seq")))
        .unionByName(last_u.select(F.col("u").alias("seq")))
        .where(F.col("seq").isNotNull())
    )
    return rekeys.unionByName(tagged.where(~rekey).join(keep, "seq", "left_semi"))


def component_changes(changes: DataFrame, comp: DataFrame) -> DataFrame:
    """The changes with an id inside a re-key component, tagged with ``comp``."""
    c_old = comp.select(F.col("key").alias("old_film_id"), F.col("comp").alias("c1"))
    c_new = comp.select(F.col("key").alias("film_id"), F.col("comp").alias("c2"))
    return (
        changes.join(c_old, "old_film_id", "left").join(c_new, "film_id", "left")
        .withColumn("comp", F.coalesce("c1", "c2")).where(F.col("comp").isNotNull())
        .select("comp", "seq", "op", "old_film_id", "film_id", "title", "description", "changed_at")
    )


def _linked_keys(start: DataFrame, changes: DataFrame, comp: DataFrame) -> DataFrame:
    """Final state of keys inside re-key components (sequential replay of the
    compressed changes)."""
    tagged = compress_local_changes(component_changes(changes, comp))
    seeds = (
        start.join(comp.select(F.col("key").alias("film_id"), "comp"), "film_id")
        .select("comp", F.lit(None).cast("long").alias("seq"), F.lit("S").alias("op"),
                F.lit(None).cast("long").alias("old_film_id"), "film_id", "title", "description",
                F.lit(None).cast("timestamp_ntz").alias("changed_at"))
    )
    # Start rows sort before every change.
    seeds = seeds.withColumn("seq", F.lit(-(1 << 62)))
    return tagged.unionByName(seeds).groupBy("comp").applyInPandas(_replay, RESULT_SCHEMA)


def apply_changes(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Final (film_id, origin_id, title, description, changed_at) after applying
    ``changes`` to ``start`` (film_id, title, description).  Keys no change
    touches keep their start row with ``changed_at`` NULL."""
    ops = keyed_ops(distinct_changes(changes))
    comp = components(rekey_edges(ops))
    linked = comp.select(F.col("key").alias("k"))
    # A change belongs to a component when either of its ids does.
    in_comp = (
        ops.join(linked.withColumnRenamed("k", "old_film_id"), "old_film_id", "left_semi").select("seq")
        .unionByName(ops.join(linked.withColumnRenamed("k", "film_id"), "film_id", "left_semi").select("seq"))
        .distinct()
    )
    simple_ops = ops.join(in_comp, "seq", "left_anti")
    simple_start = start.join(linked.withColumnRenamed("k", "film_id"), "film_id", "left_anti")
    simple = _simple_keys(simple_start, simple_ops)
    touched = simple_ops.select(F.col("k").alias("film_id")).distinct()
    untouched = (
        simple_start.join(touched, "film_id", "left_anti")
        .select("film_id", F.col("film_id").alias("origin_id"), "title", "description",
                F.lit(None).cast("timestamp_ntz").alias("changed_at"))
    )
    linked_rows = _linked_keys(start, ops.drop("k"), comp)
    return untouched.unionByName(simple).unionByName(linked_rows)
