"""Table maintenance driven by the film change feed and by bad rows.

Each job returns its report or result as a DataFrame and writes the changed
tables as new snapshot folders; inputs are never modified.

* ``film_text_sync``: keep the searchable (film_id, title, description) table
  equal to the film projection after the change feed.
* ``merge_film_changes``: the same changes applied to the film table itself.
* ``cascade_film_rekeys``: re-keys applied to film and every table that
  references it, rejecting re-keys onto a key in use.
* ``apply_film_deletes``: deletes that no other table blocks.
* ``purge_invalid_rentals``: drop rentals returned before they were rented and
  detach their payments.
* ``upsert_rows``: merge incoming rows into a keyed table, numbering new rows
  above the current maximum key.
"""

from __future__ import annotations

import datetime as dt
import sys
from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.functions.exprs import ntz_as_utc, utc_literal
from reelmetrics.functions.ranking import positions, unused_ids
from reelmetrics.operators import people
from reelmetrics.plans import changes as feed
from reelmetrics.sources import snapshots
from reelmetrics.sources.schema import FILM_DEFAULTS, MODELS
from reelmetrics.sources.tables import Tables, as_tables

# The grouped pandas functions below run in Python workers; pickling this
# module's functions by value means workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def film_text(t: Tables) -> DataFrame:
    """The searchable projection of film: (film_id, title, description)."""
    return t.table("film").select("film_id", "title", "description")


def film_text_sync(source: Tables | SparkSession, folder: str | None = None,
                   output: str | None = None) -> DataFrame:
    """Apply the film change feed to the film projection and write the result
    as a new version of the film text table (under ``output``)."""
    t = as_tables(source, folder)
    synced = feed.apply_changes(film_text(t), t.table("film_change")).select("film_id", "title", "description")
    root = output or snapshots.job_folder(t.spark, "film_text")
    version = (snapshots.latest_version(t.spark, root) or 0) + 1
    path = snapshots.write_version(synced, root, version)
    return t.spark.read.parquet(path)


def merge_film_changes(source: Tables | SparkSession, folder: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Upsert the film table from the change feed.

    An applied insert creates a row with the declared defaults; an applied
    update sets title and description and keeps the row's other columns under
    its (possibly new) key; deletes remove rows.  ``last_update`` becomes the
    time of the last change applied to the row, read as UTC wall-clock time.
    """
    t = as_tables(source, folder)
    film = t.table("film")
    state = feed.apply_changes(film_text(t), t.table("film_change"))
    others = film.drop("title", "description").withColumnRenamed("film_id", "origin_id")
    defaults = {
        "rental_duration": F.lit(FILM_DEFAULTS["rental_duration"]).cast("int"),
        "rental_rate": F.lit(Decimal(FILM_DEFAULTS["rental_rate"])).cast("decimal(4,2)"),
        "replacement_cost": F.lit(Decimal(FILM_DEFAULTS["replacement_cost"])).cast("decimal(5,2)"),
        "rating": F.lit(FILM_DEFAULTS["rating"]),
    }
    merged = state.join(others, "origin_id", "left")
    inserted = F.col("origin_id").isNull()
    cols = []
    for c in MODELS["film"].column_names:
        if c in ("film_id", "title", "description"):
            cols.append(F.col(c))
        elif c == "last_update":
            applied = ntz_as_utc("changed_at")
            cols.append(F.when(F.col("changed_at").isNotNull(), applied).otherwise(F.col("last_update"))
                        .alias("last_update"))
        elif c in defaults:
            cols.append(F.when(inserted, defaults[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    result = merged.select(*cols)
    root = output or snapshots.job_folder(t.spark, "film")
    version = (snapshots.latest_version(t.spark, root) or 0) + 1
    path = snapshots.write_version(result, root, version)
    return t.spark.read.parquet(path).select(
        "film_id", "title", "description", "rental_duration", "rental_rate", "replacement_cost", "rating",
        "last_update")


REKEY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("old_film_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("inventory_rows", T.LongType()),
    T.StructField("film_category_rows", T.LongType()),
    T.StructField("film_actor_rows", T.LongType()),
    T.StructField("moves", T.ArrayType(T.StructType([
        T.StructField("from_id", T.LongType()), T.StructField("to_id", T.LongType())]))),
])

CHILD_TABLES = ("inventory", "film_category", "film_actor")


def _replay_rekeys(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one component's re-keys in seq order.

    Rows with ``seq`` NULL describe the start: a film key (``is_film``) and
    the number of child rows per table holding a value.  Each re-key row gets
    its outcome and the child rows it moved; the last re-key row also carries
    the final value of every start value (``moves``)."""
    start = pdf[pdf["seq"].isna()]
    keys = set(int(k) for k, f in zip(start["value"], start["is_film"]) if bool(f))
    held = {int(r.value): [int(r.inventory_rows), int(r.film_category_rows), int(r.film_actor_rows)]
            for r in start.itertuples(index=False)}
    current = {v: v for v in held}
    out = []
    for r in pdf[pdf["seq"].notna()].sort_values("seq").itertuples(index=False):
        old, new = int(r.old_film_id), int(r.film_id)
        ok = old in keys and new not in keys
        moved = [0, 0, 0]
        if ok:
            keys.discard(old)
            keys.add(new)
            for origin, now in current.items():
                if now == old:
                    current[origin] = new
                    moved = [a + b for a, b in zip(moved, held[origin])]
        out.append([int(r.seq), old, new, ok, *moved, None])
    if out:
        out[-1][-1] = [{"from_id": k, "to_id": v} for k, v in current.items() if k != v]
    return pd.DataFrame(out, columns=[f.name for f in REKEY_SCHEMA.fields])


def cascade_film_rekeys(source: Tables | SparkSession, folder: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Apply the feed's re-keys to film and to every table referencing it.

    A re-key (a U with two different ids) is accepted when its old key is a
    current film key and its new key is not; it then renames the film and
    every referencing row.  Returns one row per re-key with its outcome and
    the referencing rows it rewrote, and writes the four rewritten tables.
    """
    t = as_tables(source, folder)
    rekeys = feed.distinct_changes(t.table("film_change")).where(
        (F.col("op") == "U") & F.col("old_film_id").isNotNull() & F.col("film_id").isNotNull()
        & (F.col("old_film_id") != F.col("film_id"))).select("seq", "old_film_id", "film_id")
    comp = feed.components(rekeys.select(F.col("old_film_id").alias("a"), F.col("film_id").alias("b")).distinct())
    values = comp.select(F.col("key").alias("value"), "comp")
    films = t.table("film").select(F.col("film_id").alias("value")).distinct().withColumn("is_film", F.lit(True))
    counts = [
        t.table(c).groupBy(F.col("film_id").alias("value")).agg(F.count(F.lit(1)).alias(f"{c}_rows"))
        for c in CHILD_TABLES
    ]
    start = reduce(lambda a, b: a.join(b, "value", "left"), [values, films, *counts]).fillna(
        {"is_film": False, "inventory_rows": 0, "film_category_rows": 0, "film_actor_rows": 0})
    start = start.select("comp", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("old_film_id"),
                         F.lit(None).cast("long").alias("film_id"), "value", "is_film",
                         *[F.col(f"{c}_rows").cast("long") for c in CHILD_TABLES])
    steps = (
        rekeys.join(values.withColumnRenamed("value", "old_film_id"), "old_film_id")
        .select("comp", "seq", "old_film_id", "film_id", F.lit(None).cast("long").alias("value"),
                F.lit(None).cast("boolean").alias("is_film"),
                *[F.lit(None).cast("long").alias(f"{c}_rows") for c in CHILD_TABLES])
    )
    report = start.unionByName(steps).groupBy("comp").applyInPandas(_replay_rekeys, REKEY_SCHEMA)
    report = report.checkpoint(eager=True)
    moves = report.select(F.explode("moves").alias("m")).select(
        F.col("m.from_id").alias("film_id"), F.col("m.to_id").alias("new_id"))
    root = output or snapshots.job_folder(t.spark, "cascade_film_rekeys")
    for name in ("film", *CHILD_TABLES):
        table = t.table(name)
        rewritten = table.join(moves, "film_id", "left").withColumn(
            "film_id", F.coalesce("new_id", "film_id")).select(*table.columns)
        rewritten.write.mode("overwrite").parquet(snapshots.table_path(root, name))
    return report.drop("moves")


def apply_film_deletes(source: Tables | SparkSession, folder: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Delete the films named by delete changes unless a referencing row
    blocks them (restrict rule); report each delete's outcome and references.

    Deletes are judged against the tables as given, so a film deleted by two
    changes gets the same outcome twice.  Writes the film table without the
    deleted films; the referencing tables are left as they are.
    """
    t = as_tables(source, folder)
    deletes = feed.distinct_changes(t.table("film_change")).where(F.col("op") == "D") \
        .select("seq", F.col("old_film_id").alias("film_id"))
    refs = [
        t.table(c).groupBy("film_id").agg(F.count(F.lit(1)).alias(f"{c}_refs")) for c in CHILD_TABLES
    ]
    films = t.table("film").select("film_id").distinct().withColumn("known", F.lit(True))
    judged = reduce(lambda a, b: a.join(b, "film_id", "left"), [deletes, films, *refs]).fillna(
        {"inventory_refs": 0, "film_category_refs": 0, "film_actor_refs": 0})
    blocked = (F.col("inventory_refs") + F.col("film_category_refs") + F.col("film_actor_refs")) > 0
    report = judged.select(
        "seq", "film_id",
        F.when(F.col("known").isNull(), "absent").when(blocked, "blocked").otherwise("deleted").alias("outcome"),
        *[F.col(f"{c}_refs").cast("bigint") for c in CHILD_TABLES],
    )
    gone = report.where(F.col("outcome") == "deleted").select("film_id").distinct()
    root = output or snapshots.job_folder(t.spark, "apply_film_deletes")
    t.table("film").join(gone, "film_id", "left_anti").write.mode("overwrite").parquet(
        snapshots.table_path(root, "film"))
    return report


def purge_invalid_rentals(source: Tables | SparkSession, folder: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Delete rentals returned before they were rented, set the rental_id of
    their payments to NULL (the only set-null reference), write both tables,
    and list the detached payments."""
    t = as_tables(source, folder)
    rental, payment = t.table("rental"), t.table("payment")
    invalid = rental.where(F.col("return_date") < F.col("rental_date")).select("rental_id").distinct()
    root = output or snapshots.job_folder(t.spark, "purge_invalid_rentals")
    rental.join(invalid, "rental_id", "left_anti").write.mode("overwrite").parquet(
        snapshots.table_path(root, "rental"))
    flagged = payment.join(invalid.withColumn("_gone", F.lit(True)), "rental_id", "left")
    flagged.select(*[F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.col("rental_id")).alias(c)
                     if c == "rental_id" else F.col(c) for c in payment.columns]) \
        .write.mode("overwrite").parquet(snapshots.table_path(root, "payment"))
    return (
        flagged.where(F.col("_gone")).dropDuplicates(["payment_id"])
        .select("payment_id", "customer_id", "amount", F.col("rental_id").alias("old_rental_id"))
    )


def upsert_rows(current: DataFrame, incoming: DataFrame, key: str, as_of=None) -> DataFrame:
    """Merge ``incoming`` rows into ``current`` by ``key``.

    Rows with a key replace the current row of that key (or are added);
    rows without a key get new keys above the current maximum, numbered in
    the order of their other columns.  ``last_update`` moves to ``as_of``
    only for inserted rows and rows whose values changed.  A column that
    ``incoming`` lacks keeps its stored values.  Incoming rows with the same
    key: the last in column order wins, so the result is the same whatever the
    partitioning.
    """
    stamp = utc_literal(as_of if as_of is not None else dt.datetime.now(dt.timezone.utc))
    cols = current.columns
    value_cols = [c for c in cols if c not in (key, "last_update")]
    given = [c for c in value_cols if c in incoming.columns]
    # One incoming row per key: the largest row by value columns.
    keyed = incoming.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(F.lit(0), *given)).alias("_v"))
    keyed = keyed.select(key, *[F.col(f"_v.{c}").alias(c) for c in given])
    top = current.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    fresh = incoming.where(F.col(key).isNull()).select(*[
        F.col(c) if c in given else F.lit(None).cast(current.schema[c].dataType).alias(c) for c in value_cols])
    if value_cols:
        numbered = positions(fresh, [F.col(c).asc_nulls_first() for c in value_cols])
        ids = unused_ids(fresh.count(), incoming.select(key), top).select(F.col("place").alias("_pos"), F.col("id").alias("_free"))
        fresh = numbered.join(ids, "_pos").withColumn(key, F.col("_free").cast(current.schema[key].dataType)).select(key, *value_cols)
    old = current.select(key, *[F.col(c).alias(f"_old_{c}") for c in value_cols],
                         F.col("last_update").alias("_old_lu"), F.lit(True).alias("_stored"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in given], F.lit(True))
    updates = keyed.join(old, key, "left").select(
        key, *[F.col(c) if c in given else F.col(f"_old_{c}").alias(c) for c in value_cols],
        F.when(F.col("_stored") & same, F.col("_old_lu")).otherwise(stamp).alias("last_update"))
    kept = current.join(keyed.select(key), key, "left_anti")
    added = fresh.withColumn("last_update", stamp)
    return kept.unionByName(updates.select(*cols)).unionByName(added.select(*cols))


def upsert_renters(current: DataFrame, incoming: DataFrame, as_of=None) -> DataFrame:
    """Merge incoming customer rows into the renter table (key customer_id)."""
    return upsert_rows(current, incoming, "customer_id", as_of)


def latest_lines(batch: DataFrame) -> DataFrame:
    """The rows of a batch that count: each customer's last line, and every new registration once."""
    values = [c for c in batch.columns if c not in ("line_id", "customer_id", "entered_at")]
    # A registration has no customer yet, so its own line stands for it.
    groups = batch.groupBy("customer_id", F.when(F.col("customer_id").isNull(), F.col("line_id")).alias("_new"))
    last = groups.agg(F.max(F.struct("line_id", *values)).alias("_last"))
    return last.select("customer_id", *[F.col(f"_last.{c}").alias(c) for c in values])


def merge_renter_batch(source: Tables | SparkSession, folder: str | None = None, output: str | None = None,
                       as_of: dt.datetime = dt.datetime(2026, 1, 1, 6, 0)) -> DataFrame:
    """The renter table after the rows that the stores sent in (table renter_batch).

    Of several lines for a customer the last one entered counts. People who
    register anew are added once, unless they are customers already; these keep
    their stored data. Lines for an id that is not in the table change nothing
    and are written to the table ``unknown_lines`` under ``output``.
    """
    t = as_tables(source, folder)
    renters, lines = t.table("renter"), t.renter_lines.where("customer_id IS NOT NULL")
    root = output or snapshots.job_folder(t.spark, "renter_merge")
    lines.join(renters, "customer_id", "left_anti").write.parquet(snapshots.table_path(root, "unknown_lines"))
    last = latest_lines(lines.join(renters.select("customer_id"), "customer_id", "left_semi"))
    merged = upsert_renters(renters, last, as_of=as_of)
    return merged.unionByName(people.new_people(t, people.registered_people(t), as_of))


# The one reference that is cleared instead of blocking a delete: a deleted
# rental leaves its payments in place without a rental.
SET_NULL_REFERENCES = (("payment", "rental_id"),)


def _children(table: str) -> list[tuple[str, str]]:
    """(child table, column) of every declared reference to ``table``."""
    return [(name, ref.column) for name, model in MODELS.items() for ref in model.references
            if ref.parent == table]


def cascade_key_updates(source: Tables | SparkSession, table: str, mapping: DataFrame,
                        folder: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rename keys of ``table`` and every referencing column in one step.

    ``mapping`` has columns ``old`` and ``new``.  A pair is rejected when its
    old key is not in the table, its new key already is, or another pair
    uses the same old or new key.  Returns the rewritten tables (the parent
    and each child table) and the rejected pairs with a reason.
    """
    t = as_tables(source, folder)
    key = MODELS[table].primary_key[0]
    keys = t.table(table).select(F.col(key).alias("k")).distinct()
    pairs = mapping.select("old", "new").distinct()
    shared_old = pairs.groupBy("old").agg(F.count(F.lit(1)).alias("n_old"))
    shared_new = pairs.groupBy("new").agg(F.count(F.lit(1)).alias("n_new"))
    judged = (
        pairs.join(shared_old, "old").join(shared_new, "new")
        .join(keys.select(F.col("k").alias("old"), F.lit(True).alias("old_known")), "old", "left")
        .join(keys.select(F.col("k").alias("new"), F.lit(True).alias("new_taken")), "new", "left")
        .withColumn("reason", F.when(F.col("old_known").isNull(), "unknown key")
                    .when(F.col("new_taken").isNotNull(), "key in use")
                    .when((F.col("n_old") > 1) | (F.col("n_new") > 1), "ambiguous pair"))
    )
    accepted = judged.where(F.col("reason").isNull()).select("old", "new")
    rejected = judged.where(F.col("reason").isNotNull()).select("old", "new", "reason")

    def rename(df: DataFrame, column: str) -> DataFrame:
        moved = accepted.select(F.col("old").alias(column), F.col("new").alias("_new"))
        return df.join(moved, column, "left").withColumn(column, F.coalesce("_new", column)) \
            .select(*df.columns)

    out = {table: rename(t.table(table), key)}
    for child, column in _children(table):
        out[child] = rename(out.get(child, t.table(child)), column)
    return out, rejected


def apply_deletes(source: Tables | SparkSession, table: str, keys: DataFrame,
                  folder: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``table`` by key under the declared reference rules.

    A key referenced by a restricting child row is kept and reported as
    blocked; an unknown key is reported as absent.  References declared as
    set-null (a payment's rental) are cleared instead.  Returns the changed
    tables and one report row per requested key.
    """
    t = as_tables(source, folder)
    key = MODELS[table].primary_key[0]
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    known = t.table(table).select(key).distinct().withColumn("_known", F.lit(True))
    restrict = [(c, col) for c, col in _children(table) if (c, col) not in SET_NULL_REFERENCES]
    judged = wanted.join(known, key, "left")
    for i, (child, column) in enumerate(restrict):
        refs = t.table(child).groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias(f"_r{i}"))
        judged = judged.join(refs, key, "left")
    total = reduce(lambda a, b: a + b, [F.coalesce(f"_r{i}", F.lit(0)) for i in range(len(restrict))], F.lit(0))
    report = judged.select(
        key, F.when(F.col("_known").isNull(), "absent").when(total > 0, "blocked").otherwise("deleted")
        .alias("outcome"), total.cast("bigint").alias("references"))
    gone = report.where(F.col("outcome") == "deleted").select(key)
    out = {table: t.table(table).join(gone, key, "left_anti")}
    for child, column in _children(table):
        if (child, column) in SET_NULL_REFERENCES:
            df = t.table(child)
            cleared = gone.select(F.col(key).alias(column), F.lit(True).alias("_gone"))
            out[child] = df.join(cleared, column, "left").withColumn(
                column, F.when(F.col("_gone"), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column))
            ).select(*df.columns)
    return out, report
