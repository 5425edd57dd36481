"""Join paths shared by many jobs, each aggregated as early as its key allows.

Facts are reduced to one row per join key before they meet a dimension, so a
popular copy, film or customer never turns into one oversized join task, and
the dimension joins run on data the size of the dimension.

* sales: distinct payments tied to a distinct rental (payment ⋈ rental).
* genre: a film's category names (film_category ⋈ category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.exprs import days_kept
from reelmetrics.sources.tables import Tables


def sales(t: Tables) -> DataFrame:
    """One row per paid rental: the rental's columns plus ``payments`` and ``paid``."""
    return t.rentals_paid.where(F.col("payments").isNotNull())


def sales_by_copy(t: Tables) -> DataFrame:
    """Per inventory_id: payment count and revenue of the rentals of that copy."""
    return sales(t).groupBy("inventory_id").agg(
        F.sum("payments").alias("transactions"), F.sum("paid").alias("revenue")
    )


def sales_by_film(t: Tables) -> DataFrame:
    """Per film_id of an existing copy: payment count and revenue."""
    copies = t.table("inventory").select("inventory_id", "film_id")
    return (
        sales_by_copy(t).join(copies, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
    )


def sales_by_store(t: Tables) -> DataFrame:
    """Per store owning the rented copy: payment count and revenue."""
    copies = t.table("inventory").select("inventory_id", "store_id")
    return (
        sales_by_copy(t).join(copies, "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
    )


def rentals_by_copy(t: Tables) -> DataFrame:
    """Per inventory_id: number of distinct rentals."""
    return t.rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))


def rentals_by_film(t: Tables) -> DataFrame:
    """Per film_id of an existing copy: number of distinct rentals."""
    copies = t.table("inventory").select("inventory_id", "film_id")
    return (
        rentals_by_copy(t).join(copies, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


def film_genres(t: Tables) -> DataFrame:
    """Distinct (film_id, category name) pairs; names as stored, so two category
    ids with one name are one category."""
    cats = t.dim("category").select("category_id", F.col("name").alias("category"))
    # Partition on film_id before removing repeated names: a film has only a
    # few categories, and the film-keyed joins that follow reuse the layout.
    return (
        t.table("film_category").select("film_id", "category_id").join(cats, "category_id")
        .select("film_id", "category").repartition("film_id").dropDuplicates(["film_id", "category"])
    )


def first_genre(t: Tables) -> DataFrame:
    """(film_id, category): the smallest category name of each categorised film."""
    return film_genres(t).groupBy("film_id").agg(F.min("category").alias("category"))


def copy_durations(t: Tables) -> DataFrame:
    """Per existing copy: its film, store and the film's allowed rental days."""
    films = t.table("film").select("film_id", "rental_duration")
    return t.table("inventory").select("inventory_id", "film_id", "store_id").join(films, "film_id")


def returns_by_copy(t: Tables) -> DataFrame:
    """Distinct returned rentals counted per (inventory_id, days kept).

    Days kept take few values, so this is at most a few dozen rows per copy:
    the lateness jobs join copies and films to it instead of to every rental.
    """
    return (
        t.rentals_where(F.col("return_date").isNotNull())
        .groupBy("inventory_id", days_kept().alias("days"))
        .agg(F.count(F.lit(1)).alias("returned"))
    )


def returns_with_duration(t: Tables) -> DataFrame:
    """``returns_by_copy`` with the copy's film, store, duration and a late flag.

    Copies or films that are missing keep NULL film columns and are never late.
    """
    return (
        returns_by_copy(t).join(copy_durations(t), "inventory_id", "left")
        .withColumn("late", F.coalesce(F.col("days") > F.col("rental_duration"), F.lit(False)))
    )
