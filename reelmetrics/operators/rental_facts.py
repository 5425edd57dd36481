"""One clean, wide row per rental, stored by month, so that analyses need not join the raw tables again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.exprs import days_kept, money, month_key
from reelmetrics.plans.paths import film_genres
from reelmetrics.sources import monthly, snapshots
from reelmetrics.sources.tables import Tables, as_tables


def joined_rentals(t: Tables) -> DataFrame:
    """Every distinct rental with its film, store, customer, lateness and payments.

    A missing copy, film, customer or staff member leaves NULLs. Films are
    joined to copies before the copies meet the rentals.
    """
    genres = film_genres(t).groupBy("film_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    films = t.table("film").select("film_id", "title", "rating", "rental_rate", "rental_duration")
    copies = t.table("inventory").select("inventory_id", "film_id", "store_id").join(films, "film_id", "left").join(genres, "film_id", "left")
    people = t.table("renter").select("customer_id", F.col("store_id").alias("home_store_id"), "country")
    staff = t.dim("staff").select("staff_id", F.col("store_id").alias("staff_store_id"))
    rows = t.rentals_paid
    rows = rows.join(copies, "inventory_id", "left").join(people, "customer_id", "left").join(staff, "staff_id", "left")
    over = days_kept() - F.col("rental_duration")
    return rows.select(
        "rental_id", "rental_date", "return_date", month_key("rental_date").alias("month"), "customer_id", "home_store_id", "country",
        "inventory_id", "store_id", "film_id", "title", "rating", "rental_rate",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), "staff_id", "staff_store_id",
        F.when(over < 0, 0).otherwise(over).cast("int").alias("days_late"), F.coalesce("payments", F.lit(0)).alias("payments"),
        money(F.coalesce("paid", F.lit(0))).alias("amount_paid"))


def rental_facts(source: Tables | SparkSession, folder: str | None = None, output: str | None = None) -> DataFrame:
    """The table of joined rentals, stored by month under ``output``.

    Run again with the same ``output``, it writes only the months in which
    anything changed: a late return, a payment, a film's category.
    """
    t = as_tables(source, folder)
    root = output or snapshots.job_folder(t.spark, "rental_facts")
    rows = joined_rentals(t)
    monthly.write_changed_parts(rows, root, "month")
    return monthly.read_parts(t.spark, root, rows, "month")
