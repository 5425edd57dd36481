"""Declared model of the rental tables: column types, nullability, keys, references and domains.

The raw files enforce none of these rules; they drive typed loading, the
constraint audit, the ingest quarantine and the cascading key jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()
BIN = T.BinaryType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableModel:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]


def _address() -> tuple[Column, ...]:
    return (
        Column("address_id", LONG),
        Column("address", STR),
        Column("address2", STR, True),
        Column("district", STR),
        Column("city_id", LONG),
        Column("city", STR),
        Column("country_id", LONG),
        Column("country", STR),
        Column("postal_code", STR, True),
        Column("phone", STR),
    )


# Allowed film ratings and special features (the declared ENUM and SET domains).
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
SPECIAL_FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")
# Change-feed operations: insert, update, delete.
CHANGE_OPS = ("I", "U", "D")

# Declared column defaults used when a column is absent from an input file.
FILM_DEFAULTS = {
    "rental_duration": 3,
    "rental_rate": "4.99",
    "replacement_cost": "19.99",
    "rating": "G",
}
RENTER_DEFAULTS = {"active": True}

MODELS: dict[str, TableModel] = {
    m.name: m
    for m in (
        TableModel(
            "rental",
            (
                Column("rental_id", LONG),
                Column("rental_date", TS_NTZ),
                Column("inventory_id", LONG),
                Column("customer_id", LONG),
                Column("return_date", TS_NTZ, True),
                Column("staff_id", LONG),
                Column("last_update", TS),
            ),
            primary_key=("rental_id",),
            unique_keys=(("rental_date", "inventory_id", "customer_id"),),
            references=(
                Reference("inventory_id", "inventory", "inventory_id"),
                Reference("customer_id", "renter", "customer_id"),
                Reference("staff_id", "staff", "staff_id"),
            ),
        ),
        TableModel(
            "payment",
            (
                Column("payment_id", LONG),
                Column("customer_id", LONG),
                Column("staff_id", LONG),
                Column("rental_id", LONG, True),
                Column("amount", T.DecimalType(5, 2)),
                Column("payment_date", TS_NTZ),
                Column("last_update", TS, True),
            ),
            primary_key=("payment_id",),
            references=(
                Reference("customer_id", "renter", "customer_id"),
                Reference("staff_id", "staff", "staff_id"),
                Reference("rental_id", "rental", "rental_id"),
            ),
        ),
        TableModel(
            "film_change",
            (
                Column("seq", LONG),
                Column("op", STR),
                Column("old_film_id", LONG, True),
                Column("film_id", LONG, True),
                Column("title", STR, True),
                Column("description", STR, True),
                Column("changed_at", TS_NTZ),
            ),
        ),
        TableModel(
            "film",
            (
                Column("film_id", LONG),
                Column("title", STR),
                Column("description", STR, True),
                Column("release_year", INT, True),
                Column("language_id", LONG),
                Column("original_language_id", LONG, True),
                Column("rental_duration", INT),
                Column("rental_rate", T.DecimalType(4, 2)),
                Column("length", INT, True),
                Column("replacement_cost", T.DecimalType(5, 2)),
                Column("rating", STR, True),
                Column("special_features", T.ArrayType(STR), True),
                Column("last_update", TS),
            ),
            primary_key=("film_id",),
            defaults=FILM_DEFAULTS,
        ),
        TableModel(
            "category",
            (Column("category_id", LONG), Column("name", STR), Column("last_update", TS)),
            primary_key=("category_id",),
        ),
        TableModel(
            "film_category",
            (Column("film_id", LONG), Column("category_id", LONG), Column("last_update", TS)),
            primary_key=("film_id", "category_id"),
            references=(
                Reference("film_id", "film", "film_id"),
                Reference("category_id", "category", "category_id"),
            ),
        ),
        TableModel(
            "actor",
            (
                Column("actor_id", LONG),
                Column("first_name", STR),
                Column("last_name", STR),
                Column("last_update", TS),
            ),
            primary_key=("actor_id",),
        ),
        TableModel(
            "film_actor",
            (Column("actor_id", LONG), Column("film_id", LONG), Column("last_update", TS)),
            primary_key=("actor_id", "film_id"),
            references=(
                Reference("actor_id", "actor", "actor_id"),
                Reference("film_id", "film", "film_id"),
            ),
        ),
        TableModel(
            "inventory",
            (
                Column("inventory_id", LONG),
                Column("film_id", LONG),
                Column("store_id", LONG),
                Column("last_update", TS),
            ),
            primary_key=("inventory_id",),
            references=(
                Reference("film_id", "film", "film_id"),
                Reference("store_id", "store", "store_id"),
            ),
        ),
        TableModel(
            "renter",
            (
                Column("customer_id", LONG),
                Column("store_id", LONG),
                Column("first_name", STR),
                Column("last_name", STR),
                Column("email", STR, True),
                *_address(),
                Column("active", BOOL),
                Column("create_date", TS_NTZ),
                Column("last_update", TS, True),
            ),
            primary_key=("customer_id",),
            references=(Reference("store_id", "store", "store_id"),),
            defaults=RENTER_DEFAULTS,
        ),
        TableModel(
            "staff",
            (
                Column("staff_id", LONG),
                Column("first_name", STR),
                Column("last_name", STR),
                *_address(),
                Column("picture", BIN, True),
                Column("email", STR, True),
                Column("store_id", LONG),
                Column("active", BOOL),
                Column("username", STR),
                Column("password", STR, True),
                Column("last_update", TS),
            ),
            primary_key=("staff_id",),
            references=(Reference("store_id", "store", "store_id"),),
        ),
        TableModel(
            "store",
            (
                Column("store_id", LONG),
                Column("manager_staff_id", LONG),
                *_address(),
                Column("last_update", TS),
            ),
            primary_key=("store_id",),
            unique_keys=(("manager_staff_id",),),
            references=(Reference("manager_staff_id", "staff", "staff_id"),),
        ),
    )
}

TABLE_NAMES = tuple(MODELS)

# Customer rows that the stores sent in after the extract, to be merged into renter.
RENTER_BATCH = TableModel(
    "renter_batch",
    (
        Column("line_id", LONG),
        Column("customer_id", LONG, True),
        *(c for c in MODELS["renter"].columns if c.name not in ("customer_id", "last_update")),
        Column("entered_at", TS),
    ),
    primary_key=("line_id",),
    defaults=RENTER_DEFAULTS,
)

# Tables whose size is fixed by the business (a chain's stores, staff and
# genres), so broadcasting them is safe at any data volume.
FIXED_TABLES = ("store", "staff", "category")
