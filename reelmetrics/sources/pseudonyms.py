"""A copy of all tables for outside analysts, without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.session import run_concurrently
from reelmetrics.sources.schema import MODELS, RENTER_BATCH
from reelmetrics.sources.snapshots import job_folder
from reelmetrics.sources.tables import Tables, as_tables

#: Tables about people, and their columns that the copy leaves out.
PEOPLE = ("renter", "renter_batch", "staff")
PERSONAL = ("first_name", "last_name", "email", "address_id", "address", "address2", "postal_code", "phone", "picture", "username", "password")
#: Columns that hold a person's id, with the kind of person and the name of the column that replaces them.
IDS = {"customer_id": ("customer", "customer_key"), "staff_id": ("staff", "staff_key"), "manager_staff_id": ("staff", "manager_staff_key")}


def stand_in_key(person: str, identifier: Column, secret: str) -> Column:
    """HMAC-SHA-256 of an id under the secret, as 64 hex digits; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{person} "), identifier.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def without_people(df: DataFrame, name: str, secret: str) -> DataFrame:
    """One table's rows with keys in place of people's ids and without personal columns."""
    columns = [c for c in df.columns if not (name in PEOPLE and c in PERSONAL)]
    return df.select(*(stand_in_key(IDS[c][0], F.col(c), secret).alias(IDS[c][1]) if c in IDS else F.col(c) for c in columns))


def pseudonymize_tables(source: Tables | SparkSession, folder: str | None = None, *, secret: str, output: str | None = None) -> DataFrame:
    """Write all tables without personal data and return the copy of ``rental``.

    Customers and staff get text keys, the same in all tables and in every run
    with the same ``secret``. Without the secret no key can be traced to an id,
    also not by trying all ids. The secret must not be empty; it is part of the job's
    query plans, so keep the cluster's logs from the analysts too. All rows stay, repeated ones
    included. ``output`` is a new folder; by default a fresh one under the checkpoint folder.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone work out the ids")
    t = as_tables(source, folder)
    output = output or job_folder(t.spark, "pseudonymized")

    def write(name: str) -> None:
        df = t.all_renter_lines if name == RENTER_BATCH.name else t.table(name)
        without_people(df, name, secret).write.parquet(f"{output}/{name}.parquet")

    run_concurrently([lambda name=name: write(name) for name in dict.fromkeys((*MODELS, RENTER_BATCH.name))])
    return t.spark.read.parquet(f"{output}/rental.parquet")
