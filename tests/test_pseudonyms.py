"""The analysts' copy keeps all rows, has no personal data, and gives each person one key. The secrets are made up for the test."""

import hmac

import pytest

from reelmetrics.sources.pseudonyms import IDS, PEOPLE, PERSONAL, pseudonymize_tables
from reelmetrics.sources.schema import MODELS, RENTER_BATCH
from reelmetrics.sources.tables import Tables


def test_copy_of_all_tables(spark, folder_odd, scratch):
    t = Tables(spark, folder_odd)
    output = f"{scratch}/copy"
    rentals = pseudonymize_tables(t, secret="s" * 70, output=output)
    key = lambda person, n: None if n is None else hmac.digest(b"s" * 70, f"{person} {n}".encode(), "sha256").hex()
    expected = [(r.rental_id, r.inventory_id, key("customer", r.customer_id), key("staff", r.staff_id)) for r in t.table("rental").collect()]
    order = lambda rows: sorted(map(str, rows))
    assert order((r.rental_id, r.inventory_id, r.customer_key, r.staff_key) for r in rentals.collect()) == order(expected)
    for name in {*MODELS, RENTER_BATCH.name}:
        source, copied = spark.read.parquet(t.path(name)), spark.read.parquet(f"{output}/{name}.parquet")
        assert copied.count() == source.count(), name
        left_out = {*IDS, *(PERSONAL if name in PEOPLE else ())}
        assert not left_out & set(copied.columns)
        assert {c for c in source.columns if c not in left_out} <= set(copied.columns), name


def test_an_empty_secret_is_refused(spark, folder_small):
    with pytest.raises(ValueError):
        pseudonymize_tables(spark, folder_small, secret="")
