"""Small rental tables built in memory for hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reelmetrics.sources.schema import MODELS
from reelmetrics.sources.tables import Tables

T0 = dt.datetime(2025, 12, 31, 0, 0, tzinfo=dt.timezone.utc)


def frame(spark, name: str, rows: list[dict]):
    model = MODELS[name]
    full = [tuple(r.get(c) for c in model.column_names) for r in rows]
    return spark.createDataFrame(full, model.schema)


def tables(spark, **rows: list[dict]) -> Tables:
    return Tables.from_frames(spark, {name: frame(spark, name, r) for name, r in rows.items()})


def renter(cid, store=1, first="ANN", last="LEE", email=None, active=True, country="X"):
    # Invented person, made up for the tests.
    return dict(customer_id=cid, store_id=store, first_name=first, last_name=last, email=email,
                address_id=cid, address=f"{cid} Road", district="D", city_id=1, city="C",
                country_id=1, country=country, phone="0", active=active,
                create_date=dt.datetime(2020, 1, 1), last_update=T0)


def film(fid, title=None, rate="2.99", duration=3, rating="PG", length=90, desc="x"):
    return dict(film_id=fid, title=title or f"FILM {fid}", description=desc, release_year=2000,
                language_id=1, rental_duration=duration, rental_rate=Decimal(rate), length=length,
                replacement_cost=Decimal("19.99"), rating=rating, last_update=T0)


def copy(iid, fid, store=1):
    return dict(inventory_id=iid, film_id=fid, store_id=store, last_update=T0)


def rental(rid, iid, cid, out, back=None, staff=1):
    return dict(rental_id=rid, rental_date=out, inventory_id=iid, customer_id=cid, return_date=back,
                staff_id=staff, last_update=T0)


def payment(pid, cid, rid, amount, when, staff=1):
    return dict(payment_id=pid, customer_id=cid, staff_id=staff, rental_id=rid, amount=Decimal(amount),
                payment_date=when, last_update=T0)


def category(cid, name):
    return dict(category_id=cid, name=name, last_update=T0)


def film_category(fid, cid):
    return dict(film_id=fid, category_id=cid, last_update=T0)


def store(sid, manager, city="C", country="X"):
    return dict(store_id=sid, manager_staff_id=manager, address_id=100 + sid, address="A", district="D",
                city_id=sid, city=city, country_id=1, country=country, phone="0", last_update=T0)


def staff(sid, store_id=1, first="SAM", last="ROE"):
    return dict(staff_id=sid, first_name=first, last_name=last, address_id=200 + sid, address="A", district="D",
                city_id=1, city="C", country_id=1, country="X", phone="0", store_id=store_id, active=True,
                username=f"s{sid}", last_update=T0)
