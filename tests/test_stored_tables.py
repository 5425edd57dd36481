"""Text extracts, old versions, batches and monthly parts: nothing is lost, rewritten or deleted without need."""

import datetime as dt
import os

from reelmetrics.operators.rental_facts import rental_facts
from reelmetrics.sources.deltas import DeltaTable
from reelmetrics.sources.monthly import parts_index
from reelmetrics.sources.schema import MODELS
from reelmetrics.sources.snapshots import Versions, committed_versions
from reelmetrics.sources.text_extracts import load_text_extracts, write_text_table
from tests.fixtures import T0, category, copy, film, film_category, frame, payment, rental, tables

#: Made-up texts that a careless format would change.
TEXTS = [None, "", " ", "\t", "a\nb\r\nc", "\\", "\\n", "\\\\N", "\\N", '"', '"a,b"', " é ", "null", "x\0y", "#", "\\t\t", "  ", "\u2028", "a" * 70_000]


def test_text_tables_lose_nothing(spark, scratch):
    features = [None, [], [""], ["a,b", None], ["Trailers", "Commentaries"]]
    rows = [{**film(k), "title": x, "description": TEXTS[-k], "special_features": features[k % 5],
             "last_update": T0 + dt.timedelta(microseconds=k)} for k, x in enumerate(TEXTS)]
    films = frame(spark, "film", rows)
    write_text_table(films, f"{scratch}/texts/film")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        report = load_text_extracts(spark, f"{scratch}/texts", f"{scratch}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    loaded = spark.read.parquet(f"{scratch}/out/film.parquet")
    assert [tuple(r) for r in report] == [("film", len(rows), 0)] and loaded.schema == films.schema
    assert loaded.exceptAll(films).isEmpty() and films.exceptAll(loaded).isEmpty()


def test_unreadable_rows_are_set_aside_and_absent_columns_filled(spark, scratch):
    values = [("1", "4.99", "3"), ("x", "4.99", "3"), ("2", "4.999", "3"), ("3", "", "3"), ("4", None, "3"), ("5", "1.00", "3.5")]
    write_text_table(spark.createDataFrame(values, "film_id string, rental_rate string, length string"), f"{scratch}/texts/film")
    with open(f"{scratch}/texts/film/part-short.csv", "w") as file:
        file.write("film_id\trental_rate\tlength\n6\t1.00\n7\t1.00\t3\t4\n8\t1.00\t9\n")
    load_text_extracts(spark, f"{scratch}/texts", f"{scratch}/out")
    loaded = spark.read.parquet(f"{scratch}/out/film.parquet").orderBy("film_id").collect()
    assert [(r.film_id, r.rental_rate and str(r.rental_rate), r.rating, str(r.replacement_cost)) for r in loaded] == [
        (1, "4.99", "G", "19.99"), (4, None, "G", "19.99"), (8, "1.00", "G", "19.99")]
    rejected = spark.read.parquet(f"{scratch}/out/rejected/film.parquet").collect()
    assert sorted(r.errors[0] for r in rejected) == ["film_id", "length", "line", "line", "rental_rate", "rental_rate"]


def test_only_own_old_versions_are_deleted(spark, scratch):
    Versions(spark, scratch).write(spark.range(5))
    versions = Versions(spark, scratch)
    assert [versions.write(spark.range(n)) for n in (6, 7, 8)] == [1, 2, 3]
    assert versions.expire(keep=2) == [1] and versions.expire(keep=2) == []
    assert committed_versions(spark, scratch) == [0, 2, 3] and versions.read(3).count() == 8
    assert not os.path.exists(f"{scratch}/v={1:012d}")
    assert versions.expire(keep=0) == [2] and versions.read(3).count() == 8


def test_batches_add_up_in_any_order_and_write_little(spark, scratch):
    schema = MODELS["rental"].schema
    day = lambda k: dt.datetime(2025, 1, k)
    batch = lambda *rows: frame(spark, "rental", [rental(i, 1, 1, day(1), back) for i, back in rows])
    table = DeltaTable(spark, scratch, schema, "rental_id")
    state = lambda: {r.rental_id: r.return_date for r in table.read().collect()}
    assert state() == {}
    first, second = batch((1, None), (2, None)), batch((2, day(3)), (3, None))
    assert table.add(second, 2) and table.add(first, 1) and not table.add(first, 2)
    want = {1: None, 2: day(3), 3: None}
    assert state() == want and table.unmerged() == 2
    table.merge()
    assert state() == want and table.unmerged() == 1 and not table.add(first, 1)
    assert table.add(batch((3, day(4))), 3) and state() == {**want, 3: day(4)}
    # A stop while writing leaves a folder without its marker, which nobody reads.
    first.write.parquet(f"{scratch}/batches/{4:020d}/stopped")
    os.remove(f"{scratch}/batches/{4:020d}/stopped/_SUCCESS")
    assert state() == {**want, 3: day(4)} and table.add(batch((4, None)), 4) and len(state()) == 4
    table.merge()
    assert len(state()) == 4 and table.unmerged() == 1


def test_only_changed_months_are_written(spark, scratch):
    rows = dict(film=[film(1, duration=3)], inventory=[copy(1, 1)], category=[category(1, "b"), category(2, "a")], film_category=[film_category(1, 1), film_category(1, 2)])
    rentals = [rental(1, 1, 5, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 6, 1)), rental(2, 9, 5, dt.datetime(2025, 2, 1))]
    out = {r.rental_id: r for r in rental_facts(tables(spark, rental=rentals + rentals, **rows), output=scratch).collect()}
    assert (out[1].month, out[1].days_late, out[1].categories, str(out[1].amount_paid)) == ("2025-01", 2, ["a", "b"], "0.00")
    assert (out[2].film_id, out[2].categories, out[2].days_late) == (None, [], None)
    more = tables(spark, rental=rentals, payment=[payment(1, 5, 2, "3.00", dt.datetime(2025, 3, 1))], **rows)
    for _ in range(2):
        assert {r.rental_id: r.payments for r in rental_facts(more, output=scratch).collect()} == {1: 0, 2: 1}
        assert {r.part: r.version for r in parts_index(spark, scratch).collect()} == {"2025-01": 1, "2025-02": 2}
    fewer = tables(spark, rental=rentals[:1], **rows)
    assert rental_facts(fewer, output=scratch).count() == 1


def test_counting_stored_rows_reads_only_the_columns_it_needs(spark, scratch, capsys):
    table = DeltaTable(spark, scratch, MODELS["rental"].schema, "rental_id")
    for batch in (1, 2):
        table.add(frame(spark, "rental", [rental(1, 1, 1, T0), rental(batch + 1, 1, 1, T0)]), batch)
    counted = table.read().selectExpr("count(*) AS n", "count_if(return_date IS NULL) AS open")
    assert counted.first().n == 3
    counted.explain()
    plan = capsys.readouterr().out
    assert "return_date" in plan and "staff_id" not in plan and "last_update" not in plan
