"""Change-feed jobs against a one-change-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import os
import random

from reelmetrics.operators import maintenance
from tests.compare import duck
from tests.fixtures import T0, copy, film, film_category, tables


def replay(films, changes):
    """Apply distinct changes in seq order, one by one."""
    state = {f["film_id"]: (f["title"], f["description"]) for f in films}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        op, old, new = c["op"], c["old_film_id"], c["film_id"]
        if op == "I" and new is not None and new not in state:
            state[new] = (c["title"], c["description"])
        elif op == "U" and old is not None and new is not None and old in state and (new == old or new not in state):
            del state[old]
            state[new] = (c["title"], c["description"])
        elif op == "D" and old is not None:
            state.pop(old, None)
    return sorted((k, v[0], v[1]) for k, v in state.items())


def change(seq, op, old, new, title=None, desc=None):
    return dict(seq=seq, op=op, old_film_id=old, film_id=new, title=title, description=desc,
                changed_at=dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq))


def random_feed(seed: int, n_films=12, n_changes=80):
    rnd = random.Random(seed)
    films = [film(i, title=f"T{i}", desc=None if i % 4 == 0 else f"D{i}") for i in range(1, n_films + 1)]
    keys = list(range(1, n_films + 8))
    changes = []
    for seq in range(1, n_changes + 1):
        op = rnd.choice("IUUUDU")
        a, b = rnd.choice(keys), rnd.choice(keys)
        desc = None if rnd.random() < 0.2 else f"d{seq}"
        if op == "I":
            changes.append(change(seq, "I", None, b, f"t{seq}", desc))
        elif op == "U":
            changes.append(change(seq, "U", a, a if rnd.random() < 0.6 else b, f"t{seq}", desc))
        else:
            changes.append(change(seq, "D", a, None))
    # Replays: exact copies of some changes, and the feed out of order.
    changes += [dict(c) for c in rnd.sample(changes, 8)]
    rnd.shuffle(changes)
    return films, changes


def test_sync_matches_replay_on_random_feeds(spark):
    for seed in range(4):
        films, changes = random_feed(seed)
        t = tables(spark, film=films, film_change=changes)
        got = sorted(tuple(r) for r in maintenance.film_text_sync(t).collect())
        assert got == replay(films, changes), seed


def test_sync_rules_one_by_one(spark):
    films = [film(1, "A", desc="a"), film(2, "B", desc="b")]
    changes = [
        change(1, "I", None, 1, "X", "x"),      # key present: ignored
        change(2, "U", 1, 2, "Y", "y"),         # re-key onto a key in use: ignored
        change(3, "U", 2, 2, "B2", None),       # update may set description to NULL
        change(4, "U", 1, 5, "A5", "a5"),       # re-key to a free key
        change(5, "D", 9, None),                # delete of an absent key: nothing
        change(6, "U", 1, 1, "Z", "z"),         # key 1 is gone: ignored
        change(7, "I", None, 1, "N", "n"),      # key 1 is free again
        change(3, "U", 2, 2, "B2", None),       # replayed change
    ]
    t = tables(spark, film=films, film_change=changes)
    got = sorted(tuple(r) for r in maintenance.film_text_sync(t).collect())
    assert got == [(1, "N", "n"), (2, "B2", None), (5, "A5", "a5")]


def test_sync_on_sample_tables(spark, folder_mid):
    con = duck(folder_mid)
    films = [dict(film_id=a, title=b, description=c) for a, b, c in
             con.execute("SELECT film_id, title, description FROM film").fetchall()]
    cols = ["seq", "op", "old_film_id", "film_id", "title", "description"]
    changes = [dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM film_change").fetchall()]
    got = sorted(tuple(r) for r in maintenance.film_text_sync(spark, folder_mid).collect())
    assert got == replay(films, changes)


def test_merge_keeps_columns_and_defaults(spark):
    films = [film(1, "A", rate="0.99", duration=7, rating="R")]
    changes = [change(1, "U", 1, 4, "A4", "a4"), change(2, "I", None, 9, "New", None)]
    t = tables(spark, film=films, film_change=changes)
    rows = {r.film_id: r for r in maintenance.merge_film_changes(t).collect()}
    assert set(rows) == {4, 9}
    assert (rows[4].rental_rate, rows[4].rental_duration, rows[4].rating, rows[4].title) == (
        film(1, rate="0.99")["rental_rate"], 7, "R", "A4")
    assert (rows[9].rental_duration, str(rows[9].rental_rate), str(rows[9].replacement_cost), rows[9].rating) == (
        3, "4.99", "19.99", "G")
    assert rows[9].last_update.replace(tzinfo=None) == dt.datetime(2025, 1, 1, 0, 2)


def test_cascade_rejects_collisions_and_counts_rows(spark, scratch):
    films = [film(1), film(2), film(3)]
    changes = [change(1, "U", 1, 10), change(2, "U", 10, 2),  # onto a key in use: rejected
               change(3, "U", 10, 11), change(4, "U", 3, 3, "same key, not a re-key")]
    inv = [copy(1, 1), copy(2, 1), copy(3, 2)]
    fc = [film_category(1, 1), film_category(2, 1)]
    t = tables(spark, film=films, film_change=changes, inventory=inv, film_category=fc)
    report = {r.seq: (r.accepted, r.inventory_rows, r.film_category_rows)
              for r in maintenance.cascade_film_rekeys(t, output=scratch).collect()}
    assert report == {1: (True, 2, 1), 2: (False, 0, 0), 3: (True, 2, 1)}
    new_inv = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "inventory.parquet"))
                     .select("inventory_id", "film_id").collect())
    assert new_inv == [(1, 11), (2, 11), (3, 2)]
    new_films = sorted(r.film_id for r in spark.read.parquet(os.path.join(scratch, "film.parquet")).collect())
    assert new_films == [2, 3, 11]


def test_deletes_are_blocked_by_references(spark):
    t = tables(spark, film=[film(1), film(2)], inventory=[copy(1, 1)],
               film_change=[change(1, "D", 1, None), change(2, "D", 2, None), change(3, "D", 7, None),
                            change(4, "D", 2, None)])
    got = {r.seq: (r.outcome, r.inventory_refs) for r in maintenance.apply_film_deletes(t).collect()}
    assert got == {1: ("blocked", 1), 2: ("deleted", 0), 3: ("absent", 0), 4: ("deleted", 0)}


def test_purge_detaches_payments_of_invalid_rentals(spark, scratch):
    from tests.fixtures import payment, rental
    d = dt.datetime
    bad = rental(1, 1, 1, d(2025, 1, 5), d(2025, 1, 4))
    t = tables(spark, rental=[bad, dict(bad), rental(2, 1, 1, d(2025, 1, 5), d(2025, 1, 6))],
               payment=[payment(1, 1, 1, "1.00", d(2025, 1, 5)), payment(1, 1, 1, "1.00", d(2025, 1, 5)),
                        payment(2, 1, 2, "2.00", d(2025, 1, 5)), payment(3, 1, 99, "3.00", d(2025, 1, 5))])
    got = [tuple(r) for r in maintenance.purge_invalid_rentals(t, output=scratch).collect()]
    assert [(p, o) for p, _, _, o in got] == [(1, 1)]
    kept = sorted(r.rental_id for r in spark.read.parquet(os.path.join(scratch, "rental.parquet")).collect())
    assert kept == [2]
    pays = {r.payment_id: r.rental_id for r in spark.read.parquet(os.path.join(scratch, "payment.parquet")).collect()}
    assert pays == {1: None, 2: 2, 3: 99}


def test_upsert_numbers_new_rows_and_moves_last_update_on_change(spark):
    from tests.fixtures import frame, renter
    current = frame(spark, "renter", [renter(1, email="a@x"), renter(5, email="b@x")])
    incoming = frame(spark, "renter", [renter(1, email="a@x"), renter(5, email="new@x"),
                                       {**renter(0, email="c@x"), "customer_id": None},
                                       {**renter(0, email="d@x"), "customer_id": None}])
    stamp = dt.datetime(2026, 1, 1, 6, 0)
    out = {r.customer_id: r for r in maintenance.upsert_renters(current, incoming, as_of=stamp).collect()}
    assert sorted(out) == [1, 5, 6, 7]
    assert out[1].last_update.replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert out[5].email == "new@x" and out[5].last_update.replace(tzinfo=None) == stamp
    assert {out[6].email, out[7].email} == {"c@x", "d@x"}


def test_generic_cascade_renames_parent_and_children(spark):
    from tests.fixtures import payment, rental, renter
    d = dt.datetime
    t = tables(spark, renter=[renter(1), renter(2)], rental=[rental(1, 1, 1, d(2025, 1, 1))],
               payment=[payment(1, 1, 1, "1.00", d(2025, 1, 1))])
    mapping = spark.createDataFrame([(1, 10), (2, 1), (7, 8)], "old long, new long")
    out, rejected = maintenance.cascade_key_updates(t, "renter", mapping)
    assert sorted(r.customer_id for r in out["renter"].collect()) == [2, 10]
    assert [r.customer_id for r in out["rental"].collect()] == [10]
    assert [r.customer_id for r in out["payment"].collect()] == [10]
    assert {(r.old, r.reason) for r in rejected.collect()} == {(2, "key in use"), (7, "unknown key")}


def test_generic_delete_blocks_and_clears(spark):
    from tests.fixtures import payment, rental
    d = dt.datetime
    t = tables(spark, rental=[rental(1, 1, 1, d(2025, 1, 1)), rental(2, 1, 1, d(2025, 1, 2))],
               payment=[payment(1, 1, 1, "1.00", d(2025, 1, 1))], inventory=[copy(1, 1)], film=[film(1)])
    keys = spark.createDataFrame([(1,), (9,)], "rental_id long")
    out, report = maintenance.apply_deletes(t, "rental", keys)
    assert {r.rental_id: r.outcome for r in report.collect()} == {1: "deleted", 9: "absent"}
    assert [r.rental_id for r in out["payment"].collect()] == [None]
    films = spark.createDataFrame([(1,)], "film_id long")
    _, report = maintenance.apply_deletes(t, "film", films)
    assert [(r.outcome, r.references) for r in report.collect()] == [("blocked", 1)]


def test_conform_casts_lists_failures_and_fills_defaults(spark):
    from reelmetrics.sources.conform import conform_table
    # Made-up text extract of two film rows; the second has a bad number.
    raw = spark.createDataFrame([("1", "A", "1", "0.99", "Trailers,Commentaries"), ("2", "B", "x", None, "")],
                                "film_id string, title string, language_id string, rental_rate string, "
                                "special_features string")
    stamp = dt.datetime(2026, 1, 1)
    rows = {r.film_id: r for r in conform_table(raw, "film", as_of=stamp).collect()}
    assert rows[1].special_features == ["Trailers", "Commentaries"] and rows[2].special_features == []
    assert str(rows[1].rental_rate) == "0.99" and rows[2].rental_rate is None
    assert rows[2].errors == ["language_id"] and rows[1].errors == []
    assert (rows[1].rental_duration, rows[1].rating, str(rows[1].replacement_cost)) == (3, "G", "19.99")


def replay_full(films, changes):
    """As ``replay``, also keeping each key's start key and last applied change time."""
    state = {f["film_id"]: (f["film_id"], f["title"], f["description"], None) for f in films}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        op, old, new = c["op"], c["old_film_id"], c["film_id"]
        if op == "I" and new is not None and new not in state:
            state[new] = (None, c["title"], c["description"], c["changed_at"])
        elif op == "U" and old is not None and new is not None and old in state and (new == old or new not in state):
            origin = state.pop(old)[0]
            state[new] = (origin, c["title"], c["description"], c["changed_at"])
        elif op == "D" and old is not None:
            state.pop(old, None)
    return sorted((k,) + v for k, v in state.items())


def hot_key_feed(seed: int, n_own=300):
    # Key 1 has hundreds of its own changes; a few re-keys move it to 20 and back.
    rnd = random.Random(seed)
    films = [film(i, title=f"T{i}", desc=f"D{i}") for i in (1, 2, 3)]
    changes, seq = [], 0
    for step in range(n_own):
        seq += 1
        key = 1 if rnd.random() < 0.8 else 20
        op = rnd.choice("IUUD")
        if op == "I":
            changes.append(change(seq, "I", None, key, f"t{seq}", f"d{seq}"))
        elif op == "U":
            changes.append(change(seq, "U", key, key, f"t{seq}", f"d{seq}"))
        else:
            changes.append(change(seq, "D", key, None))
        if step % 97 == 50:
            seq += 1
            a, b = rnd.choice([(1, 20), (20, 1), (2, 1), (20, 3)])
            changes.append(change(seq, "U", a, b, f"r{seq}", f"m{seq}"))
    rnd.shuffle(changes)
    return films, changes


def test_linked_keys_keep_origin_and_time_and_replay_few_rows(spark):
    from reelmetrics.plans import changes as plan
    for seed in range(3):
        films, feed = hot_key_feed(seed)
        t = tables(spark, film=films, film_change=feed)
        start = t.table("film").select("film_id", "title", "description")
        got = sorted(tuple(r) for r in plan.apply_changes(start, t.table("film_change")).collect())
        assert got == replay_full(films, feed), seed
        ops = plan.keyed_ops(plan.distinct_changes(t.table("film_change")))
        comp = plan.components(plan.rekey_edges(ops))
        tagged = plan.component_changes(ops.drop("k"), comp)
        kept = plan.compress_local_changes(tagged).count()
        rekeys = sum(1 for c in feed if c["op"] == "U" and c["old_film_id"] != c["film_id"])
        assert kept <= rekeys + 3 * 2 * (rekeys + 1) < len(feed) // 4, (kept, rekeys, len(feed))


def test_random_feeds_keep_origin_and_time(spark):
    from reelmetrics.plans import changes as plan
    for seed in range(4, 8):
        films, feed = random_feed(seed, n_changes=120)
        t = tables(spark, film=films, film_change=feed)
        start = t.table("film").select("film_id", "title", "description")
        got = sorted(tuple(r) for r in plan.apply_changes(start, t.table("film_change")).collect())
        assert got == replay_full(films, feed), seed


def test_last_line_of_a_customer_counts(spark):
    lines = [(1, 7, "old"), (3, 7, "new"), (2, 7, "mid"), (3, 7, "new"), (4, None, "a"), (4, None, "a"), (5, None, "b")]
    batch = spark.createDataFrame(lines, "line_id long, customer_id long, last_name string")
    out = sorted((r.customer_id or 0, r.last_name) for r in maintenance.latest_lines(batch).collect())
    assert out == [(0, "a"), (0, "b"), (7, "new")]
