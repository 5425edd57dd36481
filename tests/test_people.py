"""Customer versions, repeated registrations, households and the merge of the stores' lines. All people are made up."""

import datetime as dt

from reelmetrics.operators import maintenance
from reelmetrics.sources.schema import RENTER_BATCH
from reelmetrics.sources.tables import Tables
from tests.fixtures import renter

T1 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def line(line_id, customer_id, **details):
    row = {**renter(customer_id or 1), **details, "line_id": line_id, "customer_id": customer_id, "entered_at": T1 + dt.timedelta(hours=line_id)}
    row["address_id"] = details.get("address_id", customer_id or 1)
    return row


def tables(spark, renters, lines):
    frame = lambda rows, model: spark.createDataFrame([tuple(r.get(c) for c in model.column_names) for r in rows], model.schema)
    from reelmetrics.sources.schema import MODELS
    return Tables.from_frames(spark, {"renter": frame(renters, MODELS["renter"]), "renter_batch": frame(lines, RENTER_BATCH).repartition(3)})


def test_merge_gives_no_id_twice_and_adds_nobody_again(spark, scratch):
    renters = [renter(1), renter(3, email="a@x.org")]
    lines = [line(1, 4, last_name="UNKNOWN"), line(2, None, last_name="NEW", email="n@x.org"), line(3, None, email=" A@X.ORG "),
             line(4, None, last_name="new", email="N@x.org"), line(5, None, last_name="NOMAIL"), line(6, None, last_name="NOMAIL"), line(7, 3, last_name="ROE", email="a@x.org")]
    out = maintenance.merge_renter_batch(tables(spark, renters, lines), output=scratch).collect()
    assert sorted((r.customer_id, r.last_name) for r in out) == [(1, "LEE"), (3, "ROE"), (5, "NEW"), (6, "NOMAIL"), (7, "NOMAIL")]
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/unknown_lines.parquet").collect()] == [1]
