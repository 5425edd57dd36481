"""Long re-key chains, large ratios, clock changes, upserts and shared folders."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmetrics.functions.components import connected_components
from reelmetrics.functions.exprs import ntz_as_utc, pct
from reelmetrics.operators.maintenance import upsert_rows
from reelmetrics.session import ensure_checkpoint_dir


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 1000)] + [(5000, 4000), (4000, 4500), (7, 7), (9000, 9000), (None, 3)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(1001)}, 4000: 4000, 4500: 4000, 5000: 4000}


def test_share_of_large_amounts_is_exact(spark):
    row = spark.sql("SELECT 60000000000000.00BD part, 90000000000000.00BD whole").select(
        pct("part", "whole", 2, 2, 2, 7).alias("a"), pct(F.lit(1), F.lit(800), 2, precision=7).alias("b")).first()
    assert (row.a, row.b) == (Decimal("66.67"), Decimal("0.13"))


def test_wall_clock_on_a_clock_change_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00' t").select(ntz_as_utc("t").cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp()


def test_upsert_stamps_changes_only_and_keeps_absent_columns(spark):
    current = spark.sql("SELECT * FROM VALUES (1L, 'a', 'x', CAST(NULL AS timestamp)), (2L, 'b', 'y', NULL), (3L, 'c', 'z', NULL) t(id, name, city, last_update)")
    incoming = spark.sql("SELECT * FROM VALUES (1L, 'a'), (2L, 'new'), (9L, 'added'), (NULL, 'numbered') t(id, name)")
    out = {r.id: (r.name, r.city, r.last_update is not None) for r in upsert_rows(current, incoming, "id", dt.datetime(2026, 1, 1)).collect()}
    assert out == {1: ("a", "x", False), 2: ("new", "y", True), 3: ("c", "z", False), 4: ("numbered", None, True), 9: ("added", None, True)}


def test_cluster_without_shared_folder_is_refused():
    conf = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))
