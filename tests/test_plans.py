"""Physical plans: no Python in the analyses, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelmetrics.jobs import ANALYSES
from reelmetrics.plans import paths
from reelmetrics.sources import tables
from reelmetrics.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis_plans_stay_in_the_jvm(spark, folder_small, name):
    plan = _explain(ANALYSES[name](Tables(spark, folder_small)))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_larger_tables_are_joined_in_more_tasks_and_shuffled_once(spark, folder_small, monkeypatch):
    monkeypatch.setattr(tables, "PART_BYTES", 4096)
    t = Tables(spark, folder_small)
    parts = -(-(t.stored_bytes("rental") + t.stored_bytes("payment")) // 4096)
    plan = _explain(paths.sales(t))
    assert parts > 8 and plan.count(f", {parts}), REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in plan


def test_kept_rentals_are_not_joined_or_shuffled_again(spark, folder_small):
    t = Tables(spark, folder_small)
    before = [df.count() for df in (paths.sales(t), t.rentals_where("return_date IS NULL"), t.payments_where("rental_id IS NULL"))]
    t.persist_facts()
    try:
        kept = [paths.sales(t), t.rentals_where("return_date IS NULL"), t.payments_where("rental_id IS NULL")]
        for df in kept:
            above = _explain(df).split("InMemoryRelation")[0]
            assert "InMemoryTableScan" in above and "Exchange" not in above and "Join" not in above
        assert [df.count() for df in kept] == before
    finally:
        t.unpersist_facts()
    assert paths.sales(t).count() == before[0]
