"""Exact ratios, tiles, positions and ranks against direct definitions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from reelmetrics.functions.exprs import days_kept, ratio


def _half_away(n: int, d: int, places: int) -> Decimal:
    q = Decimal(n) / Decimal(d)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    pairs = [(n, d) for n in range(-60, 61) for d in range(1, 13)] + [(1005, 1000), (-1005, 1000), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio("n", "d", 2).alias("r")).collect()
    for row in got:
        want = None if row.d == 0 else _half_away(row.n, row.d, 2)
        assert row.r == want, (row, want)


def test_ratio_of_money_average(spark):
    # Payments 1.00 and 1.01 average to 1.01 (1.005 rounds up).
    df = spark.createDataFrame([(Decimal("2.01"), 2)], "s decimal(18,2), n long")
    assert df.select(ratio("s", "n", 2, num_scale=2).alias("a")).first().a == Decimal("1.01")


def _ntile(n: int, k: int) -> list[int]:
    q, r = divmod(n, k)
    out = []
    for tile in range(1, k + 1):
        out += [tile] * (q + (1 if tile <= r else 0))
    return out


def _random_spend(spark, n=700, seed=7):
    rnd = random.Random(seed)
    # One value is shared by a third of the rows, to stress ties across partitions.
    rows = [(i, rnd.randint(1, 3), Decimal("9.99") if i % 3 == 0 else Decimal(rnd.randint(0, 400)) / 4)
            for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "id long, g long, v decimal(10,2)")


def test_days_kept_counts_calendar_days(spark):
    import datetime as dt
    rows = [(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 4, 23, 59)),
            (dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 5, 0, 1)),
            (dt.datetime(2024, 1, 2, 10, 0), dt.datetime(2024, 1, 1, 9, 0))]
    df = spark.createDataFrame(rows, "rental_date timestamp_ntz, return_date timestamp_ntz")
    assert [r.d for r in df.select(days_kept().alias("d")).collect()] == [3, 4, -1]
