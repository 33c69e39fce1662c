"""Buyers over time: worked examples and estimates against exact counts."""

from __future__ import annotations

import datetime
import os

import pytest

from tests.conftest import data_dir, duck_views
from tidemark.operators import reach
from tidemark.plans import buyers


@pytest.mark.parametrize("folder", [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), f))])
def test_reach_comes_near_exact_counts(spark, folder):
    base = os.path.join(data_dir(), folder)
    exact = {(r[0], r[1]): r[2:] for r in duck_views(base).execute(buyers.EXACT_BUYER_REACH_SQL).fetchall()}
    got = {(r.day_start.replace(tzinfo=None), r.site_id): (r.buyers_day, r.buyers_week)
           for r in buyers.site_buyer_reach(spark, base).collect()}
    assert got.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, n in zip(got[key], counts):
            assert abs(estimate - n) <= (2 if n < 20 else 0.1 * n)


def test_spans_count_nobody_twice(spark):
    day = datetime.date(2025, 3, 1)
    rows = [("x", day, 1), ("x", day, 2), ("y", day, 1), ("x", day + datetime.timedelta(2), 1), ("x", day + datetime.timedelta(9), 3)]
    stored = reach.summarise(spark.createDataFrame(rows, "site string, day date, who long"), ["site"], "day", "who")
    by_site = reach.distinct_up_to(stored, ["site"], "day", {"n": 1, "week": 7}).collect()
    assert sorted((r.site, r.day.day, r.n, r.week) for r in by_site) == [("x", 1, 2, 2), ("x", 3, 1, 2), ("x", 10, 1, 1), ("y", 1, 1, 1)]
    assert sorted((r.day.day, r.n) for r in reach.distinct_up_to(stored, [], "day", {"n": 3}).collect()) == [(1, 2), (3, 2), (10, 1)]
