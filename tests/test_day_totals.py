"""Running day totals: late lines count, and a refresh reads no earlier line of a recent day."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tests.conftest import sorted_rows
from tests.test_streaming import chunk_stream, sample, scratch, stage
from tidemark.operators import aggregates, parsing
from tidemark.streaming import dashboard, day_totals, runner

DAY = datetime.date(2025, 3, 3)


def days(spark, rows):
    return spark.createDataFrame([(DAY + datetime.timedelta(days=d), k, n) for d, k, n in rows], "day date, k string, n long")


def test_totals_add_up_and_old_days_are_counted_again(spark, scratch):
    batches = [[(0, "a", 1), (0, "b", 2)], [(0, "a", 10), (1, "a", 5)], [(5, "a", 7)], [(0, "a", 100), (5, "b", 1)], [], [(9000, "a", 1), (5, "a", 1)]]
    number, recounted, seen = (DAY - datetime.date(1970, 1, 1)).days, [], []
    want = [{(0, "a"): 1, (0, "b"): 2}, {(0, "a"): 11, (0, "b"): 2, (1, "a"): 5}, {(5, "a"): 7},
            {(0, "a"): 111, (0, "b"): 2, (5, "a"): 7, (5, "b"): 1}, {}, {(5, "a"): 8, (5, "b"): 1, (9000, "a"): 1}]
    for i, rows in enumerate(batches):
        seen += rows

        def recount(condition):
            recounted.append(i)
            return days(spark, seen).filter(condition).groupBy("day", "k").agg(F.sum("n").alias("n"))

        newest = max((number + d for d, _, _ in rows if d < 9000), default=None)
        totals = day_totals.add_changes(days(spark, rows), newest, f"{scratch}/t", i, ["day", "k"], [F.sum("n").alias("n")], recount)
        assert {((r.day - DAY).days, r.k): r.n for r in totals.collect()} == want[i]
    assert recounted == [3]


def test_refreshes_read_no_earlier_lines(spark, scratch, monkeypatch):
    feed = sample(spark, "suborder_feed").filter(F.to_date("arrival_ts") == F.to_date(F.lit("2025-03-04")))
    stage(feed, f"{scratch}/src", 5)

    def add_changes(*args, first=day_totals.add_changes):
        def recount(days):
            raise AssertionError("earlier lines are read again")
        return first(*args[:-1], recount)

    monkeypatch.setattr(day_totals, "add_changes", add_changes)
    (query,) = dashboard.start_site_kpis(chunk_stream(spark, feed, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/cp")
    runner.run_available(query)
    want = aggregates.site_daily_kpis(parsing.parse_sub_orders(feed), ts="arrival_ts")
    got = dashboard.final_site_kpis(spark, f"{scratch}/out").select(*want.columns)
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
