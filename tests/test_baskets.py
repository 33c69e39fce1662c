"""Worked examples for sessions and baskets."""

from __future__ import annotations

import datetime
import json

from tidemark.plans import baskets

START = datetime.datetime(2025, 3, 3, 10, 0)


def test_sessions_split_after_more_than_30_minutes(spark, tmp_path):
    gaps = [0, 1800, 3600, 5401]  # exactly 30 minutes twice, then one second more; events are made up for the test
    rows = [(i, START + datetime.timedelta(seconds=s), json.dumps({"userID": "u", "eventType": k, "productID": p}))
            for i, (s, k, p) in enumerate(zip(gaps, ["browse", "CART", None, "buy"], [1, 2, 1, 3]))]
    spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, value string").write.parquet(f"{tmp_path}/user_event_feed.parquet")
    found = sorted(baskets.user_sessions(spark, str(tmp_path)).collect(), key=lambda r: r.session_start)
    assert [(r.events, r.products, r.carted, r.bought) for r in found] == [(3, 2, True, False), (1, 1, False, True)]
