"""SQL over the live sub-order feed, as if it were a table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import combine, parsing
from tidemark.plans.feeds import PARSE_SUB_ORDERS_SQL
from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import runner

#: New and repeat business of each city.
CITY_BUSINESS = """
SELECT city_id, is_new_order, COUNT(*) AS sub_order_count, SUM(quantity) AS quantity, SUM(price * quantity) AS gmv
FROM sub_orders GROUP BY city_id, is_new_order
"""


def start_feed_sql(feed: DataFrame, query: str, table: str, checkpoint: str, output_mode: str = "complete",
                   trigger: dict | None = None):
    """Runs ``query`` over the table ``sub_orders`` and writes its result to ``table`` after every micro-batch.

    A line sent again is one row, however late it comes: the state store keeps the line ids.
    ``complete`` suits queries that aggregate and writes the whole result each time;
    ``append`` suits the others and writes new rows only.
    """
    orders = parsing.parse_sub_orders(feed)
    result = combine.sql_over_streams(feed.sparkSession, query, sub_orders=orders)
    return runner.start_batches(result, lambda df, batch_id: runner.write_batch(df, table, batch_id), checkpoint, trigger,
                                output_mode)


def current_result(spark: SparkSession, table: str) -> DataFrame:
    """The newest whole result that a query with output mode ``complete`` has written."""
    files = runner.read_batches(spark, table).inputFiles()
    newest = max(int(re.findall(rf"/{runner.BATCH}=(\d+)/", f)[-1]) for f in files)
    return spark.read.parquet(runner.batch_path(table, newest))


def live_feed_sql(spark: SparkSession, base: str, query: str = CITY_BUSINESS) -> DataFrame:
    """Streams the landed feed through ``query`` until caught up and returns the result."""
    run = run_folder(spark, "live_feed_sql")
    runner.run_available(start_feed_sql(stream_table(spark, base, "suborder_feed"), query, f"{run}/result",
                                        f"{run}/checkpoint"))
    return current_result(spark, f"{run}/result")


# DuckDB statement of the same result.
LIVE_FEED_SQL_SQL = f"""
SELECT city_id, is_new_order, CAST(count(*) AS BIGINT) AS sub_order_count, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(price * quantity) AS BIGINT) AS gmv
FROM ({PARSE_SUB_ORDERS_SQL}) GROUP BY 1, 2
"""
