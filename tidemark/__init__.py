"""tidemark: real-time order and event analytics on Apache Spark.

Plain functions from DataFrame to DataFrame that work on tables and, where
noted, on Structured Streaming inputs: daily sales KPIs, top-N leaderboards,
enrichment from polled dimension tables, order/payment interval joins,
event-time windows with late-data routing, keyed running totals and windowed
word counts, plus the parsers, sources and sinks that make them into jobs.
"""

__version__ = "0.1.0"
