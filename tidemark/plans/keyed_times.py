"""Late-data monitoring over the two keyed-time feeds.

Lines ``<6-digit key>,<13-digit epoch ms>`` arrive on feeds a and b. Both
feeds are merged before the watermark is taken, so the watermark a row sees is
a prefix maximum over all earlier lines in arrival (``line_id``) order. Rows
are classified against 3-second windows, a 10-second out-of-order bound and 3
seconds of allowed lateness; window summaries, revisions, too-late archives
and pair averages are derived from that one classified table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import late_average_message
from tidemark.functions.time import MICROS_PER_HOUR, format_millis, tumble_start, utc8_day_start
from tidemark.operators import lateness, parsing, sequences
from tidemark.operators.aggregates import window_summary
from tidemark.sources.tables import read_table

WINDOW_MS = 3000
DELAY_MS = 10_000
LATENESS_MS = 3000


def classified_keyed_times(spark: SparkSession, base: str) -> DataFrame:
    """Parsed keyed-time rows of both feeds with watermark, window and lateness status."""
    feed = read_table(spark, base, "keyed_time_feed")
    return lateness.classify_lateness(parsing.parse_keyed_times(feed), "t_time", "line_id", WINDOW_MS, DELAY_MS,
                                      LATENESS_MS, width=sequences.block_width(feed, "line_id"))


def keyed_times_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Each parsed row with the watermark before it, its window and on_time / late / too_late."""
    return classified_keyed_times(spark, base).select(
        "line_id", "feed", "t_id", "t_time", "watermark_ms",
        F.timestamp_millis("window_start_ms").alias("window_start"), "status")


def keyed_times_watermark_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC arrival hour: rows, rows behind the watermark and the worst lag behind the largest earlier time."""
    rows = classified_keyed_times(spark, base)
    behind_ms = F.greatest(F.col("watermark_ms") + F.lit(DELAY_MS) - F.col("t_time"), F.lit(0))
    return (rows.groupBy(tumble_start("arrival_ts", MICROS_PER_HOUR).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("t_time") < F.col("watermark_ms"), 1)).alias("behind_rows"),
                 F.max(behind_ms).cast("bigint").alias("max_behind_ms")))


def lateness_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Daily line counts per feed by outcome: rejected, on time, late and too late."""
    feed = read_table(spark, base, "keyed_time_feed")
    rejected = feed.filter(~parsing.keyed_line_ok()).select("feed", "arrival_ts", F.lit("rejected").alias("status"))
    statuses = classified_keyed_times(spark, base).select("feed", "arrival_ts", "status").unionByName(rejected)

    def n(status):
        return F.count(F.when(F.col("status") == status, 1)).alias(status)
    return (statuses.groupBy("feed", utc8_day_start("arrival_ts").alias("day_start"))
            .agg(F.count(F.lit(1)).alias("lines"), n("rejected"), n(lateness.ON_TIME), n(lateness.LATE),
                 n(lateness.TOO_LATE)))


def formatted_window_summary(rows: DataFrame) -> DataFrame:
    s = window_summary(rows, "t_id", "t_time", WINDOW_MS)
    return s.select("t_id", "n", format_millis("earliest_ms").alias("earliest"),
                    format_millis("latest_ms").alias("latest"),
                    format_millis("window_start_ms").alias("window_start"),
                    format_millis("window_end_ms").alias("window_end"))


def keyed_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, earliest and latest per key and 3-second window over all parsed rows."""
    return formatted_window_summary(parsing.parse_keyed_times(read_table(spark, base, "keyed_time_feed")))


def late_data_monitor_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Window summaries over on-time and late rows, as if every window finally closed."""
    rows = classified_keyed_times(spark, base).filter(F.col("status").isin(lateness.ON_TIME, lateness.LATE))
    return formatted_window_summary(rows)


def keyed_window_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every report a window issues: on-time rows first, then one revision per late row."""
    revs = lateness.window_revisions(classified_keyed_times(spark, base))
    return revs.select("t_id", F.timestamp_millis("window_start_ms").alias("window_start"), "revision", "n",
                       "earliest_ms", "latest_ms")


def too_late_rows(classified: DataFrame) -> DataFrame:
    """Too-late rows as ``t_id|t_time`` archive lines."""
    return (classified.filter(F.col("status") == lateness.TOO_LATE)
            .select("line_id", "t_id", "t_time",
                    F.concat(F.col("t_id"), F.lit("|"), F.col("t_time").cast("string")).alias("line")))


def late_data_monitor_too_late_archive(spark: SparkSession, base: str) -> DataFrame:
    """The archive lines of too-late rows (``tidemark.streaming.jobs.start_late_data_monitor`` writes them)."""
    return too_late_rows(classified_keyed_times(spark, base))


def late_averages(too_late: DataFrame, width: int | None = None) -> DataFrame:
    """Integer mean time of each successive pair of a key's too-late rows, with its message."""
    pairs = sequences.pair_averages(too_late, "t_id", "t_time", "line_id", width=width)
    return pairs.withColumn("message", late_average_message("t_id", "average_ms"))


def late_data_monitor_late_averages(spark: SparkSession, base: str) -> DataFrame:
    """Integer mean time of each successive pair of a key's too-late rows, as a message."""
    width = sequences.block_width(read_table(spark, base, "keyed_time_feed"), "line_id")
    return late_averages(too_late_rows(classified_keyed_times(spark, base)), width)


def keyed_pair_averages(spark: SparkSession, base: str) -> DataFrame:
    """Integer mean time of each successive pair of rows per key over all parsed rows."""
    feed = read_table(spark, base, "keyed_time_feed")
    return sequences.pair_averages(parsing.parse_keyed_times(feed), "t_id", "t_time", "line_id",
                                   width=sequences.block_width(feed, "line_id"))


# DuckDB statements of the same results.
_PARSED_SQL = """
SELECT line_id, feed, arrival_ts, substr(value, 1, 6) AS t_id, CAST(substr(value, 8, 13) AS BIGINT) AS t_time
FROM keyed_time_feed WHERE regexp_full_match(value, '[0-9]{6},[0-9]{13}')
"""

CLASSIFIED_SQL = f"""
WITH p AS ({_PARSED_SQL}),
w AS (SELECT *, greatest(coalesce(max(t_time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS watermark_ms,
        t_time - t_time % 3000 AS window_start_ms FROM p)
SELECT *, CASE WHEN watermark_ms < window_start_ms + 2999 THEN 'on_time'
               WHEN watermark_ms < window_start_ms + 5999 THEN 'late' ELSE 'too_late' END AS status FROM w
"""

KEYED_TIMES_LATENESS_SQL = f"""
SELECT line_id, feed, t_id, t_time, watermark_ms, make_timestamp(window_start_ms * 1000) AS window_start, status
FROM ({CLASSIFIED_SQL})
"""

KEYED_TIMES_WATERMARK_AUDIT_SQL = f"""
SELECT make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 3600000000) AS hour_start, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE t_time < watermark_ms) AS BIGINT) AS behind_rows,
  CAST(max(greatest(watermark_ms + 10000 - t_time, 0)) AS BIGINT) AS max_behind_ms
FROM ({CLASSIFIED_SQL}) GROUP BY 1
"""

LATENESS_BY_FEED_SQL = f"""
WITH s AS (SELECT feed, arrival_ts, status FROM ({CLASSIFIED_SQL})
           UNION ALL SELECT feed, arrival_ts, 'rejected' FROM keyed_time_feed
           WHERE NOT coalesce(regexp_full_match(value, '[0-9]{{6}},[0-9]{{13}}'), false))
SELECT feed, make_timestamp(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) + 28800000000) % 86400000000) + 86400000000) % 86400000000) AS day_start,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE status = 'on_time') AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE status = 'late') AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE status = 'too_late') AS BIGINT) AS too_late
FROM s GROUP BY 1, 2
"""


def _summary_sql(source: str) -> str:
    fmt = "strftime(make_timestamp(({x}) * 1000), '%Y-%m-%d %H:%M:%S')"
    return f"""
SELECT t_id, CAST(count(*) AS BIGINT) AS n, {fmt.format(x='min(t_time)')} AS earliest, {fmt.format(x='max(t_time)')} AS latest,
  {fmt.format(x='t_time - t_time % 3000')} AS window_start, {fmt.format(x='t_time - t_time % 3000 + 3000')} AS window_end
FROM ({source}) GROUP BY t_id, t_time - t_time % 3000
"""


KEYED_WINDOW_SUMMARY_SQL = _summary_sql(_PARSED_SQL)
LATE_DATA_MONITOR_SUMMARIES_SQL = _summary_sql(f"SELECT * FROM ({CLASSIFIED_SQL}) WHERE status <> 'too_late'")

KEYED_WINDOW_REVISIONS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
o AS (SELECT t_id, window_start_ms, count(*) AS n0, min(t_time) AS mn0, max(t_time) AS mx0 FROM c WHERE status = 'on_time' GROUP BY 1, 2),
l AS (SELECT t_id, window_start_ms, row_number() OVER w AS revision, min(t_time) OVER w AS mn1, max(t_time) OVER w AS mx1
      FROM c WHERE status = 'late' WINDOW w AS (PARTITION BY t_id, window_start_ms ORDER BY line_id ROWS UNBOUNDED PRECEDING))
SELECT t_id, make_timestamp(window_start_ms * 1000) AS window_start, 0 AS revision, CAST(n0 AS BIGINT) AS n, mn0 AS earliest_ms, mx0 AS latest_ms FROM o
UNION ALL
SELECT l.t_id, make_timestamp(l.window_start_ms * 1000), CAST(l.revision AS INTEGER), CAST(coalesce(o.n0, 0) + l.revision AS BIGINT),
  least(coalesce(o.mn0, l.mn1), l.mn1), greatest(coalesce(o.mx0, l.mx1), l.mx1)
FROM l LEFT JOIN o USING (t_id, window_start_ms)
"""


def _pairs_sql(source: str) -> str:
    return f"""
WITH r AS (SELECT t_id, t_time, row_number() OVER (PARTITION BY t_id ORDER BY line_id) AS rn FROM ({source}))
SELECT t_id, CAST((rn + 1) // 2 AS BIGINT) AS pair_no, CAST(floor(sum(t_time) / 2) AS BIGINT) AS average_ms
FROM r GROUP BY t_id, (rn + 1) // 2 HAVING count(*) = 2
"""


KEYED_PAIR_AVERAGES_SQL = _pairs_sql(_PARSED_SQL)

LATE_DATA_MONITOR_LATE_AVERAGES_SQL = f"""
SELECT *, 'id: ' || t_id || '|average_timestamp: ' || CAST(average_ms AS VARCHAR) AS message
FROM ({_pairs_sql(f"SELECT * FROM ({CLASSIFIED_SQL}) WHERE status = 'too_late'")})
"""

LATE_DATA_MONITOR_TOO_LATE_ARCHIVE_SQL = f"""
SELECT line_id, t_id, t_time, t_id || '|' || CAST(t_time AS VARCHAR) AS line FROM ({CLASSIFIED_SQL}) WHERE status = 'too_late'
"""
