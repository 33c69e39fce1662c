"""Word counts over free-text lines: tokens, windowed counts, top words,
milestone reports and a counted text export.

Tokens are maximal runs of ASCII letters, digits and underscore, case kept;
each token takes its line's arrival time, and windows are 2 minutes aligned
to the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import tumble_start
from tidemark.operators import aggregates, parsing, ranking, sequences
from tidemark.plans.feeds import TOKENIZE_LINES_SQL
from tidemark.session import run_folder
from tidemark.sources import files
from tidemark.sources.tables import read_table

WINDOW_SECONDS = 120
MILESTONE_EVERY = 10


def _timed_tokens(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "text_lines")
    return parsing.tokenize(lines, keep=["line_id", "arrival_ts"]).withColumn(
        "window_start", tumble_start("arrival_ts", WINDOW_SECONDS * 1_000_000))


def windowed_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word per 2-minute arrival window."""
    tokens = parsing.tokenize(read_table(spark, base, "text_lines"), keep=["line_id", "arrival_ts"])
    return aggregates.windowed_word_count(tokens, "arrival_ts", WINDOW_SECONDS)


def top_words_per_window(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each window, ties by binary word order."""
    counts = windowed_word_count(spark, base)
    ranked = ranking.top_n_per_group(counts, ["window_start"], [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select("window_start", "rank", "word", "n")


def top_k_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words over all lines."""
    tokens = parsing.tokenize(read_table(spark, base, "text_lines"))
    return ranking.top_k_frequent(tokens, "word", k)


def milestone_reports(counts: DataFrame, every: int = MILESTONE_EVERY) -> DataFrame:
    """Early reports at every ``every``-th occurrence plus one final report per window and word.

    With a count that never resets, the early reports of a window and word
    are exactly the multiples of ``every`` up to its total, whatever order the
    occurrences came in.
    """
    early = counts.select("window_start", "word",
                          F.explode(F.sequence(F.lit(every).cast("bigint"),
                                               F.greatest(F.col("n"), F.lit(every)).cast("bigint"),
                                               F.lit(every).cast("bigint"))).alias("m"), "n")
    early = early.filter(F.col("m") <= F.col("n")).select(
        "window_start", "word", F.col("m").alias("n"), F.lit(False).alias("is_final"))
    final = counts.select("window_start", "word", "n", F.lit(True).alias("is_final"))
    return early.unionByName(final)


def word_count_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Per 2-minute window and word: a report at every 10th occurrence and a final total (batch form)."""
    return milestone_reports(windowed_word_count(spark, base))


def word_count_milestones_global(spark: SparkSession, base: str, every: int = MILESTONE_EVERY,
                                 rows_per_block: int = sequences.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Early reports driven by one counter over all words and windows, as a single task issues them.

    Every ``every``-th occurrence overall (line id, then position) reports its
    own window and word with that word's running count there; each window and
    word also gets a final total. Both running counts are two-level scans.
    """
    width = sequences.block_width(read_table(spark, base, "text_lines"), "line_id", rows_per_block)
    tokens = sequences.add_blocks(_timed_tokens(spark, base), "line_id", width=width)
    order = ["line_id", "pos"]
    counted = sequences.keyed_scan(tokens, [], order, F.lit(1), "count", "_global")
    counted = sequences.keyed_scan(counted, ["window_start", "word"], order, F.lit(1), "count", "_own")
    early = (counted.filter(F.pmod(F.col("_global"), F.lit(every)) == 0)
             .select("window_start", "word", F.col("_own").cast("bigint").alias("n"), F.lit(False).alias("is_final")))
    final = (tokens.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
             .select("window_start", "word", "n", F.lit(True).alias("is_final")))
    return early.unionByName(final)


def counted_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Writes every text line into exactly one text file and returns the rows written.

    The count is observed during the write itself, not by a second scan.
    """
    target = target or run_folder(spark, "counted_export")
    written = files.write_text(read_table(spark, base, "text_lines").select("value"), target, files_out=1)
    return spark.createDataFrame([(written,)], "rows_written bigint")


# DuckDB statements of the same results.
TIMED_TOKENS_SQL = f"""
SELECT t.line_id, t.pos, t.word, make_timestamp(epoch_us(l.arrival_ts) - epoch_us(l.arrival_ts) % 120000000) AS window_start
FROM ({TOKENIZE_LINES_SQL}) t JOIN text_lines l USING (line_id)
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT window_start, word, CAST(count(*) AS BIGINT) AS n FROM ({TIMED_TOKENS_SQL}) GROUP BY 1, 2
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
WITH c AS ({WINDOWED_WORD_COUNT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 3
"""

TOP_K_WORDS_SQL = f"""
WITH c AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({TOKENIZE_LINES_SQL}) GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 20
"""

WORD_COUNT_ALERTS_SQL = f"""
WITH c AS ({WINDOWED_WORD_COUNT_SQL})
SELECT window_start, word, CAST(m AS BIGINT) AS n, false AS is_final FROM c, range(10, n + 1, 10) r(m)
UNION ALL
SELECT window_start, word, n, true FROM c
"""

WORD_COUNT_MILESTONES_GLOBAL_SQL = f"""
WITH t AS ({TIMED_TOKENS_SQL}),
g AS (SELECT *, row_number() OVER (ORDER BY line_id, pos) AS g,
        row_number() OVER (PARTITION BY window_start, word ORDER BY line_id, pos) AS own FROM t)
SELECT window_start, word, CAST(own AS BIGINT) AS n, false AS is_final FROM g WHERE g % 10 = 0
UNION ALL
SELECT window_start, word, CAST(count(*) AS BIGINT), true FROM t GROUP BY 1, 2
"""

COUNTED_EXPORT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows_written FROM text_lines"
