"""Approximate word statistics in memory that does not grow with the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items the sketch keeps. With 10,000 of them a count is off by well under 0.1% of all words.
DEFAULT_COUNTERS = 10_000


def heavy_hitters(words: DataFrame, k: int = 20, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """The ``k`` most frequent words with estimated counts.

    Spark's frequent-items sketch keeps at most ``counters`` words per task and
    merges the tasks' sketches, so memory does not grow with the vocabulary.
    """
    found = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(counters)})").alias("top"))
    rows = found.select(F.explode("top").alias("w")).select(F.col("w.item").alias("word"), F.col("w.count").cast("bigint").alias("approx_count"))
    return rows.orderBy(F.desc("approx_count"), F.asc("word"))


def distinct_words_per_period(words: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per ``date``, merged across tasks."""
    return words.groupBy("date").agg(
        F.approx_count_distinct("word", rsd=relative_error).cast("bigint").alias("approx_distinct")
    )
