"""Word occurrences and counts per UTC day or hour, stop words and word totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.text import tokenize
from murmuration.functions.time import DAY_FORMAT, HOUR_FORMAT, parse_created_at, render
from murmuration.schemas import POSITION

PERIOD_FORMATS = {"day": DAY_FORMAT, "hour": HOUR_FORMAT}


def explode_words(tweets: DataFrame, period: str = "day") -> DataFrame:
    """One row per token occurrence: position, ``word_index``, ``date``, ``word``.

    ``tweets`` has the position, ``created_at`` and ``text``. A tweet with null
    text or no valid posting time emits nothing. The explode is a narrow,
    per-row generator: no shuffle.
    """
    fmt = PERIOD_FORMATS[period]
    dated = tweets.select(
        *POSITION,
        render(parse_created_at(F.col("created_at")), fmt).alias("date"),
        tokenize(F.col("text")).alias("_tokens"),
    ).filter(F.col("date").isNotNull())
    return dated.select(
        *POSITION,
        F.posexplode("_tokens").alias("word_index", "word"),
        "date",
    ).select(*POSITION, F.col("word_index").cast("int"), "date", "word")


def count_words(words: DataFrame) -> DataFrame:
    """``(date, word, count)`` from word occurrences. The hash aggregate combines
    map-side first, so even the hottest word ships one partial count per task."""
    return words.groupBy("date", "word").agg(F.count(F.lit(1)).alias("count"))


def default_stop_words(spark, language: str = "english") -> DataFrame:
    """Spark ML's built-in stop list for a language, as a ``word`` table."""
    words = StopWordsRemover.loadDefaultStopWords(language)
    return spark.createDataFrame([(w,) for w in words], "word string")


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed of all white space and lower-cased."""
    return stop_words.select(F.lower(F.regexp_replace("word", r"(?U)^\s+|\s+$", "")).alias("word")).distinct()


def remove_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop counts whose word is a stop word, after counting.

    A left-anti join; Spark broadcasts the stop list when its measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    return counts.join(stop_word_set(stop_words), "word", "left_anti").select(*counts.columns)


def word_totals(counts: DataFrame) -> DataFrame:
    """``(word, overallWordCount)`` summed over all days."""
    return counts.groupBy("word").agg(F.sum("count").cast("bigint").alias("overallWordCount"))


def top_words(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest totals, ties by word in byte order (a bounded top-k, no global sort)."""
    return totals.orderBy(F.desc("overallWordCount"), F.asc("word")).limit(k)


def top_words_per_day(counts: DataFrame, k: int = 20) -> DataFrame:
    """Ranks 1..k of each day by count, then word. One window partition per day
    holds only that day's distinct words."""
    w = Window.partitionBy("date").orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int"), "word", "count")
    )


def rising_words(counts: DataFrame, k: int = 20, days: int = 7) -> DataFrame:
    """For each day the ``k`` words whose share of all words grew most against the ``days`` calendar days before it.

    ``counts`` has one row per (date, word). A day without any words in its previous
    period is left out; days missing within the period add nothing. Growth is compared
    exactly: on one day all shares have the same denominators, so the numerators
    ``count * previous total - previous count * total`` decide, then the word.
    """
    rows = counts.withColumn("day", F.unix_date(F.to_date("date")))
    before = Window.partitionBy("word").orderBy("day").rangeBetween(-days, -1)
    rows = rows.withColumn("previousCount", F.coalesce(F.sum("count").over(before), F.lit(0)))
    totals = rows.groupBy("day").agg(F.sum("count").alias("total"))
    later = F.explode(F.sequence(F.col("day") + 1, F.col("day") + days)).alias("day")
    previous = totals.select("total", later).groupBy("day").agg(F.sum("total").alias("previousTotal"))
    exact = lambda c: F.col(c).cast("decimal(18, 0)")
    growth = exact("count") * exact("previousTotal") - exact("previousCount") * exact("total")
    ranked = rows.join(totals, "day").join(previous, "day").where("previousTotal > 0").withColumn("growth", growth)
    place = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("growth"), "word"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k).select(
        "date", "rank", "word", "count", "previousCount",
        (F.col("count") / F.col("total")).alias("share"), (F.col("previousCount") / F.col("previousTotal")).alias("previousShare"),
    )


def term_trend(counts: DataFrame, terms: Iterable[str]) -> DataFrame:
    """``(date, term, count)`` for every counted date and every term, 0 where absent.

    Each distinct date is expanded by exploding the short literal term list, then
    the counts of those terms are joined on ``(date, term)``.
    """
    term_list = sorted({t.lower() for t in terms})
    if not term_list:
        raise ValueError("term_trend needs at least one term")
    dates = counts.select("date").distinct()
    grid = dates.select("date", F.explode(F.array(*[F.lit(t) for t in term_list])).alias("term"))
    hits = counts.filter(F.col("word").isin(term_list)).select(
        "date", F.col("word").alias("term"), "count"
    )
    return grid.join(hits, ["date", "term"], "left").select(
        "date", "term", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
