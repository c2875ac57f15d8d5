"""Word jobs and reports: occurrences, daily and hourly counts, stop words, top words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.text import tokenize
from murmuration.functions.time import DAY_FORMAT, parse_created_at, render
from murmuration.operators import words as W
from murmuration.operators.decode import good_tweets
from murmuration.operators.filters import DEFAULT_LANGUAGES, DEFAULT_TERMS, tracked
from murmuration.plans.tweets import DECODED_TWEETS_SQL, decoded_feed, tweets
from murmuration.schemas import POSITION
from murmuration.sources.feed import dedupe_positions
from murmuration.sources.tables import read_table

DEFAULT_TREND_TERMS = ("coronavirus", "vaccine", "lockdown", "masks")
WORD_COUNT_VIEW = "vw_twitter_word_count"


def explode_words(spark: SparkSession, tables_dir: str, period: str = "day") -> DataFrame:
    return W.explode_words(tweets(spark, tables_dir, "created_at", "text"), period)


def word_counts(spark: SparkSession, tables_dir: str, period: str = "day") -> DataFrame:
    """Counts over every decodable tweet, whatever its language, term or author."""
    return W.count_words(explode_words(spark, tables_dir, period))


def word_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(spark, tables_dir, "day")


def word_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(spark, tables_dir, "hour")


def count_tracked_words(texts: DataFrame, terms=DEFAULT_TERMS, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Words per UTC day of the tracked-term tweets in the tracked languages among ``texts``."""
    return W.count_words(W.explode_words(texts.filter(tracked(F.col("lang"), F.col("text"), terms, languages)), "day"))


def tracked_word_counts(spark: SparkSession, tables_dir: str, terms=DEFAULT_TERMS, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """The word-count job's table computed in one batch."""
    return count_tracked_words(tweets(spark, tables_dir, "created_at", "text", "lang"), terms, languages)


def hashtag_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of each hashtag the tweets carry, beside the count of the same plain word.

    Tags and words of a tweet are counted in one pass over the feed.
    """
    text = lambda tag: F.try_variant_get(tag, "$.text", "variant")
    named = F.filter("tweet.entities.hashtags", lambda tag: F.schema_of_variant(text(tag)) == "STRING")
    tags = F.filter(F.transform(named, lambda tag: F.lower(F.try_variant_get(tag, "$.text", "string"))), lambda t: t != "")
    rows = good_tweets(decoded_feed(spark, tables_dir)).select(
        *POSITION, "tweet.created_at", F.col("tweet.text").alias("text"), tags.alias("tags")
    )
    none = F.array().cast("array<string>")
    label = lambda terms, is_tag: F.transform(
        F.coalesce(terms, none), lambda t: F.struct(t.alias("hashtag"), F.lit(is_tag).alias("is_tag"))
    )
    terms = dedupe_positions(rows).select(
        render(parse_created_at(F.col("created_at")), DAY_FORMAT).alias("date"),
        F.inline(F.concat(label(F.col("tags"), True), label(tokenize(F.col("text")), False))),
    )
    counts = terms.where("date IS NOT NULL").groupBy("date", "hashtag").agg(
        F.count_if("is_tag").alias("count"), F.count_if(~F.col("is_tag")).alias("word_count")
    )
    return counts.where("count > 0")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.remove_stop_words(word_counts_daily(spark, tables_dir), read_table(spark, tables_dir, "stop_words"))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_totals(word_counts_daily(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return W.top_words(word_totals(spark, tables_dir), k)


def term_trend(spark: SparkSession, tables_dir: str, terms: Iterable[str] = DEFAULT_TREND_TERMS,
               period: str = "day") -> DataFrame:
    return W.term_trend(word_counts(spark, tables_dir, period), terms)


def register_word_count_view(stored_counts: DataFrame, name: str = WORD_COUNT_VIEW) -> DataFrame:
    """The stored daily counts as a report view, ``count`` named ``wordcount``."""
    view = stored_counts.withColumnRenamed("count", "wordcount")
    view.createOrReplaceTempView(name)
    return view


def top_words_from_view(spark: SparkSession, stop_words: DataFrame, k: int = 20, view: str = WORD_COUNT_VIEW) -> DataFrame:
    """Top words over all days from the word-count view, stop words dropped after counting."""
    counts = spark.table(view).withColumnRenamed("wordcount", "count")
    kept = W.remove_stop_words(counts, stop_words)
    return W.top_words(W.word_totals(kept), k)


def top_words_report(spark: SparkSession, tables_dir: str, k: int = 20, stored_counts: DataFrame | None = None) -> DataFrame:
    """Top words over all days from ``stored_counts``, the table a word-count job keeps (``KeyedTable.read()``).

    Without one, the same counts are computed from the landed feed.
    """
    register_word_count_view(stored_counts if stored_counts is not None else tracked_word_counts(spark, tables_dir))
    return top_words_from_view(spark, read_table(spark, tables_dir, "stop_words"), k)


def top_words_per_day(spark: SparkSession, tables_dir: str, k: int = 20, stored_counts: DataFrame | None = None) -> DataFrame:
    """Top words of each day; ``stored_counts`` as in ``top_words_report``."""
    counts = stored_counts if stored_counts is not None else tracked_word_counts(spark, tables_dir)
    return W.top_words_per_day(W.remove_stop_words(counts, read_table(spark, tables_dir, "stop_words")), k)


def rising_words_report(spark: SparkSession, tables_dir: str, k: int = 20, days: int = 7, stored_counts: DataFrame | None = None) -> DataFrame:
    """The words of each day whose use grew most against the week before; ``stored_counts`` as in ``top_words_report``."""
    register_word_count_view(stored_counts if stored_counts is not None else tracked_word_counts(spark, tables_dir))
    counts = spark.table(WORD_COUNT_VIEW).withColumnRenamed("wordcount", "count")
    return W.rising_words(W.remove_stop_words(counts, read_table(spark, tables_dir, "stop_words")), k, days)


# Reference SQL (DuckDB dialect) for tests; see DECODED_TWEETS_SQL.
_WORDS_CTE = """,
words AS (
  SELECT topic, "partition", "offset", lang, tokens,
         strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
         strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour,
         unnest(tokens) AS word, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS word_index
  FROM tw WHERE ts IS NOT NULL AND tokens IS NOT NULL),
daily AS (SELECT date, word, count(*) AS count FROM words GROUP BY ALL),
tracked_daily AS (SELECT date, word, count(*) AS count FROM words
                  WHERE lang = 'en' AND list_contains(tokens, 'coronavirus') GROUP BY ALL),
stop AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words)
"""

EXPLODE_WORDS_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """
SELECT topic, "partition", "offset", word_index, date, word FROM words
"""

WORD_COUNTS_DAILY_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + "SELECT * FROM daily"

WORD_COUNTS_HOURLY_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """
SELECT hour AS date, word, count(*) AS count FROM words GROUP BY ALL
"""

HASHTAG_COUNTS_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """,
items AS (
  SELECT strftime(tw.ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
         unnest(CAST(json_extract(c.value, '$.payload.entities.hashtags') AS JSON[])) AS item
  FROM tw JOIN classified c USING (topic, "partition", "offset") WHERE tw.ts IS NOT NULL),
tags AS (
  SELECT date, lower(json_extract_string(item, '$.text')) AS hashtag, count(*) AS count FROM items
  WHERE json_type(item, '$.text') = 'VARCHAR' AND json_extract_string(item, '$.text') <> '' GROUP BY ALL)
SELECT t.date, t.hashtag, t.count, coalesce(d.count, 0) AS word_count
FROM tags t LEFT JOIN daily d ON d.date = t.date AND d.word = t.hashtag
"""

REMOVE_STOP_WORDS_SQL =DECODED_TWEETS_SQL + _WORDS_CTE + """
SELECT * FROM daily WHERE word NOT IN (SELECT word FROM stop)
"""

WORD_TOTALS_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """
SELECT word, CAST(sum(count) AS BIGINT) AS overallWordCount FROM daily GROUP BY word
"""

TOP_WORDS_SQL = WORD_TOTALS_SQL + " ORDER BY overallWordCount DESC, word LIMIT 20"

TOP_WORDS_REPORT_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """
SELECT word, CAST(sum(count) AS BIGINT) AS overallWordCount FROM tracked_daily
WHERE word NOT IN (SELECT word FROM stop) GROUP BY word ORDER BY overallWordCount DESC, word LIMIT 20
"""

TOP_WORDS_PER_DAY_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """
SELECT date, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY count DESC, word) AS rank
  FROM tracked_daily WHERE word NOT IN (SELECT word FROM stop)) WHERE rank <= 20
"""

RISING_WORDS_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """,
used AS (SELECT CAST(date AS DATE) AS day, word, count FROM tracked_daily WHERE word NOT IN (SELECT word FROM stop)),
totals AS (SELECT day, sum(count) AS total FROM used GROUP BY day),
days AS (SELECT a.day, a.total, (SELECT sum(b.total) FROM totals b WHERE b.day BETWEEN a.day - 7 AND a.day - 1) AS earlier FROM totals a),
grown AS (
  SELECT u.day, u.word, u.count, d.total, d.earlier,
         coalesce((SELECT sum(p.count) FROM used p WHERE p.word = u.word AND p.day BETWEEN u.day - 7 AND u.day - 1), 0) AS previous
  FROM used u JOIN days d USING (day) WHERE d.earlier > 0)
SELECT strftime(day, '%Y-%m-%d') AS date, CAST(rank AS INTEGER) AS rank, word, count, CAST(previous AS BIGINT) AS previousCount,
       count / total AS share, previous / earlier AS previousShare FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count * earlier - previous * total DESC, word) AS rank FROM grown) WHERE rank <= 20
"""

TERM_TREND_SQL = DECODED_TWEETS_SQL + _WORDS_CTE + """
SELECT d.date, t.term, CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT date FROM daily) d
JOIN (SELECT unnest(['coronavirus', 'vaccine', 'lockdown', 'masks']) AS term) t ON true
LEFT JOIN daily c ON c.date = d.date AND c.word = t.term
"""
