"""Taking authors out of everything the jobs have stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.time import HOUR_FORMAT, parse_stored_date, render
from murmuration.operators.filters import DEFAULT_LANGUAGES, DEFAULT_TERMS, tracked
from murmuration.operators.words import explode_words
from murmuration.session import materialized
from murmuration.sinks.keyed_table import KeyedTable


@dataclass
class StoredOutputs:
    """The tables that the word-count and sentiment jobs keep."""

    word_counts: KeyedTable
    detail: KeyedTable
    entities: KeyedTable
    label_counts: KeyedTable


def _with_erased(tweets: DataFrame, authors: DataFrame) -> DataFrame:
    """``tweets`` with ``erased``: true for those written by one of the authors or passed on from one."""
    wanted = authors.select(F.col("user_id").alias("_author")).where("_author IS NOT NULL").distinct()
    sources = wanted.withColumnRenamed("_author", "_source")
    marked = tweets.join(wanted, tweets["user_id"] == wanted["_author"], "left").join(sources, tweets["retweeted_user_id"] == sources["_source"], "left")
    erased = F.col("_author").isNotNull() | F.col("_source").isNotNull()
    return marked.select(*tweets.columns, erased.alias("erased"))


def _correct(table: KeyedTable, counts: DataFrame, affected: DataFrame) -> None:
    """Store the counts of the affected keys anew; a key without a count leaves the table."""
    now = materialized(affected.join(counts, table.key, "left"), "corrected-counts")
    table.upsert(now.where("count > 0"), table.last_batch() + 1)
    table.remove(now.where("count IS NULL OR count = 0"), table.last_batch() + 1)


def erase_authors(tweets: DataFrame, authors: DataFrame, stored: StoredOutputs, terms=DEFAULT_TERMS, languages=DEFAULT_LANGUAGES) -> None:
    """Make the stored outputs what they would be had the authors' tweets never arrived.

    ``authors`` has ``user_id``; ``tweets`` are all landed ones, with position, ``id``,
    ``created_at``, ``text``, ``lang``, ``user_id`` and ``retweeted_user_id``. A tweet that
    passes on one of theirs goes too. Word counts that lose a word are counted again from
    the other tweets instead of being lowered, so an erasure that is repeated, or was cut
    off half way, comes to the same result. Hourly label counts follow the remaining
    detail rows. Stop the streaming jobs before, and start them on a fresh root afterwards:
    their state still counts what is erased here. Rows stay in the older folders of the
    tables, which no read opens after ``KeyedTable.compact()``; delete those to be rid of them.
    """
    marked = materialized(_with_erased(tweets, authors), "marked-tweets")
    admitted = marked.where(tracked(F.col("lang"), F.col("text"), terms, languages))
    lost = explode_words(admitted.where("erased"), "day").select("date", "word").distinct()
    left = explode_words(admitted.where("NOT erased"), "day").join(lost, ["date", "word"], "left_semi")
    _correct(stored.word_counts, left.groupBy("date", "word").agg(F.count("*").alias("count")), lost)

    ids = marked.where("erased AND id IS NOT NULL").select(F.col("id").alias("tweetID")).distinct()
    users = authors.select(F.col("user_id").alias("userID")).where("userID IS NOT NULL").distinct()
    hour = render(parse_stored_date(F.col("date")), HOUR_FORMAT)
    hours = lambda rows: rows.select(hour.alias("date"), "overallSentiment").where("date IS NOT NULL AND overallSentiment IS NOT NULL")
    for table in (stored.detail, stored.entities):
        rows = table.read()
        gone = materialized(rows.join(ids, "tweetID", "left_semi").unionByName(rows.join(users, "userID", "left_semi")), "erased-rows")
        table.remove(gone, table.last_batch() + 1)
    counts = hours(stored.detail.read()).groupBy("date", "overallSentiment").agg(F.count("*").alias("count"))
    stored.label_counts.replace_where(counts, F.lit(True), stored.label_counts.last_batch() + 1)
