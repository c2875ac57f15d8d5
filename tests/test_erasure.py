"""Erasing authors gives what the jobs would have stored without their tweets."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmuration.operators.words import rising_words
from murmuration.plans.erasure import StoredOutputs, erase_authors
from murmuration.session import scratch_dir
from murmuration.sinks.keyed_table import KeyedTable

POSITION = ["topic", "partition", "offset"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_erased_authors_leave_nothing_behind_and_others_stay(spark):
    day = "2020-09-0{}T10:00:00.000+0000"
    # Made-up tweets: (offset, id, day, text, language, author, retweeted author).
    rows = [
        (1, 11, 1, "coronavirus masks", "en", 5, None), (2, 12, 1, "coronavirus masks masks", "en", 6, None),
        (3, 13, 2, "coronavirus vaccine", "en", 6, 5), (4, 14, 2, "coronavirus news", "en", 7, 6),
        (5, None, 3, "coronavirus only", "en", 5, None), (6, 16, 3, "masks untracked", "en", 5, None), (7, 17, 1, "coronavirus", "en", None, None),
    ]
    tweets = spark.createDataFrame([("tweets", 0, o, i, day.format(d), *rest) for o, i, d, *rest in rows],
                                   "topic string, partition int, offset long, id long, created_at string, text string, lang string, user_id long, retweeted_user_id long")
    counts = [("2020-09-01", "coronavirus", 3), ("2020-09-01", "masks", 3), ("2020-09-02", "coronavirus", 2), ("2020-09-02", "vaccine", 1),
              ("2020-09-02", "news", 1), ("2020-09-03", "coronavirus", 1), ("2020-09-03", "only", 1)]
    detail = [(1, 11, 5, "POSITIVE"), (2, 12, 6, "POSITIVE"), (3, 13, 6, "NEUTRAL"), (4, 14, 7, "NEUTRAL"), (5, 99, 5, "MIXED"), (6, None, None, "MIXED")]
    detail = spark.createDataFrame([("t", 0, o, i, u, label, "2020-09-02T9:00:00Z") for o, i, u, label in detail],
                                   "topic string, partition int, offset long, tweetID long, userID long, overallSentiment string, date string")
    root = scratch_dir(spark, "t-erase")
    stored = StoredOutputs(*(KeyedTable(spark, f"{root}/{name}", key) for name, key in
                             (("words", ["date", "word"]), ("detail", POSITION), ("entities", POSITION), ("labels", ["date", "overallSentiment"]))))
    stored.word_counts.upsert(spark.createDataFrame(counts, "date string, word string, count long"), 0)
    stored.detail.upsert(detail, 0)
    stored.entities.upsert(detail.withColumn("Entity", F.lit("x")), 0)
    stored.label_counts.upsert(spark.createDataFrame([("2020-09-02 09", x, 2) for x in ("POSITIVE", "NEUTRAL", "MIXED")], "date string, overallSentiment string, count long"), 0)

    request = spark.createDataFrame([(5,), (5,), (None,), (1000,)], "user_id long")
    for _ in range(2):  # the second time changes nothing
        erase_authors(tweets, request, stored)
        assert rows_of(stored.word_counts.read().select("date", "word", "count")) == [
            ("2020-09-01", "coronavirus", 2), ("2020-09-01", "masks", 2), ("2020-09-02", "coronavirus", 1), ("2020-09-02", "news", 1)]
        for table in (stored.detail, stored.entities):
            assert sorted(r.offset for r in table.read().collect()) == [2, 4, 6]
        assert {r.overallSentiment: r["count"] for r in stored.label_counts.read().collect()} == {"POSITIVE": 1, "NEUTRAL": 1, "MIXED": 1}


def test_rising_words_compare_exact_shares_over_days_with_gaps(spark):
    huge = 10**15
    rows = [("2020-01-01", "a", 1), ("2020-01-01", "b", 1), ("2020-01-08", "a", 1), ("2020-01-08", "c", 1), ("2020-01-08", "b", 1),
            ("2020-01-16", "a", 5),  # more than a week after the last day: left out
            ("2020-01-17", "x", huge), ("2020-01-17", "y", huge + 1), ("2020-01-17", "a", 1)]
    found = rising_words(spark.createDataFrame(rows, "date string, word string, count long"), k=2)
    assert [tuple(r)[:5] for r in found.orderBy("date", "rank").collect()] == [
        ("2020-01-08", 1, "c", 1, 0), ("2020-01-08", 2, "a", 1, 1), ("2020-01-17", 1, "y", huge + 1, 0), ("2020-01-17", 2, "x", huge, 0)]
