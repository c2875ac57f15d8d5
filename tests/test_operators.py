"""Scoring, detection, projection and rolling means on small hand-made rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from murmuration.operators.entities import detect_entities, gazetteer_detector
from murmuration.operators.reports import rolling_means
from murmuration.operators.sentiment import lexicon_scorer, project_sentiment, score_with_lexicon_join

# Made-up posts for the test: five tweets around one hour boundary.
FIVE = [
    ("tweets", 0, 1, 1, "2020-09-13T09:05:02.000+0000", 1001, "Good news, good day!"),
    ("tweets", 0, 2, 2, "2020-09-13T10:05:02.000+0000", 5000, "#Avery and Jordan Vale: bad news"),
    ("tweets", 0, 3, 3, "2020-09-13T10:05:02.000+0000", 2000, "Avery good but bad"),
    ("tweets", 0, 4, 4, "2020-09-13T10:05:03.000+0000", 3000, "Acme Health news"),
    ("tweets", 0, 5, 5, "2020-09-14T00:30:00.000+0100", 1000, "news"),
]
SCHEMA = "topic string, partition int, offset bigint, id bigint, created_at string, followers_count int, text string"
GAZETTEER = [("Avery", "PERSON", 0.9), ("Jordan Vale", "PERSON", 0.99), ("Northport", "LOCATION", 0.8),
             ("Acme Health", "ORGANIZATION", 0.95)]


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame(FIVE, SCHEMA)


def test_lexicon_scores_and_labels(spark, five):
    scored = lexicon_scorer(["good", "great"], ["bad", "awful"])(five).orderBy("offset").collect()
    assert [r.overallSentiment for r in scored] == ["POSITIVE", "NEGATIVE", "MIXED", "NEUTRAL", "NEUTRAL"]
    assert scored[0].Positive == pytest.approx(0.8)
    for r in scored:
        assert r.Positive + r.Negative + r.Neutral + r.Mixed == pytest.approx(1.0)


def test_join_scorer_equals_inline_scorer(spark, five):
    lexicon = spark.createDataFrame([("good", "positive"), ("Good ", "positive"), ("great", "positive"),
                                     ("bad", "negative"), ("awful", "negative")], "term string, polarity string")
    inline = lexicon_scorer(["good", "great"], ["bad", "awful"])(five)
    joined = score_with_lexicon_join(five, lexicon)
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, joined.collect()))


def test_null_and_empty_text_scores(spark):
    rows = spark.createDataFrame([(None,), ("",)], "text string")
    out = lexicon_scorer(["good"], ["bad"])(rows).collect()
    assert out[0].overallSentiment is None and out[0].Neutral is None
    assert out[1].overallSentiment == "NEUTRAL" and out[1].Neutral == 1.0


def test_gazetteer_matches(spark, five):
    found = detect_entities(five, gazetteer_detector(GAZETTEER)).orderBy("offset", "entity_index").collect()
    assert [(r.offset, r.entity_index, r.begin, r.Entity, r.Type) for r in found] == [
        (2, 0, 0, "#Avery", "PERSON"),
        (2, 1, 11, "Jordan Vale", "PERSON"),
        (3, 0, 0, "Avery", "PERSON"),
        (4, 0, 0, "Acme Health", "ORGANIZATION"),
    ]


def test_gazetteer_prefers_longest_and_edges(spark):
    det = gazetteer_detector([("Quince", "PERSON", 0.9), ("Marlow Quince", "PERSON", 0.99)])
    rows = spark.createDataFrame([("Marlow Quince met quince, not Quincey or Marlow  Quince",)], "text string")
    found = rows.select(F.explode(det(F.col("text"))).alias("m")).select("m.*").collect()
    assert [(m.begin, m.Entity) for m in found] == [(0, "Marlow Quince"), (18, "quince"), (49, "Quince")]


def test_project_sentiment_order_and_unknown(spark, five):
    scored = lexicon_scorer(["good"], ["bad"])(five.withColumn("user_id", F.lit(7).cast("bigint")))
    out = project_sentiment(scored, ["date", "tweetID", "overallSentiment", "date", "followers"], "yyyy-MM-dd HH")
    assert out.columns == ["overallSentiment", "tweetID", "userFollowers", "date"]
    assert project_sentiment(scored, []).columns == []
    with pytest.raises(ValueError):
        project_sentiment(scored, ["tweetID", "colour"])


def test_rolling_means_equal_global_window(spark):
    # Made-up scores at times that straddle bucket edges and repeat seconds.
    times = [0, 1, 3599, 3600, 3600, 3601, 7200, 7201, 10_000, 20_000, 20_000, 23_600]
    rows = spark.createDataFrame([(i, t, float(i % 3) / 3, 0.1, None if i == 4 else 0.5, 0.0)
                                  for i, t in enumerate(times)],
                                 "id int, t bigint, Positive double, Negative double, Neutral double, Mixed double")
    got = {r.id: (r.averagePositive, r.averageNeutral) for r in rolling_means(rows, "t").collect()}
    data = rows.collect()
    for r in data:
        inside = [x for x in data if r.t - 3600 <= x.t <= r.t]
        neutral = [x.Neutral for x in inside if x.Neutral is not None]
        want = (sum(x.Positive for x in inside) / len(inside), sum(neutral) / len(neutral))
        assert got[r.id] == pytest.approx(want)


def test_rolling_means_add_each_second_once(spark, capsys):
    rows = spark.createDataFrame([(1, 0.5, 0.5, 0.0, 0.0)], "t bigint, Positive double, Negative double, Neutral double, Mixed double")
    rolling_means(rows, "t").explain()
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", capsys.readouterr().out)
    assert set(frames) == {"unboundedpreceding$()"}  # a frame of fixed width is summed anew for every row


def test_rolling_means_of_odd_rows(spark):
    # Made-up scores: no time, a time before 1970, no score at all within reach, and a mean of exact zeros.
    rows = spark.createDataFrame(
        [(0, None, 0.9), (1, -3601, 0.2), (2, -1, 0.4), (3, -1, 0.4), (4, 3599, 0.0), (5, 7200, 0.0), (6, 90_000, None)],
        "id int, t bigint, Positive double",
    ).withColumns({c: F.col("Positive") for c in ("Negative", "Neutral", "Mixed")})
    got = {r.id: r.averagePositive for r in rolling_means(rows, "t").collect()}
    assert got == {0: None, 1: 0.2, 2: pytest.approx(1 / 3), 3: pytest.approx(1 / 3), 4: pytest.approx(0.8 / 3), 5: 0.0, 6: None}


def test_model_scorer_runs_a_python_model(spark, five):
    import pandas as pd

    from murmuration.operators.sentiment import model_scorer

    def shouty(texts: pd.Series) -> pd.DataFrame:
        # A made-up model for the test: text with "!" is positive, everything else neutral.
        excited = texts.fillna("").str.contains("!")
        return pd.DataFrame({
            "Positive": excited.astype(float), "Negative": 0.0, "Neutral": (~excited).astype(float),
            "Mixed": 0.0, "overallSentiment": excited.map({True: "POSITIVE", False: "NEUTRAL"}),
        })

    out = model_scorer(shouty)(five).orderBy("offset").collect()
    assert [r.overallSentiment for r in out] == ["POSITIVE", "NEUTRAL", "NEUTRAL", "NEUTRAL", "NEUTRAL"]


def test_bare_tweets_decode(spark):
    from murmuration.operators.decode import decode_records

    # A made-up bare tweet with a 19-digit id, and a value that is not JSON.
    rows = spark.createDataFrame([('{"id":1305113255724150801,"created_at":"2020-09-13T11:57:02.000+0000"}',),
                                  ("nope",)], "value string")
    out = decode_records(rows, bare=True).select("tweet.id", "tweet.created_at", "reject_reason").collect()
    assert out[0].id == 1305113255724150801 and out[0].reject_reason is None
    assert out[1].reject_reason == "bad_json"


def test_default_stop_words(spark):
    from murmuration.operators.words import default_stop_words

    words = {r.word for r in default_stop_words(spark).collect()}
    assert {"the", "and", "of"} <= words


def test_entities_compare_lower_cased_and_survive_control_characters(spark):
    detect = gazetteer_detector([("Quince", "PERSON", 0.9), ("QUINCE", "OTHER", 0.5), ("Kelm", "PLACE", 0.8)])
    texts = ["met Quince", "met Quınce", "a\u0000b \u0001 #quince", "KELM here", "Quİnce"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = {r.i: [(m.begin, m.Entity, m.Type) for m in r.m] for r in rows.select("i", detect(F.col("text")).alias("m")).collect()}
    assert found == {0: [(4, "Quince", "PERSON")], 1: [], 2: [(6, "#quince", "PERSON")], 3: [(0, "KELM", "PLACE")], 4: []}


def test_stop_words_are_trimmed_of_all_white_space(spark):
    from murmuration.operators.words import stop_word_set

    words = spark.createDataFrame([("\tThe ",), (" and\n",), ("the",)], "word string")
    assert sorted(r.word for r in stop_word_set(words).collect()) == ["and", "the"]
