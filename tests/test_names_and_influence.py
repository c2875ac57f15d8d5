"""Names of a table found in texts, and the influence of reposted authors."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from murmuration.operators.entities import detect_entities, gazetteer_detector
from murmuration.operators.names import known_names, tag_names
from murmuration.plans.tweets import retweet_influence

TWEETS = "topic string, partition int, offset long, text string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_names_are_found_as_the_inline_detector_finds_them(spark):
    rng = random.Random(1)
    parts = ["new", "york", "New York", "é", "école", "#", "@", " ", "  ", "-", "_", "7", "İ", "🙂", "times", "\n", "ς", "a"]
    texts = [None, "", " ", "New York", "#new york", "a#new", "new york times new", "xnew new_ new", "newnew new"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 14))) for _ in range(300)]
    names = ["new", "new york", "york times", "new york times", "new york times company", "é", "école", "@new", "a", "a a", "🙂", "- new", "7", "york-"]
    tweets = spark.createDataFrame([("t", 0, i, t) for i, t in enumerate(texts)], TWEETS)
    table = spark.createDataFrame([(n, float(i), f"T{i}") for i, n in enumerate(names)], "name string, Score double, Type string")
    want = rows_of(detect_entities(tweets, gazetteer_detector([(n, f"T{i}", i) for i, n in enumerate(names)])))
    assert len(want) > 300
    assert rows_of(tag_names(tweets, table)) == want


def test_a_hundred_thousand_names(spark):
    names = spark.range(100_000).select(F.concat_ws(" ", F.lit("person"), F.col("id").cast("string")).alias("name"), F.lit("PERSON").alias("Type"))
    tweets = spark.createDataFrame([("t", 0, i, f"Person {i * 7} met person 99999, not person 100000.") for i in range(200)], TWEETS)
    found = tag_names(tweets, names)
    assert found.where("entity_index = 0").count() == 200
    assert found.where("Entity = 'person 99999' AND begin > 10").count() == 200
    assert found.count() == 400
    assert tag_names(tweets, names.limit(0)).count() == 0


def test_large_gazetteers_are_joined(spark, sf0001, monkeypatch):
    from murmuration.operators import entities
    from murmuration.plans.sentiment import detect_entities as entities_of_feed

    want = rows_of(entities_of_feed(spark, sf0001))
    monkeypatch.setattr(entities, "MAX_INLINE_SURFACES", 3)
    assert want and rows_of(entities_of_feed(spark, sf0001)) == want


def test_known_names_take_their_most_frequent_type(spark):
    rows = [("#Quince ", "OTHER"), ("quince", "PERSON"), ("QUINCE", "OTHER"), ("Ada", None), ("Bo", "B"), ("bo", "A"), ("#", "A"), (None, "A"), (" ", "A")]
    names = known_names(spark.createDataFrame(rows, "Entity string, Type string"))
    assert rows_of(names) == [("ada", None), ("bo", "A"), ("quince", "OTHER")]


def test_retweeted_authors_of_the_feed(spark, sf0001):
    found = retweet_influence(spark, sf0001)
    assert found.columns == ["user_id", "retweets", "retweeters", "influence"]
    total = found.agg(F.sum("influence"), F.sum("retweets")).first()
    assert abs(total[0] - 1) < 1e-9 and total[1] > 0
