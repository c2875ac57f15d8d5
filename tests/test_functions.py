"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmuration.functions.entities import clean_entity, register_clean_entities
from murmuration.functions.text import tokenize, whitespace_word_count
from murmuration.functions.time import DAY_FORMAT, HOUR_FORMAT, SECOND_FORMAT, parse_created_at, parse_stored_date, render
from murmuration.operators.filters import require_int, sampled

TOKEN_CASES = [
    ("Stay home!", ["stay", "home"], ["stay", "home"], 2),
    ("#Covid_19 is here", ["covid_19", "is", "here"], ["", "covid_19", "is", "here"], 3),
    ("we’ll café", ["we", "ll", "caf"], ["we", "ll", "caf"], 2),
    ("https://t.example/Ab1", ["https", "t", "example", "ab1"], ["https", "t", "example", "ab1"], 1),
    (" a b ", ["a", "b"], ["", "a", "b"], 3),
    ("", [], [""], 1),
    ("!!!", [], [], 1),
    ("   ", [], [], 0),
    (None, None, None, None),
]


def test_tokens_and_word_counts(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TOKEN_CASES], "text string")
    rows = df.select(
        tokenize(F.col("text")).alias("plain"),
        tokenize(F.col("text"), keep_empty=True).alias("kept"),
        whitespace_word_count(F.col("text")).alias("n"),
    ).collect()
    for (text, plain, kept, n), row in zip(TOKEN_CASES, rows):
        assert (row.plain, row.kept, row.n) == (plain, kept, n), text


DATE_CASES = [
    ("2020-09-13T11:57:02.000+0000", "2020-09-13", "2020-09-13 11", "2020-09-13T11:57:02Z"),
    ("2020-09-13T09:05:02.000+0000", "2020-09-13", "2020-09-13 09", "2020-09-13T9:05:02Z"),
    ("2020-09-13T00:30:00.000+0100", "2020-09-12", "2020-09-12 23", "2020-09-12T23:30:00Z"),
    ("Sun Sep 13 11:57:02 +0000 2020", None, None, None),
    ("2020-09-13T11:57:02.000Z", None, None, None),
    ("2020-09-31T00:00:00.000+0000", None, None, None),
    ("2020-09-13T11:57:02.5+0000", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_strict_created_at(spark):
    df = spark.createDataFrame([(c,) for c, *_ in DATE_CASES], "created_at string")
    ts = parse_created_at(F.col("created_at"))
    rows = df.select(render(ts, DAY_FORMAT), render(ts, HOUR_FORMAT), render(ts, SECOND_FORMAT)).collect()
    for (created, *want), row in zip(DATE_CASES, rows):
        assert list(row) == want, created


def test_stored_dates_round_trip(spark):
    df = spark.createDataFrame([("2020-09-13T9:05:02Z",), ("2020-09-13T19:05:02Z",), ("junk",), (None,)], "date string")
    rows = df.select(render(parse_stored_date(F.col("date")), SECOND_FORMAT).alias("d")).collect()
    assert [r.d for r in rows] == ["2020-09-13T9:05:02Z", "2020-09-13T19:05:02Z", None, None]


def test_clean_entities_column_and_sql(spark):
    cases = [("#Avery", "avery"), ("##a", "#a"), ("@Handle", "@handle"), (" Two  Words", " two  words"),
             ("", ""), (None, None)]
    df = spark.createDataFrame([(e,) for e, _ in cases], "Entity string")
    register_clean_entities(spark)
    df.createOrReplaceTempView("entities_under_test")
    by_column = [r[0] for r in df.select(clean_entity(F.col("Entity"))).collect()]
    by_sql = [r[0] for r in spark.sql("SELECT cleanEntities(Entity) FROM entities_under_test").collect()]
    assert by_column == by_sql == [c for _, c in cases]


def test_sample_is_seeded_and_validated(spark):
    ids = spark.range(0, 5000).select(F.col("id").alias("tweet_id"))
    keep10 = {r.tweet_id for r in ids.filter(sampled(F.col("tweet_id"), 10, 42)).collect()}
    again = {r.tweet_id for r in ids.repartition(7).filter(sampled(F.col("tweet_id"), 10, 42)).collect()}
    assert keep10 == again and 350 < len(keep10) < 650
    assert ids.filter(sampled(F.col("tweet_id"), 1, 42)).count() == 5000
    nulls = spark.createDataFrame([(None,)], "tweet_id bigint")
    assert nulls.filter(sampled(F.col("tweet_id"), 1, 42)).count() == 0
    with pytest.raises(ValueError):
        sampled(F.col("tweet_id"), 0)
    with pytest.raises(TypeError):
        require_int("N", 2.5)
    with pytest.raises(TypeError):
        require_int("N", True)
