"""Decoding the landed feed and the per-tweet views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.envelope import serialize_tweet
from murmuration.functions.text import tokenize, whitespace_word_count
from murmuration.functions.time import DAY_FORMAT, HOUR_FORMAT, SECOND_FORMAT, parse_created_at, render
from murmuration.operators.decode import decode_records, good_tweets, rejects
from murmuration.operators.filters import (
    DEFAULT_LANGUAGES,
    DEFAULT_TERMS,
    more_followers_than,
    sampled,
    tracked,
)
from murmuration.operators.influence import repost_influence
from murmuration.schemas import POSITION
from murmuration.session import use_utc
from murmuration.sources.feed import dedupe_positions, read_feed

# Tweet fields the jobs use, by output name.
FIELDS = {
    "id": "tweet.id",
    "created_at": "tweet.created_at",
    "text": "tweet.text",
    "lang": "tweet.lang",
    "user_id": "tweet.user.id",
    "followers_count": "tweet.user.followers_count",
    "location": "tweet.user.location",
    "verified": "tweet.user.verified",
    "retweeted_id": "tweet.retweeted_status.id",
    "retweeted_user_id": "tweet.retweeted_status.user.id",
}


def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record with its typed ``tweet`` or ``reject_reason``."""
    use_utc(spark)
    return decode_records(read_feed(spark, tables_dir))


def tweets(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Decodable tweets, one per position, with the chosen fields.

    Positions are de-duplicated after projecting, so the shuffle carries only
    the needed fields; copies at one position are identical, so any serves.
    """
    cols = [F.col(FIELDS[f]).alias(f) for f in fields]
    return dedupe_positions(good_tweets(decoded_feed(spark, tables_dir)).select(*POSITION, *cols))


def decode_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tweets(spark, tables_dir, "id", "created_at", "text", "lang", "user_id", "followers_count", "retweeted_id")


def decoded_tweet_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full nested tweet per decodable position."""
    return dedupe_positions(good_tweets(decoded_feed(spark, tables_dir)).select(*POSITION, "tweet"))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_positions(rejects(decoded_feed(spark, tables_dir)))


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_positions(read_feed(spark, tables_dir)).select(*POSITION, "key", "value", "timestamp")


def source_tracked_terms(spark: SparkSession, tables_dir: str, terms=DEFAULT_TERMS, languages=DEFAULT_LANGUAGES) -> DataFrame:
    t = tweets(spark, tables_dir, "id", "lang", "text")
    return t.filter(tracked(F.col("lang"), F.col("text"), terms, languages))


def filter_min_followers(spark: SparkSession, tables_dir: str, min_followers: int = 1000) -> DataFrame:
    t = tweets(spark, tables_dir, "id", "followers_count")
    return t.filter(more_followers_than(F.col("followers_count"), min_followers))


def sample_one_in_n(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return tweets(spark, tables_dir, "id").filter(sampled(F.col("id"), n, seed))


def retweet_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors of the feed by how far their tweets are passed on; authors who retweet themselves don't count."""
    reposts = tweets(spark, tables_dir, "user_id", "retweeted_user_id").where("user_id <> retweeted_user_id")
    return repost_influence(reposts.select(F.col("user_id").alias("by"), F.col("retweeted_user_id").alias("of")))


def tokenize_text(spark: SparkSession, tables_dir: str, keep_empty: bool = False) -> DataFrame:
    t = tweets(spark, tables_dir, "text")
    return t.select(*POSITION, tokenize(F.col("text"), keep_empty).alias("tokens"))


def tweet_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tweets(spark, tables_dir, "text")
    return t.select(*POSITION, whitespace_word_count(F.col("text")).alias("word_count"))


def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tweets(spark, tables_dir, "created_at")
    ts = parse_created_at(F.col("created_at"))
    return t.select(
        *POSITION, "created_at",
        render(ts, DAY_FORMAT).alias("day"),
        render(ts, HOUR_FORMAT).alias("hour"),
        render(ts, SECOND_FORMAT).alias("second"),
    )


def serialize_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = decoded_tweet_structs(spark, tables_dir)
    return t.select(*POSITION, serialize_tweet(F.col("tweet")).alias("json"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
# It restates what the jobs above compute, independently of Spark, for tests.

# Decodable tweets, one per position. A field of the model is well typed when
# its JSON type fits the model; integers must also fit their width. Text is
# lower-cased with the full Unicode mapping, where capital dotted I becomes
# "i" plus a combining dot, as Spark and Java do.
_INT64 = "(json_type({v}, '{p}') IN ('BIGINT','NULL') OR (json_type({v}, '{p}') = 'UBIGINT' AND CAST(json_extract({v}, '{p}') AS UBIGINT) <= 9223372036854775807) OR json_type({v}, '{p}') IS NULL)"
_INT32 = "(json_type({v}, '{p}') IS NULL OR json_type({v}, '{p}') = 'NULL' OR (json_type({v}, '{p}') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract({v}, '{p}') AS INTEGER) IS NOT NULL))"
_BOOL = "(json_type({v}, '{p}') IS NULL OR json_type({v}, '{p}') IN ('BOOLEAN','NULL'))"
_OBJ = "(json_type({v}, '{p}') IS NULL OR json_type({v}, '{p}') IN ('OBJECT','NULL'))"


def _type_checks() -> str:
    v = "value"
    parts = []
    for root in ("$.payload", "$.payload.retweeted_status"):
        parts += [_INT64.format(v=v, p=f"{root}.id")]
        parts += [_INT32.format(v=v, p=f"{root}.{f}") for f in ("quote_count", "reply_count", "retweet_count", "favorite_count")]
        parts += [_BOOL.format(v=v, p=f"{root}.{f}") for f in ("truncated", "is_quote_status", "favorited", "retweeted", "possibly_sensitive")]
        parts += [_OBJ.format(v=v, p=f"{root}.{f}") for f in ("user", "entities")]
        parts += [_INT64.format(v=v, p=f"{root}.user.id")]
        parts += [_INT32.format(v=v, p=f"{root}.user.{f}") for f in ("followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count")]
        parts += [_BOOL.format(v=v, p=f"{root}.user.{f}") for f in ("protected", "verified", "geo_enabled")]
    parts.append(_OBJ.format(v=v, p="$.payload.retweeted_status"))
    return "\n      AND ".join(parts)


FEED_REJECTS_SQL = f"""
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", value FROM tweet_feed),
classified AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN NOT json_valid(value) OR trim(value) = '' OR json_type(value) <> 'OBJECT' THEN 'bad_json'
    WHEN json_type(value, '$.payload') IS NULL OR json_type(value, '$.payload') <> 'OBJECT' THEN 'no_payload'
    WHEN NOT ({_type_checks()}) THEN 'bad_type'
  END AS reason
  FROM pos)
"""

QUARANTINE_SQL = FEED_REJECTS_SQL + """
SELECT topic, "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL
"""

DECODED_TWEETS_SQL = FEED_REJECTS_SQL + """,
tw AS (
  SELECT topic, "partition", "offset",
    CAST(json_extract(value, '$.payload.id') AS BIGINT) AS id,
    json_extract_string(value, '$.payload.created_at') AS created_at,
    json_extract_string(value, '$.payload.text') AS text,
    json_extract_string(value, '$.payload.lang') AS lang,
    CAST(json_extract(value, '$.payload.user.id') AS BIGINT) AS user_id,
    CAST(json_extract(value, '$.payload.user.followers_count') AS INTEGER) AS followers_count,
    json_extract_string(value, '$.payload.user.location') AS location,
    CAST(json_extract(value, '$.payload.retweeted_status.id') AS BIGINT) AS retweeted_id,
    regexp_extract_all(lower(replace(json_extract_string(value, '$.payload.text'), 'İ', 'i' || chr(775))),
                      '[a-z0-9_]+') AS tokens,
    CASE WHEN regexp_matches(json_extract_string(value, '$.payload.created_at'),
                             '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}[+-]\\d{{4}}$')
         THEN try_strptime(json_extract_string(value, '$.payload.created_at'), '%Y-%m-%dT%H:%M:%S.%g%z') END AS ts
  FROM classified WHERE reason IS NULL)
""".replace("{{", "{").replace("}}", "}")

DECODE_TWEETS_SQL = DECODED_TWEETS_SQL + """
SELECT topic, "partition", "offset", id, created_at, text, lang, user_id, followers_count, retweeted_id FROM tw
"""

DEDUPE_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM tweet_feed
"""

TRACKED_TERMS_SQL = DECODED_TWEETS_SQL + """
SELECT topic, "partition", "offset", id, lang, text FROM tw
WHERE lang = 'en' AND list_contains(tokens, 'coronavirus')
"""

MIN_FOLLOWERS_SQL = DECODED_TWEETS_SQL + """
SELECT topic, "partition", "offset", id, followers_count FROM tw WHERE followers_count > 1000
"""

SAMPLE_SQL = DECODED_TWEETS_SQL + """
SELECT topic, "partition", "offset", id FROM tw
WHERE id IS NOT NULL AND ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 1000 = 0
"""

FORMAT_TIME_SQL = DECODED_TWEETS_SQL + """
SELECT topic, "partition", "offset", created_at,
  strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
  strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour,
  strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT') || CAST(hour(ts AT TIME ZONE 'UTC') AS VARCHAR)
    || strftime(ts AT TIME ZONE 'UTC', ':%M:%SZ') AS second
FROM tw
"""

WORD_COUNT_PER_TWEET_SQL = DECODED_TWEETS_SQL + """
SELECT topic, "partition", "offset", CAST(CASE
  WHEN text IS NULL THEN NULL
  WHEN text = '' THEN 1
  WHEN len(regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+')) = 0 THEN 0
  ELSE len(regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+'))
       + CASE WHEN regexp_matches(text, '^[ \\t\\n\\x0B\\f\\r]') THEN 1 ELSE 0 END
END AS INTEGER) AS word_count FROM tw
"""
