"""Reports over the stored detail and entity tables, read through serving views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.entities import clean_entity, register_clean_entities
from murmuration.functions.time import HOUR_FORMAT, render
from murmuration.operators import reports as R
from murmuration.operators.filters import of_entity_type
from murmuration.plans.tweets import tweets
from murmuration.plans.words import register_word_count_view, tracked_word_counts
from murmuration.schemas import SCORES, STORED_KEY
from murmuration.session import use_utc
from murmuration.sources.tables import read_table

ENTITY_VIEW = "vw_twitter_sentiment_with_entities"
DETAIL_VIEW = "vw_twitter_sentiment_detail"


def register_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Register the entity, detail and word-count report views; return them by name."""
    use_utc(spark)
    entity = R.with_timestamp(read_table(spark, tables_dir, "entity_store"))
    detail = R.with_timestamp(read_table(spark, tables_dir, "detail_store"))
    entity.createOrReplaceTempView(ENTITY_VIEW)
    detail.createOrReplaceTempView(DETAIL_VIEW)
    words = register_word_count_view(tracked_word_counts(spark, tables_dir))
    return {ENTITY_VIEW: entity, DETAIL_VIEW: detail, "vw_twitter_word_count": words}


def entity_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    view = R.with_timestamp(read_table(spark, tables_dir, "entity_store"))
    view.createOrReplaceTempView(ENTITY_VIEW)
    return spark.table(ENTITY_VIEW)


def detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    view = R.with_timestamp(read_table(spark, tables_dir, "detail_store"))
    view.createOrReplaceTempView(DETAIL_VIEW)
    return spark.table(DETAIL_VIEW)


def serving_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_views(spark, tables_dir)[ENTITY_VIEW]


def derive_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    rows = R.with_time_columns(read_table(spark, tables_dir, "detail_store"))
    return rows.select(*STORED_KEY, "date", "tweettimestamp", "tweetDate", "timestampLong")


def filter_entity_type(spark: SparkSession, tables_dir: str, entity_type: str = "PERSON") -> DataFrame:
    rows = read_table(spark, tables_dir, "entity_store")
    return rows.filter(of_entity_type(F.col("Type"), entity_type)).select(*STORED_KEY, "tweetID", "Entity", "Type")


def clean_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "entity_store")
    return rows.select(*STORED_KEY, "Entity", clean_entity(F.col("Entity")).alias("entityCleaned"))


def sql_clean_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_clean_entities(spark)
    read_table(spark, tables_dir, "entity_store").createOrReplaceTempView("entity_store")
    return spark.sql(
        "SELECT __connect_topic, __connect_partition, __connect_offset, Entity, "
        "cleanEntities(Entity) AS entityCleaned FROM entity_store"
    )


def entity_sentiment_counts(spark: SparkSession, tables_dir: str, entity_type: str = "PERSON") -> DataFrame:
    return R.entity_sentiment_counts(entity_view(spark, tables_dir), entity_type)


def entity_total_mentions(spark: SparkSession, tables_dir: str, entity_type: str = "PERSON") -> DataFrame:
    return R.entity_total_mentions(entity_sentiment_counts(spark, tables_dir, entity_type))


def top_entity_rows(spark: SparkSession, tables_dir: str, entity_type: str = "PERSON", k: int = 40) -> DataFrame:
    return R.top_entity_rows(entity_total_mentions(spark, tables_dir, entity_type), k)


def entity_person_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_entity_rows(spark, tables_dir, "PERSON", 40)


def _rolling_over(view: DataFrame, keep: list[str], window_seconds: int) -> DataFrame:
    rows = view.filter(F.col("tweettimestamp").isNotNull()).withColumn("t", F.unix_seconds(F.col("tweettimestamp")))
    out = R.rolling_means(rows, "t", window_seconds)
    return out.select(*keep, "averagePositive", "averageNegative", "averageMixed", "averageNeutral")


def rolling_sentiment_report(spark: SparkSession, tables_dir: str, window_seconds: int = 3600) -> DataFrame:
    keep = [*STORED_KEY, "tweetID", *SCORES, "overallSentiment", "tweettimestamp"]
    return _rolling_over(detail_view(spark, tables_dir), keep, window_seconds)


def rolling_sentiment_by_entity_rows(spark: SparkSession, tables_dir: str, window_seconds: int = 3600) -> DataFrame:
    keep = [*STORED_KEY, "tweetID", "tweettimestamp"]
    return _rolling_over(entity_view(spark, tables_dir), keep, window_seconds)


def sentiment_by_follower_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "detail_store")
    return R.label_counts_and_means(rows, R.follower_digits(F.col("userFollowers")), "followers_digits")


def sentiment_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows grouped by the author location the feed gives for each tweet id.

    The feed is first reduced to the stored tweets, and these to one location per
    id, so only they are shuffled and every stored row counts once.
    """
    stored = read_table(spark, tables_dir, "detail_store").withColumnRenamed("tweetID", "id")
    places = tweets(spark, tables_dir, "id", "location").join(stored.select("id"), "id", "left_semi")
    joined = stored.join(places.groupBy("id").agg(F.max("location").alias("location")), "id", "left")
    return R.label_counts_and_means(joined, F.col("location"), "location")


def sentiment_by_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sentiment of verified and other authors, with the flag from the feed.

    The feed is reduced to one flag per stored tweet id first, so every stored
    row counts once. True wins over false, and false over no flag.
    """
    rows = read_table(spark, tables_dir, "detail_store").withColumnRenamed("tweetID", "id")
    flags = tweets(spark, tables_dir, "id", "verified").join(rows.select("id"), "id", "left_semi")
    flagged = rows.join(flags.groupBy("id").agg(F.max("verified").alias("verified")), "id", "left")
    labels = [F.count_if(F.col("overallSentiment") == x.upper()).alias(x) for x in ("positive", "negative", "neutral", "mixed")]
    means = [F.avg(x).alias(f"average{x}") for x in ("Positive", "Negative", "Neutral", "Mixed")]
    return flagged.groupBy("verified").agg(F.count("*").alias("rows"), *labels, *means)


def entity_sentiment_trend(spark: SparkSession, tables_dir: str, entities: Iterable[str] | None = None) -> DataFrame:
    return R.entity_sentiment_trend(entity_view(spark, tables_dir), entities)


def daily_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_sentiment_share(detail_view(spark, tables_dir))


def reprocessed_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reprocessed_tweets(read_table(spark, tables_dir, "detail_store"), STORED_KEY)


def stored_label_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = detail_view(spark, tables_dir)
    return (
        view.select(render(F.col("tweettimestamp"), HOUR_FORMAT).alias("date"), "overallSentiment")
        .filter(F.col("date").isNotNull() & F.col("overallSentiment").isNotNull())
        .groupBy("date", "overallSentiment")
        .agg(F.count(F.lit(1)).alias("count"))
    )


# Reference SQL (DuckDB dialect) over the stored tables, for tests.
_STORED_TS = """CASE WHEN regexp_matches(date, '^\\d{4}-\\d{2}-\\d{2}T\\d{1,2}:\\d{2}:\\d{2}Z$')
  THEN try_strptime(replace(date, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S%z') END"""

DERIVE_TIME_COLUMNS_SQL = f"""
SELECT __connect_topic, __connect_partition, __connect_offset, date,
  {_STORED_TS} AS tweettimestamp,
  CAST(({_STORED_TS}) AT TIME ZONE 'UTC' AS DATE) AS tweetDate,
  CAST(epoch({_STORED_TS}) AS BIGINT) AS timestampLong
FROM detail_store
"""

_CLEAN = "CASE WHEN starts_with(lower(Entity), '#') THEN substr(lower(Entity), 2) ELSE lower(Entity) END"

CLEAN_ENTITIES_SQL = f"""
SELECT __connect_topic, __connect_partition, __connect_offset, Entity, {_CLEAN} AS entityCleaned FROM entity_store
"""

FILTER_ENTITY_TYPE_SQL = """
SELECT __connect_topic, __connect_partition, __connect_offset, tweetID, Entity, Type FROM entity_store
WHERE Type = 'PERSON'
"""

ENTITY_SENTIMENT_COUNTS_SQL = f"""
SELECT {_CLEAN} AS entityCleaned, overallSentiment, Type,
  CAST(({_STORED_TS}) AT TIME ZONE 'UTC' AS DATE) AS tweetDate, count(overallSentiment) AS entitySentimentCount
FROM entity_store WHERE Type = 'PERSON' GROUP BY ALL
"""

ENTITY_TOTAL_MENTIONS_SQL = f"""
SELECT *, CAST(sum(entitySentimentCount) OVER (PARTITION BY entityCleaned) AS BIGINT) AS totalEntityCount
FROM ({ENTITY_SENTIMENT_COUNTS_SQL})
"""

TOP_ENTITY_ROWS_SQL = ENTITY_TOTAL_MENTIONS_SQL + """
ORDER BY totalEntityCount DESC, entityCleaned NULLS FIRST, tweetDate NULLS FIRST, overallSentiment NULLS FIRST
LIMIT 40
"""

ROLLING_SENTIMENT_REPORT_SQL = f"""
WITH v AS (SELECT *, {_STORED_TS} AS tweettimestamp FROM detail_store),
t AS (SELECT *, CAST(epoch(tweettimestamp) AS BIGINT) AS t FROM v WHERE tweettimestamp IS NOT NULL)
SELECT __connect_topic, __connect_partition, __connect_offset, tweetID, Positive, Negative, Neutral, Mixed,
  overallSentiment, tweettimestamp,
  avg(Positive) OVER w AS averagePositive, avg(Negative) OVER w AS averageNegative,
  avg(Mixed) OVER w AS averageMixed, avg(Neutral) OVER w AS averageNeutral
FROM t WINDOW w AS (ORDER BY t RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
"""

ROLLING_BY_ENTITY_ROWS_SQL = f"""
WITH v AS (SELECT *, {_STORED_TS} AS tweettimestamp FROM entity_store),
t AS (SELECT *, CAST(epoch(tweettimestamp) AS BIGINT) AS t FROM v WHERE tweettimestamp IS NOT NULL)
SELECT __connect_topic, __connect_partition, __connect_offset, tweetID, tweettimestamp,
  avg(Positive) OVER w AS averagePositive, avg(Negative) OVER w AS averageNegative,
  avg(Mixed) OVER w AS averageMixed, avg(Neutral) OVER w AS averageNeutral
FROM t WINDOW w AS (ORDER BY t RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
"""

_LABEL_AGGS = """count(*) AS rows,
  count_if(overallSentiment = 'POSITIVE') AS positive, count_if(overallSentiment = 'NEGATIVE') AS negative,
  count_if(overallSentiment = 'NEUTRAL') AS neutral, count_if(overallSentiment = 'MIXED') AS mixed,
  avg(Positive) AS averagePositive, avg(Negative) AS averageNegative,
  avg(Neutral) AS averageNeutral, avg(Mixed) AS averageMixed"""

FOLLOWER_BAND_SQL = f"""
SELECT CAST(length(CAST(abs(userFollowers) AS VARCHAR)) AS INTEGER) AS followers_digits, {_LABEL_AGGS}
FROM detail_store GROUP BY 1
"""

DAILY_SENTIMENT_SHARE_SQL = f"""
WITH d AS (SELECT CAST(({_STORED_TS}) AT TIME ZONE 'UTC' AS DATE) AS tweetDate, overallSentiment FROM detail_store),
c AS (SELECT tweetDate, overallSentiment, count(*) AS count FROM d
      WHERE tweetDate IS NOT NULL AND overallSentiment IS NOT NULL GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY tweetDate) AS share FROM c
"""

STORED_LABEL_COUNTS_HOURLY_SQL = f"""
SELECT strftime(({_STORED_TS}) AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS date, overallSentiment, count(*) AS count
FROM detail_store WHERE ({_STORED_TS}) IS NOT NULL AND overallSentiment IS NOT NULL GROUP BY ALL
"""

REPROCESSED_TWEETS_SQL = """
SELECT tweetID, count(*) AS copies,
  count(DISTINCT (Positive, Negative, Neutral, Mixed, overallSentiment, tweetText, userFollowers, userID, date)) > 1
    AS differing
FROM detail_store WHERE tweetID IS NOT NULL GROUP BY tweetID HAVING count(*) > 1
"""

ENTITY_SENTIMENT_TREND_SQL = f"""
SELECT {_CLEAN} AS entityCleaned, Type, CAST(({_STORED_TS}) AT TIME ZONE 'UTC' AS DATE) AS tweetDate,
  count(*) AS mentions, avg(Positive) AS averagePositive, avg(Negative) AS averageNegative,
  avg(Neutral) AS averageNeutral, avg(Mixed) AS averageMixed
FROM entity_store GROUP BY ALL
"""
