"""Sentiment and entity jobs over the feed: scores, detail rows, entity rows, counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.time import HOUR_FORMAT, parse_created_at, render
from murmuration.operators import entities as E
from murmuration.operators import reports as R
from murmuration.operators import sentiment as S
from murmuration.operators.filters import more_followers_than, require_int, sampled, tracked
from murmuration.functions.time import DAY_FORMAT, epoch_seconds
from murmuration.operators.names import gazetteer_names, known_names, tag_names
from murmuration.plans.tweets import DECODED_TWEETS_SQL, tweets
from murmuration.schemas import POSITION, SCORES
from murmuration.session import materialized
from murmuration.sources.tables import read_table

DETAIL_FIELDS = ("id", "text", "created_at", "followers_count", "user_id")


def lexicon_scorer(spark: SparkSession, tables_dir: str) -> S.Scorer:
    return S.scorer_from_lexicon(read_table(spark, tables_dir, "sentiment_lexicon"))


def gazetteer_detector(spark: SparkSession, tables_dir: str) -> E.Detector:
    return E.detector_from_gazetteer(read_table(spark, tables_dir, "entity_gazetteer"))


def score_sentiment(spark: SparkSession, tables_dir: str, scorer: S.Scorer | None = None) -> DataFrame:
    scorer = scorer or lexicon_scorer(spark, tables_dir)
    scored = S.score_tweets(tweets(spark, tables_dir, "text"), scorer)
    return scored.select(*POSITION, *SCORES, "overallSentiment")


def detect_entities(spark: SparkSession, tables_dir: str, detector: E.Detector | None = None) -> DataFrame:
    """Entities of all tweets by the gazetteer, whatever its size, or by a caller's ``detector``."""
    gazetteer, texts = read_table(spark, tables_dir, "entity_gazetteer"), tweets(spark, tables_dir, "text")
    if detector is None and gazetteer.limit(E.MAX_INLINE_SURFACES + 1).count() > E.MAX_INLINE_SURFACES:
        return tag_names(materialized(texts, "texts"), gazetteer_names(gazetteer))
    return E.detect_entities(texts, detector or E.detector_from_gazetteer(gazetteer))


def tag_known_entities(spark: SparkSession, tables_dir: str, detector: E.Detector | None = None) -> DataFrame:
    """Every name that the stored entity rows ever held, found in all tweets; or what a caller's ``detector`` finds."""
    columns = [*POSITION, "entity_index", "begin", "Entity", "Type"]
    texts = tweets(spark, tables_dir, "text")
    if detector is not None:
        return E.detect_entities(texts, detector).select(*columns)
    names = known_names(read_table(spark, tables_dir, "entity_store"))
    return tag_names(materialized(texts, "texts"), names).select(*columns)


def scored_sample(spark: SparkSession, tables_dir: str, min_followers: int = 1000, n: int = 1000, seed: int = 42,
                  scorer: S.Scorer | None = None) -> DataFrame:
    """Well-followed, sampled tweets with their scores, one per position."""
    require_int("min_followers", min_followers)
    require_int("N", n, minimum=1)
    scorer = scorer or lexicon_scorer(spark, tables_dir)
    chosen = S.select_for_scoring(tweets(spark, tables_dir, *DETAIL_FIELDS), min_followers, n, seed)
    return S.score_tweets(chosen, scorer)


def sentiment_detail(spark: SparkSession, tables_dir: str, min_followers: int = 1000, n: int = 1000,
                     seed: int = 42) -> DataFrame:
    return S.detail_rows(scored_sample(spark, tables_dir, min_followers, n, seed))


def tracked_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tweets that both jobs admit: in a tracked language and with a tracked term."""
    return tweets(spark, tables_dir, *DETAIL_FIELDS, "lang").filter(tracked(F.col("lang"), F.col("text")))


def job_scored_sample(spark: SparkSession, tables_dir: str, min_followers: int = 1000, n: int = 1000,
                      seed: int = 42, admitted: DataFrame | None = None) -> DataFrame:
    """The sentiment job's choice in one batch: tracked English tweets first (``admitted``,
    if the caller has them), then well-followed authors and the sample, scored once."""
    require_int("min_followers", min_followers)
    require_int("N", n, minimum=1)
    if admitted is None:
        admitted = tracked_tweets(spark, tables_dir)
    chosen = S.select_for_scoring(admitted, min_followers, n, seed)
    return S.score_tweets(chosen, lexicon_scorer(spark, tables_dir))


def job_detail_rows(spark: SparkSession, tables_dir: str, min_followers: int = 1000, n: int = 1000,
                    seed: int = 42, admitted: DataFrame | None = None) -> DataFrame:
    """The detail table the sentiment job keeps, computed in one batch."""
    return S.detail_rows(job_scored_sample(spark, tables_dir, min_followers, n, seed, admitted))


def sentiment_with_entities(spark: SparkSession, tables_dir: str, min_followers: int = 1000, n: int = 1000,
                            seed: int = 42, detector: E.Detector | None = None) -> DataFrame:
    """One row per (position, match), each carrying the whole tweet's sentiment."""
    detector = detector or gazetteer_detector(spark, tables_dir)
    detail = S.detail_rows(scored_sample(spark, tables_dir, min_followers, n, seed))
    detail_cols = [c for c in detail.columns if c not in POSITION]
    found = E.detect_entities(detail.withColumnRenamed("tweetText", "text"), detector,
                              keep=[c if c != "tweetText" else "text" for c in detail_cols])
    return found.select(
        *POSITION, "entity_index", *SCORES, "overallSentiment", F.col("text").alias("tweetText"),
        "tweetID", "userFollowers", "userID", "date", "Entity", "Score", "Type",
    )


def project_sentiment(spark: SparkSession, tables_dir: str, properties: Iterable[str] = (
        "date", "tweetID", "overallSentiment", "date", "followers"), date_format: str = HOUR_FORMAT,
        n: int = 1) -> DataFrame:
    return S.project_sentiment(scored_sample(spark, tables_dir, n=n), properties, date_format)


def sentiment_counts_hourly(spark: SparkSession, tables_dir: str, min_followers: int = 1000, n: int = 1000,
                            seed: int = 42) -> DataFrame:
    scored = scored_sample(spark, tables_dir, min_followers, n, seed)
    hour = render(parse_created_at(F.col("created_at")), HOUR_FORMAT)
    return S.hourly_label_counts(scored, hour)


def rolling_sentiment(spark: SparkSession, tables_dir: str, window_seconds: int = 3600) -> DataFrame:
    """Rolling one-hour means of the lexicon scores over every scored, dated tweet."""
    scored = S.score_tweets(tweets(spark, tables_dir, "text", "created_at"), lexicon_scorer(spark, tables_dir))
    rows = scored.select(
        *POSITION, *SCORES, epoch_seconds(parse_created_at(F.col("created_at"))).alias("t"), "overallSentiment"
    ).filter(F.col("t").isNotNull() & F.col("overallSentiment").isNotNull())
    out = R.rolling_means(rows, "t", window_seconds)
    return out.select(*POSITION, "t", "averagePositive", "averageNegative", "averageMixed", "averageNeutral")


def estimated_sentiment_counts(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42,
                               min_followers: int = 1000) -> DataFrame:
    """Per-day label counts of well-followed authors, estimated as N times the sampled count."""
    require_int("N", n, minimum=1)
    t = tweets(spark, tables_dir, "id", "text", "created_at", "followers_count")
    chosen = t.filter(more_followers_than(F.col("followers_count"), min_followers)).filter(sampled(F.col("id"), n, seed))
    scored = S.score_tweets(chosen, lexicon_scorer(spark, tables_dir))
    day = render(parse_created_at(F.col("created_at")), DAY_FORMAT)
    return (
        scored.select(day.alias("date"), "overallSentiment")
        .filter(F.col("date").isNotNull() & F.col("overallSentiment").isNotNull())
        .groupBy("date", "overallSentiment")
        .agg((F.count(F.lit(1)) * F.lit(n)).cast("bigint").alias("estimate"))
    )


# Reference SQL (DuckDB dialect) for tests; see DECODED_TWEETS_SQL.

_SCORED_CTE = """,
lex AS (SELECT DISTINCT lower(trim(term)) AS term, lower(trim(polarity)) AS polarity FROM sentiment_lexicon),
tok AS (SELECT topic, "partition", "offset", unnest(tokens) AS term FROM tw),
hits AS (SELECT topic, "partition", "offset", count_if(polarity = 'positive') AS p,
                count_if(polarity = 'negative') AS n
         FROM tok JOIN lex USING (term) GROUP BY ALL),
counted AS (
  SELECT tw.*, coalesce(hits.p, 0) AS p, coalesce(hits.n, 0) AS n
  FROM tw LEFT JOIN hits USING (topic, "partition", "offset")),
weighted AS (
  SELECT *, 2 * (p - least(p, n)) AS wp, 2 * (n - least(p, n)) AS wn, 4 * least(p, n) AS wm,
         2 * (p + n) + 1 AS total FROM counted),
scored AS (
  SELECT *,
    CASE WHEN text IS NOT NULL THEN wp / total END AS Positive,
    CASE WHEN text IS NOT NULL THEN wn / total END AS Negative,
    CASE WHEN text IS NOT NULL THEN 1.0 / total END AS Neutral,
    CASE WHEN text IS NOT NULL THEN wm / total END AS Mixed,
    CASE WHEN text IS NULL THEN NULL
         WHEN wm >= 1 AND wm >= wp AND wm >= wn THEN 'MIXED'
         WHEN wp >= 1 AND wp >= wn THEN 'POSITIVE'
         WHEN wn >= 1 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS overallSentiment
  FROM weighted)
"""

_DETAIL_CTE = """,
detail AS (
  SELECT topic, "partition", "offset", Positive, Negative, Neutral, Mixed, overallSentiment,
    text AS tweetText, id AS tweetID, CAST(followers_count AS BIGINT) AS userFollowers, user_id AS userID,
    strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT') || CAST(hour(ts AT TIME ZONE 'UTC') AS VARCHAR)
      || strftime(ts AT TIME ZONE 'UTC', ':%M:%SZ') AS date,
    strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour
  FROM scored
  WHERE followers_count > 1000 AND id IS NOT NULL
    AND ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % {n} = 0)
"""

SCORE_SENTIMENT_SQL = DECODED_TWEETS_SQL + _SCORED_CTE + """
SELECT topic, "partition", "offset", Positive, Negative, Neutral, Mixed, overallSentiment FROM scored
"""

SENTIMENT_DETAIL_SQL = DECODED_TWEETS_SQL + _SCORED_CTE + _DETAIL_CTE.format(n=1000) + """
SELECT * EXCLUDE (hour) FROM detail
"""

SENTIMENT_COUNTS_HOURLY_SQL = DECODED_TWEETS_SQL + _SCORED_CTE + _DETAIL_CTE.format(n=1000) + """
SELECT hour AS date, overallSentiment, count(*) AS count FROM detail
WHERE hour IS NOT NULL AND overallSentiment IS NOT NULL GROUP BY ALL
"""

PROJECT_SENTIMENT_SQL = DECODED_TWEETS_SQL + _SCORED_CTE + _DETAIL_CTE.format(n=1) + """
SELECT overallSentiment, tweetID, userFollowers, hour AS date FROM detail
"""

ROLLING_SENTIMENT_SQL = DECODED_TWEETS_SQL + _SCORED_CTE + """,
timed AS (SELECT *, CAST(floor(epoch(ts)) AS BIGINT) AS t FROM scored
          WHERE ts IS NOT NULL AND overallSentiment IS NOT NULL)
SELECT topic, "partition", "offset", t,
  avg(Positive) OVER w AS averagePositive, avg(Negative) OVER w AS averageNegative,
  avg(Mixed) OVER w AS averageMixed, avg(Neutral) OVER w AS averageNeutral
FROM timed WINDOW w AS (ORDER BY t RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
"""
