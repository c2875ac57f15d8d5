"""The streaming jobs run over a landed feed table, for reports and checks.

Each function reads ``<tables_dir>/tweet_feed.parquet`` as a stream, runs the
job until everything landed is processed, and returns the job's table. The
job's folders go under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators.filters import DEFAULT_TERMS
from murmuration.plans.sentiment import gazetteer_detector, lexicon_scorer
from murmuration.plans.tweets import decoded_feed
from murmuration.plans.words import count_tracked_words
from murmuration.schemas import POSITION
from murmuration.session import materialized, scratch_dir, use_utc
from murmuration.sinks import topics as T
from murmuration.sinks.keyed_table import KeyedTable
from murmuration.sources.feed import dedupe_positions, read_feed_stream
from murmuration.streaming import jobs as J
from murmuration.streaming import stages as S
from murmuration.streaming.routing import start_loading
from murmuration.streaming.running import BatchCounts

FEED_FILE = "tweet_feed.parquet"
WORD_COUNT_COLUMNS = ["date", "word", "count"]
DETAIL_COLUMNS = [*POSITION, "Positive", "Negative", "Neutral", "Mixed", "overallSentiment", "tweetText",
                  "tweetID", "userFollowers", "userID", "date"]


def feed_stream(spark: SparkSession, tables_dir: str, start: str = "earliest", ends_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    return read_feed_stream(spark, tables_dir, FEED_FILE, start=start, ends_dir=ends_dir)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked English tweets' daily word counts, kept by the streaming job."""
    root = scratch_dir(spark, "word-count-job")
    table = J.run_word_count_job(spark, feed_stream(spark, tables_dir), root)
    return table.read().select(*WORD_COUNT_COLUMNS)


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily word counts over every decodable tweet, kept by a stream."""
    root = scratch_dir(spark, "stream-word-counts")
    table = J.run_word_count_job(spark, feed_stream(spark, tables_dir), root, terms=None)
    return table.read().select(*WORD_COUNT_COLUMNS)


def stream_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest emitted count per key of the stream's changelog."""
    root = scratch_dir(spark, "stream-count-changelog")
    table = J.run_word_count_job(spark, feed_stream(spark, tables_dir), root, terms=None)
    return table.read().select(*WORD_COUNT_COLUMNS)


def watermarked_word_counts(spark: SparkSession, tables_dir: str, lateness: str = "1 hour") -> DataFrame:
    root = scratch_dir(spark, "watermarked-word-counts")
    table = J.run_watermarked_word_counts(spark, feed_stream(spark, tables_dir), root, lateness)
    return table.read().select(*WORD_COUNT_COLUMNS)


def _sentiment_tables(spark: SparkSession, tables_dir: str, n: int = 1000, min_followers: int = 1000,
                      seed: int = 42, tracked_only: bool = True) -> dict[str, KeyedTable]:
    root = scratch_dir(spark, "sentiment-entity-job")
    return J.run_sentiment_entity_job(
        spark, feed_stream(spark, tables_dir), root,
        lexicon_scorer(spark, tables_dir), gazetteer_detector(spark, tables_dir),
        min_followers=min_followers, n=n, seed=seed, terms=DEFAULT_TERMS if tracked_only else None,
    )


def sentiment_entity_job(spark: SparkSession, tables_dir: str, n: int = 1000, min_followers: int = 1000,
                         seed: int = 42) -> DataFrame:
    """The detail table the streaming sentiment job keeps, one row per sampled position."""
    tables = _sentiment_tables(spark, tables_dir, n, min_followers, seed)
    return tables["detail"].read().select(*DETAIL_COLUMNS)


def live_output_topics_job(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Publish all outputs of both jobs while the feed streams in, load the topics, and return the loaded entity rows.

    Both jobs share one root, so the feed is decoded once.
    """
    root = scratch_dir(spark, "live-topics")
    topics, loaded = f"{root}/topics", f"{root}/loaded"
    feed = feed_stream(spark, tables_dir)
    J.run_word_count_job(spark, feed, root, topics_dir=topics)
    tables = J.run_sentiment_entity_job(spark, feed, root, lexicon_scorer(spark, tables_dir),
                                        gazetteer_detector(spark, tables_dir), n=n, topics_dir=topics)
    load_topics(spark, topics, loaded, f"{root}/checkpoints/loaded")
    columns = [*POSITION, "entity_index", *DETAIL_COLUMNS[3:], "Entity", "Score", "Type"]
    key = T.TABLE_KEYS[T.ENTITY_TOPIC]
    if not KeyedTable(spark, f"{loaded}/{T.ENTITY_TOPIC}", key).exists():  # no tweet named an entity
        return tables["entities"].read().select(*columns)
    return T.read_loaded(spark, f"{loaded}/{T.ENTITY_TOPIC}", key).select(*columns)


def load_topics(spark: SparkSession, topics_dir: str, tables_root: str, checkpoint: str) -> None:
    """Load every landed message that the checkpoint has not seen into its topic's keyed table."""
    messages = T.read_topics(spark, topics_dir, stream=True)
    start_loading(messages, tables_root, checkpoint).awaitTermination()


def stream_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly label counts of sampled tweets of every language and term, kept by a stream."""
    tables = _sentiment_tables(spark, tables_dir, tracked_only=False)
    return tables["label_counts"].read().select("date", "overallSentiment", "count")


def stream_sentiment_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _sentiment_tables(spark, tables_dir)
    return tables["label_counts"].read().select("date", "overallSentiment", "count")


def read_tweet_stream(spark: SparkSession, tables_dir: str, start: str = "earliest", root: str | None = None) -> DataFrame:
    """Every record the subscription delivers, once per position, as landed by a file sink.

    With the same ``root`` a later call goes on where this one ended.
    """
    folders = J.StreamJobFolders(root or scratch_dir(spark, "read-tweet-stream"))
    feed = feed_stream(spark, tables_dir, start, folders.checkpoint("ends")).dropDuplicates(POSITION)
    q = (
        feed.writeStream.format("parquet")
        .option("path", folders.stage("records"))
        .option("checkpointLocation", folders.checkpoint("records"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(feed.schema).parquet(folders.stage("records")).select(
        *POSITION, "key", "value", "timestamp"
    )


def batch_metrics(spark: SparkSession, tables_dir: str, report: Callable[[str, int, dict[str, int]], None] | None = None) -> DataFrame:
    """Records, positions, rejects, admitted tweets and words of the word-count job's run, as its queries observe them.

    ``report`` gets the counts of every batch while the job runs.
    """
    counts = BatchCounts(report)
    spark.streams.addListener(counts)
    try:
        job = J.start_word_count_job(spark, feed_stream(spark, tables_dir), scratch_dir(spark, "batch-metrics"), available_now=True)
        totals = counts.totals(job.queries.values())
    finally:
        spark.streams.removeListener(counts)
    names = ("records", "positions", "rejects", "admitted", "words")
    return spark.createDataFrame([tuple(totals.get(name, 0) for name in names)], ", ".join(f"{name} bigint" for name in names))


def backfill_word_counts(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                         last_day: str | None = None, root: str | None = None) -> DataFrame:
    """Recompute the tracked daily counts of ``[first_day, last_day]`` from the whole landed feed.

    They become the stored rows of those days in the job tables under ``root``; other
    days are untouched. Records that don't decode go to the job's table of rejects.
    """
    root = root or scratch_dir(spark, "word-counts-backfill")
    folders = J.StreamJobFolders(root)
    table = KeyedTable(spark, folders.table("word_counts"), ["date", "word"])
    rejects = KeyedTable(spark, folders.table("rejects"), POSITION)
    decoded = materialized(S.decoded_rows(decoded_feed(spark, tables_dir)), "decoded")
    rejects.upsert(dedupe_positions(S.decoded_rejects(decoded)), rejects.last_batch() + 1)
    texts = dedupe_positions(S.decoded_tweets(decoded).select(*POSITION, "created_at", "text", "lang"))
    scope = F.lit(True)
    if first_day is not None:
        scope = scope & (F.col("date") >= F.lit(first_day))
    if last_day is not None:
        scope = scope & (F.col("date") <= F.lit(last_day))
    table.replace_where(count_tracked_words(texts).filter(scope), scope, table.last_batch() + 1)
    return table.read().filter(scope).select(*WORD_COUNT_COLUMNS)
