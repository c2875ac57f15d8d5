"""The stages of the streaming jobs, each a query with its own checkpoint.

1. **decode**: feed records -> one row per position (state de-duplicates
   redelivered positions) -> typed fields or a reject reason. Written to an
   exactly-once Parquet file sink that every later stage reads as a stream,
   so the JSON is parsed once for all jobs.
2. **word counts**: decoded tweets -> tokens -> ``(date, word)`` counts kept
   in the state store and upserted into a keyed table after every batch.
3. **scored**: decoded tweets -> tracked, well-followed, sampled -> scores and
   entities, computed once and written to a file sink.
4. **fan-out**: scored rows -> detail rows, entity rows and hourly label
   counts, three queries upserting three keyed tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmuration.functions.text import tokenize
from murmuration.functions.time import DAY_FORMAT, HOUR_FORMAT, SECOND_FORMAT, parse_created_at, render
from murmuration.operators.decode import decode_records
from murmuration.operators.entities import Detector
from murmuration.operators.filters import DEFAULT_LANGUAGES, DEFAULT_TERMS, more_followers_than, sampled, tracked
from murmuration.operators.sentiment import Scorer, score_tweets
from murmuration.schemas import POSITION, SCORES
from murmuration.sinks.keyed_table import KeyedTable
from murmuration.sinks.topics import append_to_folder, publish_output

DECODED_FIELDS = {
    "id": "tweet.id",
    "created_at": "tweet.created_at",
    "text": "tweet.text",
    "lang": "tweet.lang",
    "user_id": "tweet.user.id",
    "followers_count": "tweet.user.followers_count",
}

ENTITY_ROW = "array<struct<begin:int,Entity:string,Score:double,Type:string>>"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """The fields that the jobs need of each decoded record; the raw value only of rejects."""
    return decoded.select(
        *POSITION,
        "timestamp",
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        *[F.col(path).alias(name) for name, path in DECODED_FIELDS.items()],
    )


def decode_stage(feed: DataFrame, dedupe_horizon: str | None = None, observe: bool = True) -> DataFrame:
    """One row per position with the decoded fields, or the raw value and reason of a reject.

    Without ``dedupe_horizon`` the state remembers every position ever seen, so
    a redelivery of any age is dropped. With a horizon such as ``"1 day"`` a
    redelivery is only recognised within that span of broker time, and state
    stays bounded.
    """
    if observe:
        feed = feed.observe("feed_records", F.count(F.lit(1)).alias("records"))
    # Decoded first: the shuffle by position then carries the chosen fields and not the raw records.
    rows = decoded_rows(decode_records(feed))
    if dedupe_horizon:
        rows = rows.withWatermark("timestamp", dedupe_horizon).dropDuplicatesWithinWatermark(POSITION)
    else:
        rows = rows.dropDuplicates(POSITION)
    if observe:
        rows = rows.observe(
            "feed_positions",
            F.count(F.lit(1)).alias("positions"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejects"),
        )
    return rows


def start_decode(feed: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute", dedupe_horizon: str | None = None) -> StreamingQuery:
    rows = decode_stage(feed, dedupe_horizon)
    writer = rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def read_stage(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stage's file-sink output as a stream; only committed files are read. The stage may still be about to start."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(like.schema).parquet(path)


def decoded_tweets(stage: DataFrame) -> DataFrame:
    return stage.filter(F.col("reject_reason").isNull()).drop("reject_reason", "value")


def decoded_rejects(stage: DataFrame) -> DataFrame:
    return stage.filter(F.col("reject_reason").isNotNull()).select(
        *POSITION, "value", F.col("reject_reason").alias("reason")
    )


def word_count_updates(tweets: DataFrame, admit: Column | None = None, period: str = "day",
                       observe: bool = True) -> DataFrame:
    """Streaming ``(date, word, count)``: cumulative counts, no expiry."""
    if admit is not None:
        tweets = tweets.filter(admit)
    if observe:
        tweets = tweets.observe("word_admitted", F.count(F.lit(1)).alias("admitted"))
    fmt = DAY_FORMAT if period == "day" else HOUR_FORMAT
    words = tweets.select(
        render(parse_created_at(F.col("created_at")), fmt).alias("date"),
        F.explode(tokenize(F.col("text"))).alias("word"),
    ).filter(F.col("date").isNotNull())
    if observe:
        words = words.observe("word_tokens", F.count(F.lit(1)).alias("words"))
    return words.groupBy("date", "word").agg(F.count(F.lit(1)).alias("count"))


def upsert_each_batch(table: KeyedTable, topic: str | None = None, topics_dir: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function upserting every micro-batch as the table's next batch.

    A replayed epoch writes its rows once more, so replays change nothing. With
    ``topics_dir`` the same rows are also published to ``topic`` there.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        number = table.last_batch() + 1
        if not topics_dir:
            table.upsert(batch, number)
            return
        batch.persist()
        try:
            append_to_folder(publish_output(batch, topic), topics_dir, number)
            table.upsert(batch, number)
        finally:
            batch.unpersist()

    return write


def start_upserts(updates: DataFrame, table: KeyedTable, checkpoint: str, output_mode: str = "update",
                  available_now: bool = True, interval: str = "1 minute", topic: str | None = None,
                  topics_dir: str | None = None) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_each_batch(table, topic, topics_dir))
    )
    return _trigger(writer, available_now, interval).start()


def scored_stage(tweets: DataFrame, scorer: Scorer, detector: Detector, min_followers: int = 1000, n: int = 1000,
                 seed: int = 42, terms: Iterable[str] | None = DEFAULT_TERMS,
                 languages: Iterable[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Tracked tweets (all tweets when ``terms`` is None) of well-followed authors,
    sampled, each scored and searched once."""
    if terms is not None:
        tweets = tweets.filter(tracked(F.col("lang"), F.col("text"), terms, languages))
    chosen = tweets.filter(more_followers_than(F.col("followers_count"), min_followers)).filter(
        sampled(F.col("id"), n, seed)
    )
    scored = score_tweets(chosen, scorer)
    ts = parse_created_at(F.col("created_at"))
    return scored.select(
        *POSITION,
        *SCORES,
        "overallSentiment",
        F.col("text").alias("tweetText"),
        F.col("id").alias("tweetID"),
        F.col("followers_count").cast("bigint").alias("userFollowers"),
        F.col("user_id").cast("bigint").alias("userID"),
        render(ts, SECOND_FORMAT).alias("date"),
        render(ts, HOUR_FORMAT).alias("hour"),
        detector(F.col("text")).cast(ENTITY_ROW).alias("entities"),
    )


def start_scored(tweets: DataFrame, out_path: str, checkpoint: str, scorer: Scorer, detector: Detector,
                 available_now: bool = True, interval: str = "1 minute", **params) -> StreamingQuery:
    rows = scored_stage(tweets, scorer, detector, **params)
    writer = rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


DETAIL_OUTPUT = [*POSITION, *SCORES, "overallSentiment", "tweetText", "tweetID", "userFollowers", "userID", "date"]


def detail_updates(scored: DataFrame) -> DataFrame:
    return scored.select(*DETAIL_OUTPUT)


def entity_updates(scored: DataFrame) -> DataFrame:
    """One row per found entity, keyed by input position and entity order."""
    return scored.select(*DETAIL_OUTPUT, F.posexplode("entities").alias("entity_index", "e")).select(
        *POSITION, F.col("entity_index").cast("int"), *DETAIL_OUTPUT[3:],
        F.col("e.Entity").alias("Entity"), F.col("e.Score").alias("Score"), F.col("e.Type").alias("Type"),
    )


def label_count_updates(scored: DataFrame) -> DataFrame:
    return (
        scored.select(F.col("hour").alias("date"), "overallSentiment")
        .filter(F.col("date").isNotNull() & F.col("overallSentiment").isNotNull())
        .groupBy("date", "overallSentiment")
        .agg(F.count(F.lit(1)).alias("count"))
    )
