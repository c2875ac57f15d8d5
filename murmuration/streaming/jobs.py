"""The two streaming jobs and the stream reports built on them.

A job keeps everything it owns under one root folder: stage outputs, one
checkpoint per query and the keyed output tables. Restarting a job with the
same root resumes every query from its checkpoint; records already counted
are not counted again and none is lost.

``run_...`` works off what has landed, stage after stage, and returns the tables.
``start_...`` returns at once with a handle on the running queries, which go on
until it is stopped (``streaming.running.RunningJob``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.time import DAY_FORMAT, parse_created_at, render
from murmuration.functions.text import tokenize
from murmuration.operators.entities import Detector
from murmuration.operators.filters import DEFAULT_LANGUAGES, DEFAULT_TERMS, require_int, tracked
from murmuration.operators.sentiment import Scorer
from murmuration.schemas import POSITION
from murmuration.sinks import topics as T
from murmuration.sinks.keyed_table import KeyedTable
from murmuration.streaming import stages as S
from murmuration.streaming.running import RunningJob


class StreamJobFolders:
    """The folders of a job under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def stage(self, name: str) -> str:
        return f"{self.root}/stages/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def _decode(spark: SparkSession, feed: DataFrame, folders: StreamJobFolders, job: RunningJob,
            dedupe_horizon: str | None = None) -> DataFrame:
    """Start the decode stage and the table of its rejects; return its output as a stream."""
    job.add({"decoded": S.start_decode(feed, folders.stage("decoded"), folders.checkpoint("decoded"), job.available_now,
                                       job.interval, dedupe_horizon)})
    decoded = S.read_stage(spark, folders.stage("decoded"), S.decode_stage(feed, observe=False))
    job.tables["rejects"] = KeyedTable(spark, folders.table("rejects"), POSITION)
    job.add({"rejects": S.start_upserts(S.decoded_rejects(decoded), job.tables["rejects"], folders.checkpoint("rejects"),
                                        "append", job.available_now, job.interval)})
    return decoded


def start_word_count_job(spark: SparkSession, feed: DataFrame, root: str, terms: Iterable[str] | None = DEFAULT_TERMS,
                         languages: Iterable[str] = DEFAULT_LANGUAGES, period: str = "day",
                         topics_dir: str | None = None, dedupe_horizon: str | None = None,
                         available_now: bool = False, interval: str = "1 minute") -> RunningJob:
    """Daily word counts of admitted tweets, upserted by ``(date, word)`` after every batch.

    The tables are ``word_counts`` and ``rejects``, the records that don't decode.
    ``terms=None`` admits every decodable tweet (no language or term filter).
    With ``topics_dir`` every changed count is also published there as a message.
    ``dedupe_horizon`` bounds the state that recognises redeliveries (``stages.decode_stage``).
    """
    folders, job = StreamJobFolders(root), RunningJob(available_now, interval)
    tweets = S.decoded_tweets(_decode(spark, feed, folders, job, dedupe_horizon))
    admit = None if terms is None else tracked(F.col("lang"), F.col("text"), terms, languages)
    table = job.tables["word_counts"] = KeyedTable(spark, folders.table("word_counts"), ["date", "word"])
    job.add({"word_counts": S.start_upserts(S.word_count_updates(tweets, admit, period), table, folders.checkpoint("word_counts"),
                                            "update", available_now, interval, T.WORD_COUNT_TOPIC, topics_dir)})
    return job


def run_word_count_job(spark: SparkSession, feed: DataFrame, root: str, **options) -> KeyedTable:
    """Bring the word counts up to date with what has landed; ``options`` are those of ``start_word_count_job``."""
    return start_word_count_job(spark, feed, root, available_now=True, **options).tables["word_counts"]


def rejects_table(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined records of a job: position, raw value and reason."""
    return KeyedTable(spark, StreamJobFolders(root).table("rejects"), POSITION).read()


def start_sentiment_entity_job(spark: SparkSession, feed: DataFrame, root: str, scorer: Scorer, detector: Detector,
                               min_followers: int = 1000, n: int = 1000, seed: int = 42,
                               terms: Iterable[str] | None = DEFAULT_TERMS, topics_dir: str | None = None,
                               dedupe_horizon: str | None = None, available_now: bool = False,
                               interval: str = "1 minute") -> RunningJob:
    """Score each sampled tweet once and keep the detail, entity and hourly-count tables.

    ``terms=None`` scores every decodable tweet, with no language or term admission.
    With ``topics_dir`` every new row and changed count is also published there.
    ``dedupe_horizon`` is as in ``start_word_count_job``, and so is the table ``rejects``.

    The scored rows are written once to a file sink; the three outputs each
    stream from it with their own checkpoint, so they agree on every tweet.
    """
    require_int("min_followers", min_followers)
    require_int("N", n, minimum=1)
    require_int("seed", seed)
    folders, job = StreamJobFolders(root), RunningJob(available_now, interval)
    tweets = S.decoded_tweets(_decode(spark, feed, folders, job, dedupe_horizon))
    params = dict(min_followers=min_followers, n=n, seed=seed, terms=terms)
    job.add({"scored": S.start_scored(tweets, folders.stage("scored"), folders.checkpoint("scored"), scorer, detector,
                                      available_now, interval, **params)})
    scored = S.read_stage(spark, folders.stage("scored"), S.scored_stage(tweets, scorer, detector, **params))
    tables = {
        "detail": KeyedTable(spark, folders.table("detail"), POSITION),
        "entities": KeyedTable(spark, folders.table("entities"), [*POSITION, "entity_index"]),
        "label_counts": KeyedTable(spark, folders.table("label_counts"), ["date", "overallSentiment"]),
    }
    outputs = [
        ("detail", S.detail_updates(scored), "append", T.DETAIL_TOPIC),
        ("entities", S.entity_updates(scored), "append", T.ENTITY_TOPIC),
        ("label_counts", S.label_count_updates(scored), "update", T.LABEL_COUNT_TOPIC),
    ]
    job.tables.update(tables)
    job.add({
        name: S.start_upserts(updates, tables[name], folders.checkpoint(name), mode, available_now, interval, topic, topics_dir)
        for name, updates, mode, topic in outputs
    })
    return job


def run_sentiment_entity_job(spark: SparkSession, feed: DataFrame, root: str, scorer: Scorer, detector: Detector,
                             **options) -> dict[str, KeyedTable]:
    """Bring the outputs up to date with what has landed; ``options`` are those of ``start_sentiment_entity_job``."""
    return start_sentiment_entity_job(spark, feed, root, scorer, detector, available_now=True, **options).tables


def run_watermarked_word_counts(spark: SparkSession, feed: DataFrame, root: str, lateness: str = "1 hour") -> KeyedTable:
    """Daily word counts with a lateness bound on posting time.

    The watermark trails the newest posting time by ``lateness``; a day's
    count state is dropped once the watermark passes the day's end, and tweets
    posted on a closed day are ignored, so state stays bounded.
    """
    folders, job = StreamJobFolders(root), RunningJob(available_now=True)
    tweets = S.decoded_tweets(_decode(spark, feed, folders, job)).withColumn("posted", parse_created_at(F.col("created_at")))
    words = (
        tweets.filter(F.col("posted").isNotNull())
        .withWatermark("posted", lateness)
        .select("posted", F.explode(tokenize(F.col("text"))).alias("word"))
        .groupBy(F.window("posted", "1 day").alias("day"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(render(F.col("day.start"), DAY_FORMAT).alias("date"), "word", "count")
    )
    table = KeyedTable(spark, folders.table("word_counts"), ["date", "word"])
    job.add({"word_counts": S.start_upserts(words, table, folders.checkpoint("word_counts"), "update")})
    return table
