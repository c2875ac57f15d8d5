"""Publishing outputs as topic messages and loading stored tables in key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.envelope import decode_envelope as decode_messages
from murmuration.functions.envelope import encode_envelope as encode_rows
from murmuration.operators.entities import entity_rows
from murmuration.operators.sentiment import detail_hour, hourly_label_counts
from murmuration.plans.sentiment import gazetteer_detector, job_detail_rows, tracked_tweets
from murmuration.plans.words import count_tracked_words
from murmuration.schemas import STORED_KEY
from murmuration.session import materialized, scratch_dir
from murmuration.sinks import topics as T
from murmuration.sources.jdbc import read_in_ranges
from murmuration.sources.tables import read_table, table_path


def output_messages(spark: SparkSession, tables_dir: str, n: int = 1000) -> dict[str, DataFrame]:
    """The outputs of the word-count and sentiment jobs as ``(topic, key, value)`` messages, by topic.

    The feed is decoded once and the sample scored once, for all outputs.
    """
    admitted = materialized(tracked_tweets(spark, tables_dir), "tracked-tweets")
    detail = materialized(job_detail_rows(spark, tables_dir, n=n, admitted=admitted), "detail-rows")
    outputs = {
        T.WORD_COUNT_TOPIC: count_tracked_words(admitted),
        T.DETAIL_TOPIC: detail,
        T.ENTITY_TOPIC: entity_rows(detail, gazetteer_detector(spark, tables_dir)),
        T.LABEL_COUNT_TOPIC: hourly_label_counts(detail, detail_hour(F.col("date"))),
    }
    return {topic: T.publish_output(rows, topic) for topic, rows in outputs.items()}


def publish_output_topics(spark: SparkSession, tables_dir: str, topics_dir: str | None = None) -> DataFrame:
    """Land every output topic under ``topics_dir``; return the word-count topic's messages."""
    topics_dir = topics_dir or scratch_dir(spark, "output-topics")
    messages = output_messages(spark, tables_dir)
    for topic, rows in messages.items():
        rows.write.mode("append").parquet(f"{topics_dir}/{topic}")
    return spark.read.parquet(f"{topics_dir}/{T.WORD_COUNT_TOPIC}")


def encode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_rows(read_table(spark, tables_dir, "detail_store"), STORED_KEY)


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = decode_messages(encode_envelope(spark, tables_dir))
    return rows


def load_stored_table(spark: SparkSession, tables_dir: str, lower: int = 0, upper: int = 1000,
                      ranges: int = 4, name: str = "detail_store") -> DataFrame:
    """Read a stored table in ``ranges`` parallel ranges of ``__connect_offset``."""
    return read_in_ranges(spark, table_path(tables_dir, name), "__connect_offset", lower, upper, ranges)
