"""Output topics: publishing tables as enveloped messages, routing and loading them.

Offline, a topic is a folder of landed records with the broker columns
``topic, partition, offset, key, value``; with the Kafka connector
on the classpath the same messages go to a broker.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions.envelope import decode_envelope, envelope, json_key
from murmuration.schemas import POSITION, TOPIC_RECORD
from murmuration.sinks.keyed_table import KeyedTable

WORD_COUNT_TOPIC = "twitter-word-counts"
LABEL_COUNT_TOPIC = "twittersentiment"
DETAIL_TOPIC = "twittersentimentdetail"
ENTITY_TOPIC = "TwitterSentimentWithEntities"
OUTPUT_TOPICS = (WORD_COUNT_TOPIC, LABEL_COUNT_TOPIC, DETAIL_TOPIC, ENTITY_TOPIC)

# Where each topic lands unless the caller overrides it; other topics use their own name.
DEFAULT_TABLES = {LABEL_COUNT_TOPIC: "twittersentimentaggregate"}

LANDED = "landed"

# The key of each topic's table: counts by their group, rows by input position.
TABLE_KEYS = {
    WORD_COUNT_TOPIC: ["date", "word"],
    LABEL_COUNT_TOPIC: ["date", "overallSentiment"],
    DETAIL_TOPIC: list(POSITION),
    ENTITY_TOPIC: [*POSITION, "entity_index"],
}

# The types of the columns that message keys may hold.
KEY_FIELDS = "topic string, partition int, offset bigint, entity_index int, date string, word string, overallSentiment string"


def publish(rows: DataFrame, topic: str, key: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """``(topic, key, value)`` messages: the key columns as a JSON object and the
    payload columns (default: all) as a one-line envelope."""
    payload = list(payload) if payload is not None else list(rows.columns)
    return rows.select(
        F.lit(topic).alias("topic"),
        json_key(key).alias("key"),
        envelope(rows, payload).alias("value"),
    )


def publish_output(rows: DataFrame, topic: str) -> DataFrame:
    """A job output's rows as messages of its topic.

    Counts carry their key in the payload too; of detail and entity rows the
    position is in the message key alone.
    """
    key = TABLE_KEYS[topic]
    beside = [c for c in rows.columns if c not in POSITION and c != "entity_index"]
    return publish(rows, topic, key, beside)


def append_to_folder(messages: DataFrame, topics_dir: str, batch: int, partitions: int = 64) -> None:
    """Land a batch of messages under ``topics_dir`` with the positions a broker would give them.

    A key always lands in the same partition, and later batches get higher
    offsets. Landing a batch again repeats its messages at the same positions.
    Every call has a folder of its own, so outputs may land at the same time.
    """
    placed = messages.withColumn("partition", F.pmod(F.hash("key"), F.lit(partitions)))
    order = F.row_number().over(Window.partitionBy("topic", "partition").orderBy("key", "value"))
    placed = placed.withColumn("offset", F.lit(batch).cast("long") * (1 << 32) + order - 1)
    placed.select(*TOPIC_RECORD.fieldNames()).write.parquet(f"{topics_dir}/{LANDED}={uuid.uuid4().hex}")


def read_topics(spark: SparkSession, topics_dir: str, stream: bool = False) -> DataFrame:
    """All messages landed under ``topics_dir``, as a batch or a stream."""
    reader = (spark.readStream if stream else spark.read).schema(TOPIC_RECORD)
    return reader.parquet(f"{topics_dir}/{LANDED}=*").select(*TOPIC_RECORD.fieldNames())


def table_name(topic: str, overrides: Mapping[str, str] | None = None) -> str:
    names = dict(DEFAULT_TABLES)
    names.update(overrides or {})
    return names.get(topic, topic)


def write_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send ``(topic, key, value)`` messages to a broker (needs the Kafka connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def load_topic(spark: SparkSession, messages: DataFrame, table_path: str, key: Sequence[str]) -> DataFrame:
    """Decode one topic's messages by the schema each carries and upsert them by ``key``.

    Of several messages for one key, the one at the highest position
    ``(partition, offset)`` wins, in this batch and against stored rows, so
    replays and out-of-order delivery change nothing. Key columns that the
    payload lacks come from the message key. Returns the rejects.
    """
    renamed = {"partition": "_msg_partition", "offset": "_msg_offset", "key": "_msg_key"}
    rows, rejects = decode_envelope(messages.withColumnsRenamed(renamed), keep=list(renamed.values()))
    in_key = F.from_json("_msg_key", KEY_FIELDS)
    rows = rows.withColumns({c: in_key[c] for c in key if c not in rows.columns})
    table = KeyedTable(spark, table_path, key, version=["_msg_partition", "_msg_offset"])
    # A key's messages share a partition, so their offsets order them.
    null_keys = table.upsert(rows.drop("_msg_key"), table.last_batch() + 1, order=F.col("_msg_offset"))
    null_keys = null_keys.select("_msg_partition", "_msg_offset", F.lit("null_key").alias("reject_reason"))
    back = {new: old for old, new in renamed.items()}
    return rejects.unionByName(null_keys, allowMissingColumns=True).withColumnsRenamed(back)


def read_loaded(spark: SparkSession, table_path: str, key: Sequence[str]) -> DataFrame:
    """A loaded topic table without its message-position columns."""
    table = KeyedTable(spark, table_path, key, version=["_msg_partition", "_msg_offset"])
    return table.read().drop("_msg_partition", "_msg_offset")
