"""Streams of output messages: routed to one table per topic, or loaded as keyed tables.

Routed tables keep every message once, keyed by its position; loaded tables
hold the decoded rows keyed as their topic says. Both append numbered batches
to keyed tables, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmuration.functions.envelope import parse_messages
from murmuration.sinks import topics as T
from murmuration.sinks.keyed_table import KeyedTable

MESSAGE_POSITION = ["topic", "partition", "offset"]
ROUTES = "_routes"


def _topics_in(batch: DataFrame, limit: int = 1000) -> list[str]:
    found = [r.topic for r in batch.select("topic").distinct().limit(limit + 1).collect()]
    if len(found) > limit:
        raise ValueError(f"a batch mixes more than {limit} topics")
    return sorted(t for t in found if t is not None)


def start_routing(messages: DataFrame, tables_root: str, checkpoint: str,
                  overrides: Mapping[str, str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Write each topic's messages to the table of its topic, once per message position."""
    spark = messages.sparkSession
    routes = KeyedTable(spark, f"{tables_root}/{ROUTES}", ["topic"])

    def route(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            names = {}
            for topic in _topics_in(batch):
                name = T.table_name(topic, overrides)
                table = KeyedTable(spark, f"{tables_root}/{name}", MESSAGE_POSITION)
                table.upsert(batch.filter(F.col("topic") == topic), table.last_batch() + 1)
                names[topic] = name
            if names:
                routes.upsert(spark.createDataFrame(list(names.items()), "topic string, table_name string"),
                              routes.last_batch() + 1)
        finally:
            batch.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def routed_counts(spark: SparkSession, tables_root: str, topics: Iterable[str] = T.OUTPUT_TOPICS,
                  overrides: Mapping[str, str] | None = None) -> DataFrame:
    """One row per topic: its table and the number of messages it holds.

    Covers every routed topic, and those of ``topics`` that have had no message, with 0.
    """
    routes = KeyedTable(spark, f"{tables_root}/{ROUTES}", ["topic"])
    tables = {r.topic: r.table_name for r in routes.read().collect()} if routes.exists() else {}
    silent = [(t, T.table_name(t, overrides), 0) for t in topics if t not in tables]
    counts = spark.createDataFrame(silent, "topic string, table_name string, messages bigint")
    for topic, name in tables.items():
        rows = KeyedTable(spark, f"{tables_root}/{name}", MESSAGE_POSITION).read().filter(F.col("topic") == topic)
        one = rows.agg(F.lit(topic).alias("topic"), F.lit(name).alias("table_name"), F.count("*").alias("messages"))
        counts = counts.unionByName(one)
    return counts


def start_loading(messages: DataFrame, tables_root: str, checkpoint: str,
                  overrides: Mapping[str, str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Decode each known topic's messages by their carried schema and upsert them by the topic's key.

    A batch is parsed once for all topics; the raw value is kept of rejects only.
    """
    spark = messages.sparkSession
    paths = {topic: f"{tables_root}/{T.table_name(topic, overrides)}" for topic in T.OUTPUT_TOPICS}

    def load(batch: DataFrame, epoch: int) -> None:
        parsed = parse_messages(batch.filter(F.col("topic").isin(*paths)))
        parsed = parsed.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))).persist()
        try:
            for topic in _topics_in(parsed):
                T.load_topic(spark, parsed.filter(F.col("topic") == topic), paths[topic], T.TABLE_KEYS[topic])
        finally:
            parsed.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
