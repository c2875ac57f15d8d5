"""The input topic: landed feed records, read as a batch or as a stream.

A record is identified by its position ``(topic, partition, offset)``. The
landed feed may hold the same position more than once (a redelivery); those
copies are identical, so any one of them serves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.schemas import FEED_RECORD, POSITION
from murmuration.sinks.keyed_table import KeyedTable
from murmuration.sources.tables import read_table


def read_feed(spark: SparkSession, tables_dir: str, name: str = "tweet_feed") -> DataFrame:
    """The landed feed as a batch DataFrame of broker records."""
    return read_table(spark, tables_dir, name)


def dedupe_positions(records: DataFrame) -> DataFrame:
    """One row per position. Apply it after projecting to the needed columns,
    so the shuffle moves only those columns and not the raw record.

    Copies are identical, so grouping by all columns finds them too, and lets
    later filters run before the shuffle. Columns that can't be grouped (a nested
    tweet holds variants) leave the position alone to decide.
    """
    if any("variant" in kind or "map<" in kind for _, kind in records.dtypes):
        return records.dropDuplicates(POSITION)
    return records.distinct()


def _landed_path(folder: str, file_glob: str | None) -> str:
    """A path that finds landed tables whether each is one file or a folder of part files.

    Streams read the files inside a matching folder only if the path is a pattern,
    so a plain name becomes one that matches just itself.
    """
    if not file_glob:
        return folder
    if not any(c in file_glob for c in "*?[{"):
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"
    return f"{folder.rstrip('/')}/{file_glob}"


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    start: str = "earliest",
    max_files_per_trigger: int | None = None,
    ends_dir: str | None = None,
) -> DataFrame:
    """The feed as a streaming DataFrame from landed Parquet files in ``folder``.

    ``start='earliest'`` delivers every record already landed and then new ones;
    ``start='latest'`` skips what is landed at the first start, as a broker
    subscription at the end offsets would: it keeps only records past the highest
    landed offset of their topic partition. These offsets are kept in ``ends_dir``,
    which belongs beside the query's checkpoint: a restart reads them there, so what
    landed between two runs is delivered. They are one small row per topic
    partition, so they are broadcast.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    if start == "latest" and not ends_dir:
        raise ValueError("start='latest' needs a folder for the end offsets, ends_dir")
    path = _landed_path(folder, file_glob)
    reader = spark.readStream.schema(FEED_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    if start == "earliest":
        return stream
    ends = KeyedTable(spark, ends_dir, ["topic", "partition"])
    if not ends.exists():
        landed = spark.read.schema(FEED_RECORD).parquet(path)
        ends.upsert(landed.groupBy("topic", "partition").agg(F.max("offset").alias("_end_offset")), 0)
    joined = stream.join(F.broadcast(ends.read()), ["topic", "partition"], "left")
    keep: Column = F.col("_end_offset").isNull() | (F.col("offset") > F.col("_end_offset"))
    return joined.filter(keep).select(*FEED_RECORD.fieldNames())


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = "tweets", start: str = "earliest"
) -> DataFrame:
    """The feed straight from a broker, with the same columns as the landed feed.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )
