"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and lets Spark see the
    table's true size when it plans the joins that follow.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key(doc_id: Column, text: Column) -> Column:
    """A number that names a document in joins: its id or, without one, a hash of its text above all ids."""
    hashed = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)
    return F.coalesce(doc_id.cast("long"), hashed)


def fold_of(doc_id: Column) -> Column:
    """The document's fold, 0 to 3, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4, F.lit(0))


HELD_OUT_FOLD = 2


MARK_BITS = 1 << 26


def marks(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for every number in ``column``, at its last digits; the driver gets at most MARK_BITS bits.

    The size is fixed, so other numbers share these bits once there are very many.
    """
    bit = F.col(column).bitwiseAND(F.lit(MARK_BITS - 1)) + 1  # bitmaps count from 1
    bits = np.zeros(MARK_BITS // 8, np.uint8)
    maps = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("map"))
    for row in maps.where("bucket IS NOT NULL").toLocalIterator():
        part = np.frombuffer(bytes(row.map), np.uint8)
        bits[(row.bucket - 1) * len(part) : row.bucket * len(part)] = part
    return bits


def marked(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether the bit of each number is set: true for all numbers that were marked, and maybe for some others."""
    at = numbers.astype(np.int64) & (MARK_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def marked_rows(bits: Broadcast, at: int, wanted: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function on batches that keeps the rows whose number in column ``at`` is marked, or those where it is not.

    Put before a join, it spares the rows without a partner the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(bits.value, batch.column(at).to_numpy()) == wanted))

    return run
