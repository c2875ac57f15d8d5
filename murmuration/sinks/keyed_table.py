"""A keyed Parquet table written as an append-only log and read as newest-row-per-key.

Each write appends one numbered batch folder ``batch=<n>``; a row carries
``_seq`` (its order within the batch) and ``_deleted`` (a tombstone flag).
Reading takes, for every key, the row with the largest ``(batch, _seq)`` and
drops tombstones. So

* an upsert **replaces** the stored row of a key and never adds to it,
* replaying a batch (after a task, executor or driver failure) appends rows
  identical to the ones already there and changes nothing,
* a missing table is created by the first write, and a batch with new columns
  extends the table (Parquet schema merging), older rows reading null,
* no file is ever rewritten or removed, so a reader never sees a half-replaced
  table and nothing outside the table's own batches is touched.

The newest-row-per-key read is one hash aggregate on the key, with partial
aggregation before the shuffle; a hot key costs one partial row per task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
SNAPSHOT = "snapshot"
SEQ = "_seq"
DELETED = "_deleted"
INTERNAL = (BATCH, SNAPSHOT, SEQ, DELETED)

# Spark writes this file when all rows of a folder are in place; a folder without it doesn't count yet.
_COMPLETE = re.compile(r"/batch=(\d+)/snapshot=(true|false)/_SUCCESS$")


class KeyedTable:
    """A table at ``path`` whose rows are identified by the ``key`` columns."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], version: Sequence[str] = ()):
        """``version`` names stored columns that decide which row of a key is
        newest before the batch number does, such as a message's position when
        messages may arrive out of order."""
        if not key:
            raise ValueError("a keyed table needs at least one key column")
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.version = list(version)

    def _newest_first(self) -> Column:
        return F.struct(*[F.col(c) for c in self.version], F.col(BATCH), F.col(SEQ))

    def _complete(self, snapshot: str) -> list[int]:
        """The numbers of all completely written batches or snapshots, from one listing; no file is opened."""
        jvm = self.spark._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{BATCH}=*/{SNAPSHOT}={snapshot}/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(int(_COMPLETE.search(f.getPath().toString()).group(1)) for f in found)

    def _log(self, batches: Sequence[int], snapshot: int = -1) -> DataFrame:
        """The rows of these batches and of one snapshot; no other folder is read."""
        folders = [f"{self.path}/{BATCH}={n}/{SNAPSHOT}=false" for n in batches]
        folders += [f"{self.path}/{BATCH}={snapshot}/{SNAPSHOT}=true"] * (snapshot >= 0)
        if not folders:
            raise FileNotFoundError(f"no table at {self.path}")
        reader = self.spark.read.option("mergeSchema", "true").option("basePath", self.path)
        return reader.parquet(*folders).withColumn(BATCH, F.col(BATCH).cast("long"))

    def exists(self) -> bool:
        return self.last_batch() >= 0

    def last_batch(self) -> int:
        """The highest batch number completely written so far; -1 if none."""
        return max(self._complete("false"), default=-1)

    def last_snapshot(self) -> int:
        """The batch number of the newest complete compaction snapshot; -1 if none."""
        return max(self._complete("true"), default=-1)

    def compact(self) -> int:
        """Write the current table as a snapshot and return the last batch it covers.

        Later reads take the newest complete snapshot and the batches after the
        one it covers, so read cost stops growing with the number of upserts.
        Writers may go on meanwhile: batches behind one that is still missing are
        left to later reads. Nothing is deleted.
        """
        covered = self._unbroken()
        if covered <= self.last_snapshot():
            return self.last_snapshot()
        current = self._current(upto=covered).withColumn(SEQ, F.lit(0).cast("long")).withColumn(DELETED, F.lit(False))
        self._write(current, covered, "true")
        return covered

    def _unbroken(self) -> int:
        """The last complete batch with none missing before it: a missing one may still be on its way."""
        complete = self._complete("false")
        return next((n for n, following in zip(complete, [*complete[1:], None], strict=True) if following != n + 1), -1)

    def null_key(self) -> Column:
        cond = F.lit(False)
        for k in self.key:
            cond = cond | F.col(k).isNull()
        return cond

    def upsert(self, rows: DataFrame, batch: int, order: Column | None = None) -> DataFrame:
        """Append ``rows`` as batch ``batch``; return the rejected rows (null key).

        Within the batch the last row per key by ``order`` wins; without an
        order, the batch must hold one row per key. Rows with a null key
        column are rejected and never stored.
        """
        missing = [k for k in self.key if k not in rows.columns]
        if missing:
            raise ValueError(f"rows lack key columns {missing}")
        rejected = rows.filter(self.null_key())
        good = rows.filter(~self.null_key())
        seq = order if order is not None else F.lit(0)
        staged = good.withColumn(SEQ, seq.cast("long")).withColumn(DELETED, F.lit(False))
        if order is not None:
            value_cols = [c for c in staged.columns if c not in self.key]
            rank = F.struct(*[F.col(c) for c in self.version], F.col(SEQ))
            newest = staged.groupBy(*self.key).agg(F.max_by(F.struct(*value_cols), rank).alias("_row"))
            staged = newest.select(*self.key, "_row.*")
        self._append(staged, batch)
        return rejected

    def replace_where(self, rows: DataFrame, scope: Column, batch: int) -> None:
        """Make the stored rows matching ``scope`` exactly ``rows``.

        Stored keys in scope that ``rows`` lacks get tombstones; ``rows`` and
        the tombstones are appended together as one batch.
        """
        staged = rows.filter(~self.null_key()).withColumn(SEQ, F.lit(0).cast("long")).withColumn(
            DELETED, F.lit(False)
        )
        if self.exists():
            gone = (
                self.read().filter(scope).select(*self.key)
                .join(staged.select(*self.key), self.key, "left_anti")
            )
            tombstones = gone.withColumn(SEQ, F.lit(1).cast("long")).withColumn(DELETED, F.lit(True))
            staged = staged.unionByName(tombstones, allowMissingColumns=True)
        self._append(staged, batch)

    def remove(self, keys: DataFrame, batch: int) -> None:
        """Take the rows with these keys out of the table; keys that it lacks change nothing."""
        gone = keys.select(*self.key).distinct().withColumn(SEQ, F.lit(0).cast("long")).withColumn(DELETED, F.lit(True))
        self._append(gone, batch)

    def _append(self, staged: DataFrame, batch: int) -> None:
        if batch < 0:
            raise ValueError("batch numbers start at 0")
        self._write(staged, batch, "false")

    def _write(self, staged: DataFrame, batch: int, snapshot: str) -> None:
        """Write into the batch's own folder: writers of other batches keep their unfinished files elsewhere."""
        writer = staged.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{BATCH}={batch}/{SNAPSHOT}={snapshot}")

    def changes(self) -> DataFrame:
        """Every stored row version in write order: the table's changelog."""
        return self._log(self._complete("false")).filter(~F.col(DELETED)).drop(DELETED, SNAPSHOT)

    def read(self) -> DataFrame:
        """The current table: the newest row of every key, tombstones dropped.

        Only the newest complete snapshot and the batches after it are read.
        """
        return self._current()

    def _current(self, upto: int | None = None) -> DataFrame:
        start = max((n for n in self._complete("true") if upto is None or n <= upto), default=-1)
        log = self._log([n for n in self._complete("false") if n > start and (upto is None or n <= upto)], start)
        value_cols = [c for c in log.columns if c not in self.key and c not in INTERNAL]
        newest = log.groupBy(*self.key).agg(
            F.max_by(F.struct(*value_cols, F.col(DELETED)), self._newest_first()).alias("_row")
        )
        return newest.filter(~F.col(f"_row.{DELETED}")).select(
            *self.key, *[F.col(f"_row.{c}").alias(c) for c in value_cols]
        )
