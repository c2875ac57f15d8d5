"""Benchmark decontamination: size-partitioned MinHash containment search.

A test item is a few dozen words inside a document of thousands, so their plain
similarity is near zero. Items are therefore partitioned by size, and a document
is cut into overlapping windows as long as the items of each partition; there the
similarity that a given containment implies is large (the idea of LSH Ensemble,
Zhu et al. 2016, with windows in place of whole domains). A window and an item
that share a minimum under any of the hash functions are candidates, confirmed
by counting the item's shingles in the whole document.

The items are indexed in blocks of bounded size and broadcast; documents are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.text_arrays import SET_BITS, Slice, shingle_hashes, shingle_sets, slices

WIDTH = 5
CONTAINED = 0.8
HASHES = 32
BLOCK_ITEMS = 10_000
_rng = np.random.default_rng(2)
_FACTORS = _rng.integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_TABLE = 1 << 16


@dataclass
class SizeClass:
    """Items with up to ``size`` shingles; per hash function the minima in order and whose they are."""

    size: int
    minima: np.ndarray
    owners: np.ndarray
    seen: np.ndarray


@dataclass
class ItemBlock:
    """A bounded number of items: ids, sorted shingle sets and their size classes."""

    ids: list[int]
    sets: list[np.ndarray]
    classes: list[SizeClass]


def _minima(hashes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each hash function the minimum over every run that begins at ``starts``."""
    short = (hashes >> np.uint64(64 - SET_BITS)).astype(np.uint32)
    hashed = np.empty_like(short)
    for i in range(HASHES):
        np.multiply(short, _FACTORS[i], out=hashed)
        hashed += _SHIFTS[i]
        yield np.minimum.reduceat(hashed, starts)


def index_items(ids: list[int], texts: list[str | None]) -> ItemBlock:
    """Index items by size class; items without words match nothing and are left out."""
    kept, sets = [], []
    at = 0
    for part in slices(pa.array(texts, pa.string())):
        values, edges = shingle_sets(part, WIDTH)
        for i in range(len(part)):
            if edges[i] < edges[i + 1]:
                kept.append(ids[at + i])
                sets.append(values[edges[i] : edges[i + 1]])
        at += len(part)
    sizes = np.array([max(2, 1 << (len(x) - 1).bit_length()) for x in sets], np.int64)
    classes = []
    for size in np.unique(sizes):
        owners = np.flatnonzero(sizes == size)
        joined = np.concatenate([sets[i] for i in owners])
        starts = np.r_[0, np.cumsum([len(sets[i]) for i in owners])[:-1]]
        minima = np.stack(list(_minima(joined << np.uint64(64 - SET_BITS), starts)))
        order = minima.argsort(axis=1, kind="stable")
        seen = np.zeros((HASHES, _TABLE), bool)
        for i in range(HASHES):
            seen[i, minima[i] & np.uint32(_TABLE - 1)] = True
        classes.append(SizeClass(int(size), np.take_along_axis(minima, order, 1), owners[order], seen))
    return ItemBlock(kept, sets, classes)


def _candidates(block: ItemBlock, part: Slice) -> set[tuple[int, int]]:
    """(text, item) pairs where a window of the text shares a minimum with the item."""
    hashes, bounds = shingle_hashes(part, WIDTH)
    found: set[tuple[int, int]] = set()
    counts = np.diff(bounds)
    for group in block.classes:
        # Windows of three steps overlap by two, so a run of ``size`` shingles lies whole in one.
        step = max(1, group.size // 2)
        per_text = -(-counts // step)
        firsts = np.r_[0, np.cumsum(per_text)]
        if not firsts[-1]:
            continue
        text = np.repeat(np.arange(len(part)), per_text)
        starts = bounds[:-1][text] + (np.arange(firsts[-1]) - firsts[:-1][text]) * step
        for i, steps in enumerate(_minima(hashes, starts)):
            window = steps.copy()
            for ahead in (1, 2):
                same = text[ahead:] == text[:-ahead]
                np.minimum(window[:-ahead], steps[ahead:], out=window[:-ahead], where=same)
            hits = np.flatnonzero(group.seen[i][window & np.uint32(_TABLE - 1)])
            if len(hits):
                low = np.searchsorted(group.minima[i], window[hits], "left")
                high = np.searchsorted(group.minima[i], window[hits], "right")
                for hit, a, b in zip(text[hits[low < high]], low[low < high], high[low < high], strict=True):
                    found.update((int(hit), int(item)) for item in group.owners[i, a:b])
    return found


def _matches(block: ItemBlock, part: Slice, contained: float) -> list[tuple[int, int, float]]:
    """(text, item, share of the item's shingles in the text) at or above the threshold."""
    found = _candidates(block, part)
    if not found:
        return []
    values, edges = shingle_sets(part, WIDTH)
    out = []
    for text, item in sorted(found):
        own, wanted = values[edges[text] : edges[text + 1]], block.sets[item]
        at = np.searchsorted(own, wanted)
        share = float((own[np.minimum(at, len(own) - 1)] == wanted).mean())
        if share >= contained:
            out.append((text, item, share))
    return out


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[ItemBlock]:
    """Index the items a bounded block at a time."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).distinct()
    blocks = -(-rows.count() // BLOCK_ITEMS)
    for i in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).orderBy("id").collect()
        yield index_items([r.id for r in block], [r.text for r in block])


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, contained) for every item found in a document.

    An item is found when at least the share ``contained`` of its distinct
    five-word shingles occurs in the document. An item of fewer words has one
    shingle, all its words, which only a document of just these words holds. Null
    and empty texts hold nothing and are held by nothing. Repeated documents and
    items are reported for each distinct item text; no items give no rows.
    """
    spark = docs.sparkSession
    pairs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, item_id long, contained double"
    found = spark.createDataFrame([], schema)

    def searcher(shared):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch.column(1)):
                    hits = _matches(shared.value, part, contained)
                    if hits:
                        rows = pa.array([part.first + h[0] for h in hits])
                        items = pa.array([shared.value.ids[h[1]] for h in hits], pa.int64())
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(rows), items, pa.array([h[2] for h in hits])],
                            names=["doc_id", "item_id", "contained"],
                        )

        return search

    for block in _blocks(items, item_id, item_text):
        found = found.unionByName(pairs.mapInArrow(searcher(spark.sparkContext.broadcast(block)), schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """The documents that hold none of the items, with all their columns."""
    spark, at = docs.sparkSession, docs.columns.index(text)

    def keeper(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for part in slices(batch.column(at)):
                    clean[[part.first + h[0] for h in _matches(shared.value, part, contained)]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for block in _blocks(items, item_id, item_text):
        docs = docs.mapInArrow(keeper(spark.sparkContext.broadcast(block)), docs.schema)
    return docs


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that is there."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
