"""Removal of passages that occur earlier in the corpus, on bytes, by suffix sorting.

A suffix array of a whole corpus fits nowhere, so the text is first dealt out such
that equal strings of the minimum length meet:

1. Every window of that length has an anchor, the smallest-hashing short string in
   it. Neighbouring windows with one anchor form a segment; equal windows have
   equal anchors. Tasks emit each segment's hashes and place, never its text.
2. Segments are compared by anchor. A segment whose exact copy lies earlier goes
   whole; an anchor seen once is done. What remains are segments that share an
   anchor and differ, at the edges of copied passages.
3. Only their texts are fetched, in groups of anchors of bounded size. A group is
   suffix-sorted and its common prefixes are derived from the Burrows-Wheeler
   transform in order of increasing length, by backward extension of the interval
   bounds of the length before (after Beller, Gog, Ohlebusch and Schnattinger).
   The expansion stops at the minimum length: suffixes that no bound separates by
   then share such a prefix, and all but the earliest are removed.
4. An anchor of a very common passage has an edge in every copy, more than a group
   may hold. The windows of such edges are hashed instead, and Spark finds the
   earliest place of each, so that no task holds all copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.text_arrays import Slice, byte_sums, mix, slices
from murmuration.llm.workspace import document_key, marked_rows, marks, stored

LEAST_BYTES = 100
ANCHOR_BYTES = 32
PIECE_BYTES = 1 << 20
GROUP_BYTES = 1 << 18
# Up to this many numbers, symbol counts before every place are kept in a table; larger groups search for them.
TABLE_CELLS = 1 << 25
_PLACE_BITS = np.uint64(28)


def _segments(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, begin and size of each segment of the texts laid end to end."""
    k = min(ANCHOR_BYTES, least)
    n = len(data)
    windows = n - least + 1
    if windows <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    sums, inverses = byte_sums(data)
    anchors = mix((sums[k:] - sums[:-k]) * inverses[: n - k + 1])
    # The smallest hash in every window, and where it is: the place fills the low bits.
    smallest = (anchors >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    span, width = 1, least - k + 1
    while 2 * span <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < width:
        smallest = np.minimum(smallest[: windows], smallest[width - span : width - span + windows])
    at = (smallest[:windows] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    valid = np.ones(windows + 1, bool)
    valid[-1] = False
    for end in offsets[1:-1]:  # windows that run into the next text
        valid[max(0, end - least + 1) : end] = False
    valid = valid[:-1]
    begins = valid.copy()
    begins[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    first = np.flatnonzero(begins)
    ends = valid.copy()
    ends[:-1] &= begins[1:] | ~valid[1:]
    last = np.flatnonzero(ends) + least
    content = mix((sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64))
    return anchors[at[first]], content, first, last - first


def _pieces(part: Slice, least: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bounded pieces of a slice: number of the first text, bytes before the piece, data, offsets."""
    if len(part.data) <= PIECE_BYTES:
        yield 0, 0, part.data, part.offsets
        return
    for begin in range(0, max(1, len(part.data) - least + 1), PIECE_BYTES):  # one long text
        data = part.data[begin : begin + PIECE_BYTES + least - 1]
        yield 0, begin, data, np.array([0, len(data)])


def _segmenter(least: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for part in slices(batch.column(2)):
                for _, before, data, offsets in _pieces(part, least):
                    anchors, content, begins, sizes = _segments(data, offsets, least)
                    text = np.searchsorted(offsets, begins, "right") - 1
                    rows = part.first + text
                    places = (begins - offsets[text] + before << 32) | prints[rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (anchors.view(np.int64), content.view(np.int64), keys[rows], places, sizes.astype(np.int32))],
                        names=["anchor", "content", "key", "place", "size"],
                    )

    return emit


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted segments of each document."""
    for batch in batches:
        for key, text, wanted in zip(*batch.columns, strict=True):
            data, key = (text.as_py() or "").encode(), key.as_py()
            rows = wanted.as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["group"] for r in rows], pa.int32()),
                    pa.array([key] * len(rows), pa.int64()),
                    pa.array([r["place"] for r in rows], pa.int64()),
                    pa.array([data[r["place"] >> 32 : (r["place"] >> 32) + r["size"]] for r in rows], pa.binary()),
                ],
                names=["group", "key", "place", "bytes"],
            )


def _hash_windows(least: int):
    """Two hashes and the place of every window in the wanted segments of each document."""
    half = least // 2

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, wanted in zip(*batch.columns, strict=True):
                data, rows = (text.as_py() or "").encode(), wanted.as_py()
                for first in range(0, len(rows), 1000):
                    some = rows[first : first + 1000]
                    parts = [data[r["place"] >> 32 : (r["place"] >> 32) + r["size"]] for r in some]
                    sums, inverses = byte_sums(np.frombuffer(b"".join(parts), np.uint8))
                    starts = np.cumsum([0, *map(len, parts)])
                    at = np.concatenate([np.arange(start, start + len(part) - least + 1) for start, part in zip(starts, parts)])
                    places = np.concatenate([r["place"] + (np.arange(len(part) - least + 1) << 32) for r, part in zip(some, parts, strict=True)])
                    left = mix((sums[at + half] - sums[at]) * inverses[at])
                    right = mix((sums[at + least] - sums[at + half]) * inverses[at + half])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (left.view(np.int64), right.view(np.int64), np.full(len(at), key.as_py(), np.int64), places)],
                        names=["left", "right", "key", "place"],
                    )

    return emit


def _later_windows(texts: DataFrame, least: int) -> DataFrame:
    """Ranges of the windows in (key, text, wanted) that also start earlier."""
    windows = stored(texts.mapInArrow(_hash_windows(least), "left long, right long, key long, place long"), "windows")
    begin = F.shiftright("place", 32)
    at = F.struct("key", begin.alias("begin"))
    several = windows.groupBy("left", "right").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    later = windows.join(several.drop("last"), ["left", "right"]).where(at != F.col("first"))
    return later.select("key", F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).alias("print"), begin.alias("begin"), (begin + least).alias("end"))


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, ordered by their first ``depth`` symbols at least; symbols are below 512."""
    span = 7
    ahead = np.r_[text.astype(np.int64), np.zeros(span, np.int64)]
    key = np.zeros(len(text), np.int64)
    for j in range(span):  # the first seven symbols fit into one number
        key = (key << 9) | ahead[j : j + len(text)]
    while True:
        order = np.argsort(key)
        in_order = key[order]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.r_[False, in_order[1:] != in_order[:-1]])
        if span >= depth or rank[order[-1]] == len(text) - 1:
            return order
        following = np.zeros_like(rank)
        following[:-span] = rank[span:] + 1
        key = rank * (len(text) + 1) + following
        span *= 2


def prefix_bounds(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """True at every place of the suffix order where the common prefix with the suffix before is shorter than ``least``.

    Bounds are found by increasing prefix length: a bound of length n, extended
    backwards by each symbol of the transform, gives the bounds of length n + 1.
    """
    transform = text[order - 1]
    counts = np.bincount(text, minlength=int(text.max()) + 1)
    base = np.r_[0, np.cumsum(counts)]
    symbols = np.flatnonzero(counts)
    if len(text) * len(symbols) <= TABLE_CELLS:
        before = np.zeros((len(symbols), len(text) + 1), np.int32)
        for row, c in zip(before, symbols, strict=True):
            np.cumsum(transform == c, out=row[1:])
        extended = [lambda now, row=row, c=c: base[c] + row[now] for row, c in zip(before, symbols, strict=True)]
    else:
        where = [np.flatnonzero(transform == c) for c in symbols]
        extended = [lambda now, at=at, c=c: base[c] + np.searchsorted(at, now) for at, c in zip(where, symbols, strict=True)]
    bound = np.zeros(len(text) + 1, bool)
    now = np.r_[base[symbols], len(text)]
    bound[now] = True
    for _ in range(1, least):
        found = []
        for extend in extended:
            reached = extend(now)
            reached = reached[~bound[reached]]
            if len(reached):
                reached = reached[np.r_[True, reached[1:] != reached[:-1]]]
                bound[reached] = True
                found.append(reached)
        if not found:
            break
        now = np.sort(np.concatenate(found))
    return bound


def _repeats(least: int):
    def find(table: pa.Table) -> pa.Table:
        keys, places = table["key"].to_numpy(), table["place"].to_numpy()
        texts = table["bytes"].to_pylist()
        sizes = np.array([len(t) for t in texts], np.int64)
        text = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8).astype(np.int64) + 1
        starts = np.r_[0, np.cumsum(sizes + 1)][:-1]
        text[starts + sizes] = 0  # between segments stands a symbol of its own
        segment = np.repeat(np.arange(len(texts)), sizes + 1)
        inside = np.arange(len(text)) - starts[segment]
        order = sort_suffixes(text, least)
        share = np.cumsum(prefix_bounds(text, order, least)[:-1])
        whole = inside[order] + least <= sizes[segment[order]]
        order, share = order[whole], share[whole]
        of = segment[order]
        begins = (places[of] >> 32) + inside[order]
        prints = places[of] & 0xFFFFFFFF
        rank = np.lexsort((prints, begins, keys[of], share))
        share, keys, begins, prints = share[rank], keys[of][rank], begins[rank], prints[rank]
        first = np.r_[True, share[1:] != share[:-1]] if len(share) else np.zeros(0, bool)
        lead = np.flatnonzero(first)[np.cumsum(first) - 1] if len(share) else np.zeros(0, np.int64)
        # Rows that repeat a document hold each string at the same place; none of them is earlier.
        later = (keys != keys[lead]) | (begins != begins[lead])
        keys, begins, prints = keys[later], begins[later], prints[later]
        rank = np.lexsort((begins, prints, keys))
        keys, begins, prints = keys[rank], begins[rank], prints[rank]
        if len(keys):
            new = np.r_[True, (keys[1:] != keys[:-1]) | (prints[1:] != prints[:-1]) | (begins[1:] > begins[:-1] + 1)]
            starts, ends = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(keys)] - 1
            keys, prints, begins, ends = keys[starts], prints[starts], begins[starts], begins[ends] + least
        else:
            ends = begins
        return pa.table({"key": keys, "print": prints, "begin": begins, "end": ends})

    return find


def repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: int = LEAST_BYTES) -> DataFrame:
    """(key, print, spans): byte ranges, which may overlap, of each text that has any to remove.

    A byte is in a span if a string of ``least`` bytes around it also starts
    earlier: in a document with a smaller id, or before it in its own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    mark = (F.xxhash64(content).bitwiseAND(F.lit(0xFFFFFFFF))).alias("print")
    rows = docs.select(document_key(F.col(doc_id), F.col(text)).alias("key"), mark, content.alias("text"))
    segments = rows.mapInArrow(_segmenter(least), "anchor long, content long, key long, place long, size int")

    of_anchor = Window.partitionBy("anchor")
    of_content = Window.partitionBy("anchor", "content").orderBy("key", "place")
    seen = segments.withColumns({"first_key": F.first("key").over(of_content), "first_place": F.first("place").over(of_content)})
    seen = seen.withColumns({"low": F.min("content").over(of_anchor), "high": F.max("content").over(of_anchor)})
    begin, first_begin = F.shiftright("place", 32), F.shiftright("first_place", 32)
    copy = (F.col("key") != F.col("first_key")) | (begin != first_begin)
    seen = seen.select("anchor", "key", "place", "size", copy.alias("copy")).where(copy | (F.col("low") != F.col("high")))
    seen = stored(seen, "segments")

    place_print = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).alias("print")
    copies = seen.where("copy").select("key", place_print, begin.alias("begin"), (begin + F.col("size")).alias("end"))
    mixed = seen.where("NOT copy")
    common = mixed.groupBy("anchor").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > GROUP_BYTES)
    common = stored(common.select("anchor", F.lit(True).alias("common")), "common-anchors")
    groups = int((mixed.agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES) + 1
    group = F.when(F.col("common"), -1).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(groups))).cast("int")
    wanted = F.struct(group.alias("group"), "place", "size")
    wanted = stored(mixed.join(common, "anchor", "left").groupBy("key", place_print).agg(F.collect_list(wanted).alias("wanted")), "edges")

    # Equal rows fetch the same segments twice; none of them is earlier than the other.
    bits = docs.sparkSession.sparkContext.broadcast(marks(wanted, "key"))
    edged = rows.mapInArrow(marked_rows(bits, 0), rows.schema).join(wanted, ["key", "print"])
    edged = stored(edged.select("key", "text", "wanted"), "edge-texts")

    def texts_with(condition: Callable[[Column], Column]) -> DataFrame:
        return edged.withColumn("wanted", F.filter("wanted", lambda w: condition(w["group"]))).where(F.size("wanted") > 0)

    fetched = texts_with(lambda group: group >= 0).mapInArrow(_fetch, "group int, key long, place long, bytes binary")
    edges = fetched.groupBy("group").applyInArrow(_repeats(least), "key long, print long, begin long, end long")
    spans = copies.unionByName(edges)
    if not common.isEmpty():
        spans = spans.unionByName(_later_windows(texts_with(lambda group: group < 0), least))
    return spans.groupBy("key", "print").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_py().encode()
            kept, at, removed, runs = [], 0, 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > at or not runs:
                    kept.append(data[at : span[0]])
                    runs += 1
                    at = span[0]
                removed += max(0, span[1] - at)
                at = max(at, span[1])
            kept.append(data[at:])
            out.append((len(data), removed, runs, b"".join(kept)))
        sizes, removed, runs, kept = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _without_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[2:], pa.nulls(batch.num_rows)], names=["doc_id", "text", "spans"])


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: int = LEAST_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row: sizes, and the bytes that remain.

    All strings are judged on the input. A null text is empty and texts shorter
    than ``least`` keep every byte. Rows that repeat an id are one document, so
    equal rows keep the same bytes.
    """
    spans = stored(repeated_spans(docs, text, doc_id, least), "spans")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        document_key(F.col(doc_id), F.col(text)).alias("key"),
        F.xxhash64(content).bitwiseAND(F.lit(0xFFFFFFFF)).alias("print"),
        F.col(doc_id).cast("long").alias("doc_id"),
        content.alias("text"),
    )
    bits = docs.sparkSession.sparkContext.broadcast(marks(spans, "key"))
    joined = rows.mapInArrow(marked_rows(bits, 0), rows.schema).join(spans, ["key", "print"], "left")
    cut = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    # Documents that keep everything need no join.
    whole = rows.mapInArrow(lambda batches: _cut(map(_without_spans, marked_rows(bits, 0, False)(batches))), cut)
    return joined.select("doc_id", "text", "spans").mapInArrow(_cut, cut).unionByName(whole)


def passages_removed_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that occur earlier."""
    cut = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
