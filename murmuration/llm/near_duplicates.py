"""Near-duplicate documents: MinHash banding, exact confirmation, connected components.

1. A task turns each text into its set of word shingles and keeps only the set's
   size, a fingerprint and many universal-hash minima (the signature).
2. Documents with equal sets form one class, so thousands of copies cost as much
   as one. Its smallest member stands for the class in all that follows.
3. Classes that share a band of minima are candidates. In a band's bucket every
   class is first held against the one that meets most others, and signatures that differ
   too much are dropped.
4. Surviving pairs are confirmed on the full shingle sets of the two texts.
5. Links join classes into components (``components.py``). Where a bucket still
   holds several components, the classes outside its main one look for others with
   an alike signature there, and are then held against the full shingle sets of
   those components, so no link is lost because both ends missed the main one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from murmuration.llm.components import connected_components
from murmuration.llm.text_arrays import mix, shingle_sets, slices
from murmuration.llm.workspace import document_key, stored

BANDS = 25
BAND_ROWS = 4
HASHES = 400
BLOCK_ROWS = 20_000
GROUP_ROWS = 50_000
CELL_BYTES = 1 << 22
_rng = np.random.default_rng(8)
_FACTORS = _rng.integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)

_PLACES = _rng.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_SKETCH = "key long, n_shingles long, high long, low long, bands array<long>, signature binary"


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minima of all hash functions over each set; ``starts`` has every (non-empty) set's first place."""
    folded = mix(values).astype(np.uint32)
    out = np.empty((len(starts), HASHES), np.uint32)
    hashed = np.empty_like(folded)
    for i in range(HASHES):
        np.multiply(folded, _FACTORS[i], out=hashed)
        hashed += _SHIFTS[i]
        out[:, i] = np.minimum.reduceat(hashed, starts)
    return out


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                values, edges = shingle_sets(part, width)
                sizes = np.diff(edges)
                full = np.flatnonzero(sizes)
                prints = np.zeros((2, len(part)), np.uint64)
                bands: list[np.ndarray | None] = [None] * len(part)
                minima: list[bytes | None] = [None] * len(part)
                if len(full):
                    starts = edges[:-1][full]
                    for i, salt in enumerate((3, 5)):
                        prints[i, full] = np.add.reduceat(mix(values + np.uint64(salt << 53)), starts)
                    found = signatures(values, starts)
                    keys = found[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
                    keys = mix((keys * _PLACES).sum(axis=2, dtype=np.uint64)).view(np.int64)
                    # One byte of each minimum tells equal ones from others well enough.
                    for row, key, minimum in zip(full, keys, found.astype(np.uint8), strict=True):
                        bands[row], minima[row] = key, minimum.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(minima, pa.binary()),
                    ],
                    names=["key", "n_shingles", "high", "low", "bands", "signature"],
                )

    return sketch


def _alike(least: float):
    """Keep pairs whose signatures agree in at least the share ``least`` of the minima."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3))
            share = (left == right).reshape(-1, HASHES).mean(axis=1)
            near = pa.array(share >= least)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(near) for i in (0, 1)], names=["a", "b"])

    return keep


def _near_components(least: float):
    """(seeker, component) where an outside class meets an alike signature of another component in one bucket."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        bucket, key, own = (table[c].to_numpy() for c in ("bucket", "key", "own"))
        outside = table["outside"].to_numpy()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        edges = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)]
        seekers, components = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            inside = begin + np.flatnonzero(~outside[begin:end])
            for i in begin + np.flatnonzero(outside[begin:end]):
                others = inside[own[inside] != own[i]]
                near = np.unique(own[others[(signature[others] == signature[i]).mean(axis=1) >= least]])
                seekers.append(np.full(len(near), key[i]))
                components.append(near)
        # The same two meet in many buckets; the group reports them once.
        found = np.unique(np.column_stack([np.concatenate(seekers), np.concatenate(components)]), axis=0)
        return pa.table({"seeker": found[:, 0], "component": found[:, 1]})

    return find


def _links_in_cells(width: int, percent: int):
    """For each seeker one link to a member of its cell, if their full shingle sets are similar enough for any."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("seeks", "ascending")])
        cell, key, seeks = (table[c].to_numpy() for c in ("cell", "key", "seeks"))
        sets = [shingle_sets(part, width) for part in slices(table["text"])]
        values = np.concatenate([v for v, _ in sets])
        sizes = np.concatenate([np.diff(edges) for _, edges in sets])
        starts = np.r_[0, np.cumsum(sizes)]
        bounds = np.r_[np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]), len(cell)]
        a, b = [], []
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            first = begin + int((~seeks[begin:end]).sum())  # members come before seekers
            members = values[starts[begin] : starts[first]]
            order = np.argsort(members)
            members, member = members[order], np.repeat(np.arange(first - begin), sizes[begin:first])[order]
            for i in range(first, end):
                wanted = values[starts[i] : starts[i + 1]]
                left = np.searchsorted(members, wanted)
                hits = np.searchsorted(members, wanted, "right") - left
                at = np.repeat(left - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
                shared = np.bincount(member[at], minlength=first - begin)
                near = np.flatnonzero(100 * shared >= percent * (sizes[begin:first] + sizes[i] - shared))
                if len(near):
                    a.append(min(key[i], key[begin + near[0]]))
                    b.append(max(key[i], key[begin + near[0]]))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return find


def _confirmer(width: int, percent: int):
    """Keep pairs of texts whose shingle sets have a similarity of at least ``percent`` / 100."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for part in slices(column):
                values, edges = shingle_sets(part, width)
                for i in range(len(part)):
                    yield values[edges[i] : edges[i + 1]]

        for batch in batches:
            near = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                near.append(100 * shared >= percent * (len(both) - shared))
            mask = pa.array(near, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(mask) for i in (0, 1)], names=["a", "b"])

    return keep


def _links_to_components(texts: DataFrame, seekers: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between seekers and the components they may belong to, confirmed on full shingle sets.

    Members are already tied to each other, so one link ties a seeker to all of
    them. Seekers and members of a component meet in cells of bounded size: a text
    travels once per cell, not once per pair.
    """
    members = placed.distinct().join(seekers.select("component").distinct(), "component", "left_semi")
    sides = members.withColumn("seeks", F.lit(False)).unionByName(
        seekers.select("component", F.col("seeker").alias("key"), F.lit(True).alias("seeks"))
    )
    sides = stored(sides.join(texts, "key"), "sides")
    size = F.octet_length("text") + 1

    def cut(seeks: bool) -> Column:
        total = F.sum(F.when(F.col("seeks") == seeks, size).otherwise(0))
        return F.ceil(total / CELL_BYTES).cast("int")

    cuts = sides.groupBy("component").agg(cut(False).alias("xs"), cut(True).alias("ys"))
    dealt = sides.join(cuts, "component")

    def place(blocks: str, all_of_them: Column) -> Column:
        every = F.sequence(F.lit(0), F.col(blocks) - 1)
        return F.explode(F.when(all_of_them, every).otherwise(F.array(F.pmod(F.xxhash64("key"), blocks).cast("int"))))

    dealt = dealt.withColumn("x", place("xs", F.col("seeks"))).withColumn("y", place("ys", ~F.col("seeks")))
    dealt = dealt.select(F.xxhash64("component", "x", "y").alias("cell"), "key", "seeks", "text")
    tasks = (sides.agg(F.sum(size)).first()[0] or 0) // CELL_BYTES + 1
    cells = dealt.groupBy(F.pmod("cell", F.lit(tasks)))
    return stored(cells.applyInArrow(_links_in_cells(width, percent), "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component) for every document key.

    Two documents are linked when their sets of distinct ``width``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100. A text with fewer
    words has one shingle, all its words; a null text or one without words has
    none and is linked with nothing. ``component`` is the smallest key reachable
    by links, the document's own included. Rows that repeat an id are one
    document with the shingles of its largest set; a null id is replaced by a
    hash of the text (see ``document_key``).
    """
    texts = docs.select(document_key(F.col(doc_id), F.col(text)).alias("key"), F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(_sketcher(width), _SKETCH), "sketches")

    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("high", "low").agg(F.min("key").alias("class"))
    members = stored(full.select("key", "high", "low").join(classes, ["high", "low"]).select("key", "class"), "classes")
    chosen = full.join(classes.select("high", "low", F.col("class").alias("key")), ["high", "low", "key"], "left_semi")
    # A repeated id may stand for two sets; each row of it keeps its own bands.
    chosen = stored(chosen.select("key", "bands", "signature"), "signatures")

    posts = chosen.select(F.explode("bands").alias("bucket"), "key")
    sizes = posts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(posts.join(sizes, "bucket"), "buckets")
    # The text that edited copies stem from meets more of them than they meet each other, so it leads.
    leads = met.groupBy("key").agg(F.sum("n").alias("meets"))
    heads = met.join(leads, "key").groupBy("bucket").agg(F.max_by("key", F.struct("meets", -F.col("key"))).alias("head"))
    shared = stored(met.join(heads, "bucket"), "heads")

    # Four standard errors below the threshold: of links right at it, one in 30,000 fails the signature test.
    p = percent / 100
    least = p - 4 * (p * (1 - p) / HASHES) ** 0.5

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that pass the signature test."""
        left = chosen.select(F.col("key").alias("a"), F.col("signature").alias("left"))
        right = chosen.select(F.col("key").alias("b"), F.col("signature").alias("right"))
        near = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
        return near.mapInArrow(_alike(least), "a long, b long")

    def confirmed(near: DataFrame) -> DataFrame:
        """The pairs whose full shingle sets are similar enough."""
        near = stored(near.distinct(), "pairs")
        ends = near.select(F.col("a").alias("key")).unionByName(near.select(F.col("b").alias("key"))).distinct()
        needed = stored(texts.join(ends, "key", "left_semi"), "texts")
        x = needed.select(F.col("key").alias("a"), F.col("text").alias("x"))
        y = needed.select(F.col("key").alias("b"), F.col("text").alias("y"))
        both = near.join(x, "a").join(y, "b").select("a", "b", "x", "y")
        return stored(both.mapInArrow(_confirmer(width, percent), "a long, b long"), "links")

    # Rows that repeat an id with another text tie the classes of both texts.
    tied = members.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a <> b").drop("key")
    led = shared.where("head <> key").select(F.least("head", "key").alias("a"), F.greatest("head", "key").alias("b"))
    links = confirmed(alike(led.distinct()))
    links = links.unionByName(tied)
    groups = stored(connected_components(links), "components")

    # Classes outside the component of their bucket's head, against every other component there.
    of_key = groups.select(F.col("node").alias("key"), F.col("component").alias("of_key"))
    of_head = groups.select(F.col("node").alias("head"), F.col("component").alias("of_head"))
    placed = shared.join(of_key, "key", "left").join(of_head, "head", "left").select(
        "bucket", "n", "key", F.coalesce("of_key", "key").alias("own"), F.coalesce("of_head", "head").alias("main")
    )
    placed = stored(placed.withColumn("outside", F.col("own") != F.col("main")), "placed")
    open_buckets = placed.where("outside").select("bucket").distinct()
    rows = placed.join(open_buckets, "bucket", "left_semi").join(chosen.select("key", "signature"), "key")
    # Every class is there to be found, and those outside the main component also search. Large buckets are cut into blocks.
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    mine, every = F.array(F.pmod(F.xxhash64("key"), blocks).cast("int")), F.sequence(F.lit(0), blocks - 1)
    found = rows.withColumns({"outside": F.lit(False), "x": mine, "y": every})
    seekers = rows.where("outside").withColumns({"x": every, "y": mine})
    rows = found.unionByName(seekers).withColumn("x", F.explode("x")).withColumn("y", F.explode("y"))
    groups_of_buckets = placed.count() // GROUP_ROWS + 1
    rows = rows.withColumn("bucket", F.xxhash64("bucket", "x", "y")).select("bucket", "key", "own", "outside", "signature")
    rows = rows.groupBy(F.pmod("bucket", F.lit(groups_of_buckets)))
    seekers = stored(rows.applyInArrow(_near_components(least), "seeker long, component long").distinct(), "seekers")
    if not seekers.isEmpty():
        found = _links_to_components(texts, seekers, placed.select("key", F.col("own").alias("component")), width, percent)
        groups = stored(connected_components(links.unionByName(found)), "components")

    named = members.join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = named.groupBy("key").agg(F.min(F.coalesce("component", "class")).alias("component"))
    sizes = sketches.groupBy("key").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(named, "key", "left").select("key", "n_shingles", F.coalesce("component", "key").alias("component"))


def keep_one_of_each_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays, as it is.

    Rows that repeat an id stay once. Documents without words are nobody's copies and stay.
    """
    groups = near_duplicate_groups(docs, text, doc_id, width, percent)
    kept = stored(groups.where("component = key").select(F.col("key").alias("__key")), "kept")
    keyed = docs.withColumn("__key", document_key(F.col(doc_id), F.col(text))).join(kept, "__key", "left_semi")
    first = Window.partitionBy("__key").orderBy(F.xxhash64(text))
    return keyed.withColumn("__copy", F.row_number().over(first)).where("__copy = 1").drop("__key", "__copy")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its near-duplicate group, on shingles of four words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, width=4)
    keyed = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key")).join(groups, "key")
    component = F.when(F.col("component") < (1 << 62), F.col("component"))
    return keyed.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("key") == F.col("component")).alias("kept"))
