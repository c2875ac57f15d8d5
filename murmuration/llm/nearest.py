"""Approximate nearest neighbours by a permutation index.

A few vectors of the collection serve as pivots. Every vector is represented by
the order in which it sees the pivots, nearest first, and is posted in the
inverted files of its nearest ones. A query looks into the files of its own
nearest pivots, ranks what it finds there by the footrule distance between the
pivot orders, and reranks the nearest share by the exact inner product
(after Chavez, Figueroa and Navarro, and Amato and Savino's inverted files).

Long inverted files and large query sets are cut into blocks of bounded size, so
a popular pivot is many small tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 64
POSTED = 12
DEPTH = 0.2
LEAST_DEPTH = 200
# Reranked at any depth: orders closer than this share of the distance between random orders.
CLOSE = 0.5
FILE_ROWS = 20_000
QUERY_ROWS = 2_000
ALIKE = 0.8
SEED = 5


def usable(vector: Column) -> Column:
    """True for vectors with finite components, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _orders(vectors: np.ndarray, pivots: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """Each vector's pivots, nearest first.

    One more component brings all vectors to the length of the longest, so the
    nearest ones in angle are those with the largest inner product; it is 0 for queries.
    """
    seen = vectors @ pivots[:, :-1].T
    if not query:
        rest = np.sqrt(np.maximum(longest**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
        seen = seen + rest[:, None] * pivots[:, -1]
    return np.argsort(-seen, axis=1, kind="stable")


def _choose_pivots(vectors: DataFrame, count: int) -> tuple[np.ndarray, float]:
    """Up to ``count`` vectors of the most frequent dimension in a sample of fixed size, no two alike.

    Pivots that point the same way would fill a vector's postings with one file's copies.
    """
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    sample = vectors.orderBy(F.xxhash64(F.lit(SEED), "id"), "id").limit(8 * count).collect()
    sizes = [len(r.vector) for r in sample]
    size = max(set(sizes), key=lambda s: (sizes.count(s), s)) if sizes else 0
    chosen = np.zeros((0, size))
    for row in sample:
        if len(row.vector) == size and len(chosen) < count:
            vector = np.array(row.vector)
            if not len(chosen) or (chosen @ vector / np.linalg.norm(chosen, axis=1)).max() < ALIKE * np.linalg.norm(vector):
                chosen = np.vstack([chosen, vector])
    length = float(longest or 0) ** 0.5
    rest = np.sqrt(np.maximum(length**2 - (chosen**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([chosen, rest]), length


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest other vectors found.

    Nearness is the inner product in double precision; ties go to the smaller id.
    Null, zero and non-finite vectors, null ids and vectors of an unusual dimension
    take no part. Of rows that repeat an id each counts, except that a query never
    finds its own id and an id is found once, at its best score.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")
    )
    schema = "query_id long, rank int, vec_id long, score double"
    pivots, longest = _choose_pivots(rows, PIVOTS)
    if not len(pivots):
        return spark.createDataFrame([], schema)
    size, posted = pivots.shape[1] - 1, min(POSTED, len(pivots))
    shared = spark.sparkContext.broadcast((pivots, longest))

    def post(batches):
        pivots, longest = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _matrix(batch.column(1))
            for query in (False, True):
                some = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False)) if query else np.arange(len(found))
                if len(some):
                    near = _orders(found[some], pivots, longest, query)[:, :posted].astype(np.int32)
                    lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, posted, dtype=np.int32), near.ravel())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(some)), batch.column(1).take(pa.array(some)), pa.array([query] * len(some)), lists],
                        names=["id", "vector", "query", "pivots"],
                    )

    rows = rows.where(F.size("vector") == size)
    index = rows.mapInArrow(post, "id long, vector array<double>, query boolean, pivots array<int>")
    posts = index.select("id", "vector", "query", F.explode("pivots").alias("pivot"))

    # One count per pivot fixes how many blocks its file and its queries need.
    lengths = {(r.pivot, r.query): r.n for r in posts.groupBy("pivot", "query").agg(F.count("*").alias("n")).collect()}
    blocks = [[-(-lengths.get((p, q), 0) // most) or 1 for p in range(len(pivots))] for q, most in ((False, FILE_ROWS), (True, QUERY_ROWS))]
    files, asked = (F.array(*[F.lit(n) for n in b])[F.col("pivot")] for b in blocks)
    own = F.xxhash64(F.lit(SEED + 1), "id")
    posts = posts.withColumn("file", F.when(F.col("query"), F.sequence(F.lit(0), files - 1)).otherwise(F.array(F.pmod(own, files).cast("int"))))
    posts = posts.withColumn("asked", F.when(F.col("query"), F.array(F.pmod(own, asked).cast("int"))).otherwise(F.sequence(F.lit(0), asked - 1)))
    posts = posts.withColumn("file", F.explode("file")).withColumn("asked", F.explode("asked"))

    def search(table: pa.Table) -> pa.Table:
        pivots, longest = shared.value
        ids, found = table["id"].to_numpy(), _matrix(table["vector"])
        query = table["query"].to_numpy()
        names, inside = ids[~query], found[~query]
        out: list[tuple[np.ndarray, ...]] = []
        if len(names) and query.any():
            places = np.argsort(_orders(inside, pivots, longest), axis=1).astype(np.int8).T.copy()
            depth = min(len(names), max(LEAST_DEPTH, int(np.ceil(DEPTH * len(names)))))
            # A dense cluster can hold more vectors than the depth; all of it is close.
            close = CLOSE * (len(pivots) ** 2 - 1) / 3
            asked_places = np.argsort(_orders(found[query], pivots, longest, True), axis=1).astype(np.int8)
            for name, vector, place in zip(ids[query], found[query], asked_places, strict=True):
                footrule = np.abs(places - place[:, None]).sum(axis=0, dtype=np.int16)
                limit = max(close, np.partition(footrule, depth - 1)[depth - 1])
                near = np.flatnonzero((footrule <= limit) & (names != name))
                scores = inside[near] @ vector
                if len(near) > k:
                    edge = np.partition(scores, len(near) - k)[len(near) - k]
                    near = near[scores >= edge - 1e-9 * abs(edge)]
                # A matrix product may round equal rows differently; sums by row do not, so ties stay ties.
                scores = (inside[near] * vector).sum(axis=1)
                best = np.lexsort((names[near], -scores))[:k]
                out.append((np.full(len(best), name), names[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = posts.select("pivot", "file", "asked", "id", "vector", "query").groupBy("pivot", "file", "asked")
    found = found.applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
