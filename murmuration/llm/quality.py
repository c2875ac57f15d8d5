"""Quality scores: random Fourier features over document statistics, ridge, isotonic calibration.

A task reduces each text to a few statistics. Random Fourier features turn a
linear model over them into an approximate Gaussian-kernel model, whose normal
equations every task sums over its own rows; Spark adds the sums up and the
driver solves one small system. An isotonic (never falling) function, fitted on
rows the model has not seen, turns raw values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.text_arrays import Slice, shingle_sets, slices, word_hashes
from murmuration.llm.workspace import HELD_OUT_FOLD, fold_of, stored

FEATURES = 200
WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_FOLD = 3
BINS = 1_000
THRESHOLD = 0.7

# Classes of bytes whose shares are statistics; the last is every byte beyond ASCII.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:'\"()-?", "!", "|", "#$%&*+/<=>@[\\]^_`{}~")
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i
STATISTICS = len(_CLASSES) + 1 + 4


def statistics(part: Slice) -> np.ndarray:
    """A row of statistics for each text: byte-class shares, length, word length and repetition."""
    lengths = np.diff(part.offsets)
    text = np.repeat(np.arange(len(part)) * 16, lengths)
    shares = np.bincount(text + _CLASS[part.data], minlength=16 * len(part)).reshape(-1, 16)[:, : len(_CLASSES) + 1]
    words, firsts = word_hashes(part)
    counts = np.diff(firsts)
    _, singles = shingle_sets(part, 1)
    _, fives = shingle_sets(part, 5)
    inked = lengths - shares[:, 3] - shares[:, 4]
    more = [
        np.log1p(counts),
        inked / np.maximum(counts, 1),
        np.diff(singles) / np.maximum(counts, 1),
        np.diff(fives) / np.maximum(counts - 4, 1),
    ]
    return np.column_stack([np.sqrt(shares / np.maximum(lengths, 1)[:, None]), *more])


def document_statistics(docs: DataFrame, text: str = "text", *keep: str) -> DataFrame:
    """The columns ``keep`` of every document and its ``stats``; a null text counts as empty."""
    rows = docs.select(F.col(text).alias("__text"), *keep)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found = statistics(part)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, STATISTICS, dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(part.first, len(part)) for c in batch.columns[1:]), lists], names=[*batch.schema.names[1:], "stats"]
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return rows.mapInArrow(measure, f"{fields}stats array<double>")


@dataclass
class QualityModel:
    """Everything a task needs to score statistics; ``levels`` are probabilities at the raw values ``knots``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(10)
        waves = rng.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        wide = np.cos((stats - self.mean) / self.scale @ waves + phases) * (2 / FEATURES) ** 0.5
        return np.hstack([wide, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def never_falling(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never-falling sequence nearest to ``values`` by weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value * weight, weight, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, weight, n = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + weight, pools[-1][2] + n]
    return np.concatenate([np.full(int(n), total / weight) for total, weight, n in pools]) if pools else np.zeros(0)


def train(labelled: DataFrame) -> QualityModel:
    """Fit on rows with ``stats``, ``label`` (0 or 1) and ``calibrates`` (true for the calibration rows).

    The driver receives sums of fixed size only. Without any label every score is 0.5.
    """
    spark = labelled.sparkSession
    moments = labelled.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("sd")).collect()
    mean, scale = np.zeros(STATISTICS), np.ones(STATISTICS)
    for m in moments:
        mean[m.pos], scale[m.pos] = m["mean"], max(m.sd, 1e-6)
    model = QualityModel(mean, scale, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not moments:
        return model
    size = FEATURES + 2
    shared = spark.sparkContext.broadcast(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = np.hstack([shared.value.features(_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    rows = labelled.where("NOT calibrates").select("stats", F.col("label").cast("double"))
    sums = rows.mapInArrow(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    system = np.zeros(size * size)
    system[sums["cell"]] = sums["value"]
    system = system.reshape(size, size)
    count = max(system[-2, -2], 1.0)
    model.weights = np.linalg.solve(system[:-1, :-1] / count + RIDGE * np.eye(size - 1), system[:-1, -1] / count)
    shared = spark.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = shared.value.raw(_matrix(batch.column(0))) if batch.num_rows else np.zeros(0)
            bins = np.clip(np.floor((raw + 1) * BINS / 3), 0, BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], names=["bin", "label"])

    seen = labelled.where("calibrates").select("stats", F.col("label").cast("double"))
    bins = seen.mapInArrow(place, "bin long, label double").groupBy("bin").agg(F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if len(bins):
        model.knots = (bins["bin"].to_numpy() + 0.5) * 3 / BINS - 1
        model.levels = never_falling(bins["share"].to_numpy(), bins["n"].to_numpy(np.float64))
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``stats`` replaced by ``score``, from 0 to 1."""
    shared = measured.sparkSession.sparkContext.broadcast(model)
    names = [c for c in measured.columns if c != "stats"]
    rows = measured.select("stats", *names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_matrix(batch.column(0))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], names=[*names, "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return rows.mapInArrow(apply, f"{fields}score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of the other folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    measured = stored(document_statistics(docs, "text", "doc_id"), "statistics")
    fold = fold_of(F.col("doc_id"))
    known = labels.where(fold != HELD_OUT_FOLD)
    labelled = measured.join(known, "doc_id").select("stats", F.col("quality").alias("label"), (fold == CALIBRATION_FOLD).alias("calibrates"))
    scored = score(measured, train(stored(labelled, "labelled")))
    return scored.select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
