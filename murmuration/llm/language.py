"""Language identification: multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of all labelled texts and Spark adds the counts up. The
resulting matrix of log probabilities (n-gram bucket by language) is broadcast, and
each task scores its texts as sparse rows of that matrix.

Some language always scores best, even for a text in none of them. A model can
therefore learn from further labelled texts how well each language fits its own
texts and those of others, and recognise only texts that fit like its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.workspace import HELD_OUT_FOLD, fold_of

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
PIECE_CHARS = 1 << 16
# How far from its own texts towards those of other languages a language still recognises a text.
OWN_SHARE = 2 / 3
# A text of n n-grams may fit worse by this over the root of n: the mean of few varies.
SLACK = 4.0

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
# Numbers, keys and marks say nothing about the language.
_WORD = re.compile(r"(?<![^\W_])[^\W\d_]+(?![^\W_])")


@dataclass
class LanguageModel:
    """Log probabilities by language (rows) and n-gram bucket (columns), and the least fit of each language if known."""

    languages: list[str]
    prior: np.ndarray
    grams: np.ndarray
    least_fit: np.ndarray | None = None

    def fit(self, text: str) -> tuple[np.ndarray, int]:
        """The mean log probability of the n-grams of the text's words under each language, and their number."""
        sums, n = np.zeros(len(self.languages)), 0
        for buckets in _pieces(" ".join(_WORD.findall(text)) or text):
            sums += [np.take(grams, buckets).sum(dtype=np.float64) for grams in self.grams]
            n += len(buckets)
        return sums / max(n, 1), n

    def recognises(self, text: str, language: int) -> bool:
        if self.least_fit is None:
            return True
        fit, n = self.fit(text)
        return bool(fit[language] >= self.least_fit[language] - SLACK / max(n, 1) ** 0.5)


def has_letter(text: str) -> bool:
    return any(m.group().isalpha() for m in _WORD_CHARACTER.finditer(text))


def _pieces(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of the lower-cased text, a bounded piece at a time."""
    text = text.lower()
    for start in range(0, len(text), PIECE_CHARS):
        # A piece repeats the characters before it, which the n-grams that end in it need.
        lead = min(start, max(ORDERS) - 1)
        chars = np.frombuffer(text[start - lead : start + PIECE_CHARS].encode("utf-32-le", "replace"), np.uint32)
        found = []
        for order in ORDERS:
            skip = max(0, lead - order + 1)
            n = len(chars) - skip - order + 1
            if n <= 0:
                continue
            mixed = np.full(n, order, np.uint32)
            for j in range(order):
                mixed = (mixed ^ chars[skip + j : skip + j + n]) * _MULTIPLIERS[j]
                mixed ^= mixed >> np.uint32(15)
            found.append((mixed & np.uint32(BUCKETS - 1)).astype(np.intp))
        if found:
            yield np.concatenate(found)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1), strict=True):
            lang = lang.as_py()
            if lang not in totals:
                totals[lang], texts[lang] = np.zeros(BUCKETS, np.int64), 0
            texts[lang] += 1
            for buckets in _pieces(text.as_py() or ""):
                np.add.at(totals[lang], buckets, 1)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        buckets = np.r_[-1, used]  # bucket -1 counts the texts
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(buckets)), pa.array(buckets, pa.int32()), pa.array(np.r_[texts[lang], counts[used]])],
            names=["lang", "bucket", "n"],
        )


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the model on every row given; rows without a language are left out.

    The driver receives at most one count per bucket and language, however many
    texts there are. Without any labelled text the model knows no language.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counted = rows.mapInArrow(_count_grams, "lang string, bucket int, n long")
    totals = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    column = totals["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    counts = np.full((BUCKETS + 1, len(languages)), 0.5)
    counts[totals["bucket"].to_numpy(np.int64), column] += totals["n"].to_numpy(np.float64)
    prior, grams = np.log(counts[-1]), counts[:-1]
    return LanguageModel(languages, prior, np.log(grams / grams.sum(axis=0)).T.astype(np.float32, order="C"))


def with_least_fit(spark: SparkSession, model: LanguageModel, labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """The model with the least fit of each language, from labelled texts that it was not trained on.

    A language without such texts recognises every text. Where no text of another
    language is given, one without any structure stands in for it.
    """
    if not model.languages:
        return model
    shared = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for value, own in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own not in model.languages or not value or not has_letter(value):
                    continue
                fit, _ = model.fit(value)
                at = model.languages.index(own)
                rows.append((at, True, float(fit[at])))
                if len(fit) > 1:
                    fit[at] = -np.inf
                    rows.append((int(fit.argmax()), False, float(fit.max())))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.float64()), strict=True)], names=["at", "own", "fit"])

    measured = labelled.select(F.col(text), F.col(lang)).mapInArrow(measure, "at int, own boolean, fit double")
    middle = {(r.at, r.own): r.fit for r in measured.groupBy("at", "own").agg(F.percentile_approx("fit", 0.5).alias("fit")).collect()}
    least = np.full(len(model.languages), -np.inf)
    for at in range(len(least)):
        if (at, True) in middle:
            own = middle[at, True]
            least[at] = own + OWN_SHARE * (min(own, middle.get((at, False), -np.log(BUCKETS))) - own)
    return replace(model, least_fit=least)


def predict(spark: SparkSession, docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score`` added.

    ``lang_score`` is the posterior probability of the predicted language. A text
    that is null, empty or has no letter gets ``und`` and 0, as does every text
    when the model knows no language, and a text that fits its best language
    less than the model's least fit, if that is known. Equal posteriors go to the first language
    in alphabetical order. Columns already named so are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = spark.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch.column(at):
                value = value.as_py()
                if not value or not model.languages or not has_letter(value):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                logs = model.prior.copy()
                for buckets in _pieces(value):
                    logs += [np.take(grams, buckets).sum(dtype=np.float64) for grams in model.grams]
                odds = np.exp(logs - logs.max())
                best = int(odds.argmax())
                if not model.recognises(value, best):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                names.append(model.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"],
            )

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{fields}, lang_pred string, lang_score double")


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """Fit on every labelled document outside the held-out fold."""
    return train(docs.where(fold_of(F.col("doc_id")) != HELD_OUT_FOLD))


def recognise_on_documents(spark: SparkSession, docs: DataFrame) -> LanguageModel:
    """Fit as ``train_on_documents`` does, and learn each language's least fit from the whole held-out fold."""
    held_out = docs.where(F.col("lang").isNotNull() & (fold_of(F.col("doc_id")) == HELD_OUT_FOLD))
    return with_least_fit(spark, train_on_documents(docs), held_out)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents of the other folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = predict(spark, docs.select("doc_id", "text"), train_on_documents(docs))
    return scored.select(
        "doc_id",
        (fold_of(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
