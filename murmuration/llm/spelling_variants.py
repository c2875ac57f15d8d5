"""Groups of spelling variants: words one edit apart, each hung on its most frequent form.

Words that differ by one inserted, deleted or replaced character are found with
asymmetric chunks. The shorter word is cut into two disjoint chunks: one edit leaves
one of them whole, so the other word holds it as a gram whose place has shifted by at
most one. The rest of the two words again differs by one edit, so the same holds for
the chunks of the rest. A word therefore meets only words that share a half and a
quarter with it, however common a beginning or an ending is, and every meeting is
verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.word_runs import distinct, words_of
from murmuration.llm.workspace import stored

LEAST_LENGTH = 5
LEAST_COUNT = 3
TIMES = 2

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# In UTF-8 this byte and one after it are the characters from U+00C0 to U+00FF.
_LEAD = 0xC3
BREAKS = ~_LETTER
BREAKS[128:] = False


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to words of the letters A-Z, a-z and U+00C0 to U+00FF."""
    inside = _LETTER[data]
    lead = data == _LEAD
    inside |= lead
    inside[1:] |= lead[:-1]
    return inside


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(0), in_words, BREAKS):
            first, counts = distinct(words.hashes)
            yield pa.RecordBatch.from_arrays([words.texts(first), pa.array(counts, pa.int64())], names=["word", "n"])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) for every word of the texts, A-Z lower-cased; a null text has none.

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF.
    """
    return docs.select(text).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _chunks(word: Column, length: Column) -> list[Column]:
    """Keys of the stretches one of which survives an edit of a word of this length."""
    half = F.floor(length / 2).cast("int")
    quarter = F.floor((length - half) / 2).cast("int")
    stretches = [
        (F.left(word, half + quarter), F.lit("")),
        (F.left(word, half), F.right(word, quarter)),
        (F.left(word, quarter), F.right(word, half)),
        (F.lit(""), F.right(word, half + quarter)),
    ]
    return [F.xxhash64(length, F.lit(i), left, right) for i, (left, right) in enumerate(stretches)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words that are one edit apart, in both directions.

    ``words`` has different words, ``word``, and their counts, ``n``. Edits count code points.
    """
    sized = words.select("word", "n", F.char_length("word").alias("length"))
    own = _chunks(F.col("word"), F.col("length"))
    of_shorter = _chunks(F.col("word"), F.col("length") - 1)
    chunks = sized.select("word", "n", "length", F.explode(F.array(*own)).alias("key"))
    grams = sized.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("length").alias("near_length"), F.explode(F.array(*own, *of_shorter)).alias("key")
    )
    each_once = (F.col("length") < F.col("near_length")) | (F.col("word") < F.col("near"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = chunks.join(grams, "key").where(each_once & one_edit).select("word", "n", "near", "near_n").distinct()
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): the last form that each word's forms lead to; every step doubles the distance covered."""
    now, open_ = stored(links.select("word", F.col("form").alias("root")), "roots"), True
    while open_:
        following = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.join(following, "root", "left")
        now = stored(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        open_ = not now.where("moved").isEmpty()
        now = now.drop("moved")
    return now


def variant_groups(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words``, which has columns ``word`` and ``n``.

    A word's form is the most frequent word one edit away (of equal ones the first in
    code-point order), if it is at least ``times`` as frequent; counts grow along forms,
    so they always end, at the root. A word without a form is its own root.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("most"))
    fits = -F.col("most.n") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(fits, F.col("most.near")).alias("form"), F.when(fits, -F.col("most.n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form IS NOT NULL"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def variants_in_documents(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``variant_groups`` of the words of all texts with at least so many characters and occurrences."""
    words = count_words(docs, text)
    return variant_groups(words.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)))
