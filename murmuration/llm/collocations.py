"""Phrases whose words belong together, mined from exact counts of all runs of up to four words.

The counts are those of a suffix tree over words, cut off below the longest phrase,
built in parts that fit into a task's memory (the vertical partitioning of ERA, by
Mansour, Allam, Skiadopoulos and Kalnis):

1. Words are counted per language. Rare ones end every phrase, so only frequent words go on.
2. One scan counts how many suffixes begin with each prefix of one, two, three and four
   words, in hashed slots. A suffix belongs to the shortest of its prefixes whose slot
   fits the memory budget; small slots are put together in groups up to that budget.
3. Tasks send each suffix to its group, equal ones counted and packed. Every group sorts
   its suffixes, which lays out the leaves of its subtree, and reads the count of each
   inner node from the total of the leaves below it.

No group grows with a common word, a common pair or copied text: the first two are cut
by longer prefixes, and equal suffixes are one leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.text_arrays import mix
from murmuration.llm.word_runs import Words, distinct, words_of
from murmuration.llm.workspace import marked, marks, stored

LONGEST = 4
LEAST_COUNT = 30
SCALE = 2_000_000
COVERED_PERCENT = 80
REPORTED = 2000
NO_LANGUAGE = "und"

GROUP_SUFFIXES = 1 << 20
MOST_SLOTS = 1 << 22
PACKED_SUFFIXES = 1 << 20
SHORT_NUMBERS = 1 << 16

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _BREAKS.copy()
_OUTSIDE[[0x20, 0x09]] = True
_TOP = np.uint64(1 << 63)


def _inside(data: np.ndarray) -> np.ndarray:
    return ~_OUTSIDE[data]


def _keys(words: Words, languages: np.ndarray) -> np.ndarray:
    """A number for each word in its text's language; none is 0."""
    return mix(words.hashes ^ languages[words.rows]) | _TOP


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, languages = batch.column(1), batch.column(2).to_numpy().view(np.uint64)
        for words in words_of(batch.column(0), _inside, _BREAKS):
            keys = _keys(words, languages)
            first, counts = distinct(keys)
            columns = [names.take(pa.array(words.rows[first])), words.texts(first), pa.array(keys[first].view(np.int64)), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "key", "n"])


@dataclass
class Numbering:
    """Numbers of frequent words: small ones for the most frequent, which pack well, and the key for the others.

    ``bits`` marks the keys of frequent words. Its size is fixed, so some rare words may
    pass when there are very many frequent ones; their phrases are dropped by their counts.
    """

    common: np.ndarray  # keys in order
    places: np.ndarray  # the number of each
    bits: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.where(marked(self.bits, keys), keys, np.uint64(0))
        if len(self.common):
            place = np.minimum(np.searchsorted(self.common, keys), len(self.common) - 1)
            known = self.common[place] == keys
            numbers[known] = self.places[place[known]]
        return numbers


def _numbering(frequent: DataFrame) -> Numbering:
    """Numbers for the words of ``frequent``; the driver gets at most SHORT_NUMBERS words and the marks."""
    top = frequent.orderBy(F.desc("n"), "key").select("key").limit(SHORT_NUMBERS - 1).toArrow()["key"].to_numpy().view(np.uint64)
    order = np.argsort(top)
    return Numbering(top[order], (order + 1).astype(np.uint64), marks(frequent, "key"))


def _suffixes(words: Words, keys: np.ndarray, numbering: Numbering) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of up to LONGEST frequent words from each place on, one column a word, and the first word's key.

    A suffix ends with its piece of text or before a rare word; 0 stands behind its end.
    Those of a single word are left out.
    """
    numbers = numbering.of(keys)
    breaks = np.cumsum(_BREAKS[words.data])[words.starts]
    follows = np.zeros(len(keys) + LONGEST, bool)
    follows[1 : len(keys)] = (words.rows[1:] == words.rows[:-1]) & (breaks[1:] == breaks[:-1])
    ahead = np.r_[numbers, np.zeros(LONGEST, np.uint64)]
    columns = [numbers]
    for j in range(1, LONGEST):
        go_on = (columns[-1] != 0) & follows[j : j + len(keys)]
        columns.append(np.where(go_on, ahead[j : j + len(keys)], np.uint64(0)))
    some = np.flatnonzero(columns[1])
    return np.stack([column[some] for column in columns]), keys[some]


@dataclass
class Groups:
    """The group of every slot of prefixes, by number of words; -1 where a slot must be cut by a longer prefix."""

    slots: int
    of_slot: list[np.ndarray] = field(default_factory=list)
    firsts: list[int] = field(default_factory=list)
    count: int = 0

    def slot(self, state: np.ndarray) -> np.ndarray:
        return (state >> np.uint64(8)).astype(np.int64) & (self.slots - 1)

    def add(self, totals: np.ndarray, budget: int) -> bool:
        """Group the slots of the next longer prefixes by their numbers of suffixes; true if some are too large."""
        last = len(self.of_slot) == LONGEST - 1  # equal suffixes of full length are one leaf, however many
        fits = (totals <= budget) | last
        before = np.cumsum(np.where(fits, totals, 0)) - totals * fits
        self.of_slot.append(np.where(fits, self.count + before // budget, -1))
        self.firsts.append(self.count)
        self.count = max(self.count, int(self.of_slot[-1].max()) + 1)
        return not fits.all()

    def prefix_of(self, group: int) -> int:
        """The number of words in the prefixes that cut out a group."""
        return int(np.searchsorted(self.firsts, group, "right"))

    def deal(self, suffixes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each suffix, -1 if none takes it yet, and the slot of its next longer prefix."""
        state = keys
        groups = self.of_slot[0][self.slot(state)]
        for depth in range(1, LONGEST):
            state = mix(state + suffixes[depth] * np.uint64(0x9E3779B97F4A7C15))
            if depth == len(self.of_slot):
                break
            groups = np.where(groups < 0, self.of_slot[depth][self.slot(state)], groups)
        return groups, self.slot(state)


def _vertical_partitions(rows: DataFrame, frequent: DataFrame, numbering: Numbering, budget: int) -> Groups:
    """Groups of suffixes with a common prefix; the driver gets at most MOST_SLOTS numbers a round."""
    spark = rows.sparkSession
    total = int(frequent.agg(F.sum("n")).first()[0] or 0)
    groups = Groups(1 << min(max(8 * total // budget, 256).bit_length(), MOST_SLOTS.bit_length() - 1))

    def totals(counted: DataFrame) -> np.ndarray:
        table = counted.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(groups.slots, np.int64)
        out[table["slot"].to_numpy()] = table["n"].to_numpy()
        return out

    first = F.shiftright("key", 8).bitwiseAND(F.lit(groups.slots - 1))
    too_large = groups.add(totals(frequent.select(first.alias("slot"), "n")), budget)
    while too_large:
        shared = spark.sparkContext.broadcast((groups, numbering))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            groups, numbering = shared.value
            found = np.zeros(groups.slots, np.int64)
            for batch in batches:
                languages = batch.column(1).to_numpy().view(np.uint64)
                for words in words_of(batch.column(0), _inside, _BREAKS):
                    suffixes, keys = _suffixes(words, _keys(words, languages), numbering)
                    dealt, slots = groups.deal(suffixes, keys)
                    found += np.bincount(slots[dealt < 0], minlength=groups.slots)
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["slot", "n"])

        too_large = groups.add(totals(rows.select("text", "language").mapInArrow(count, "slot long, n long")), budget)
        shared.unpersist()
    return groups


def _ordered_leaves(columns: np.ndarray) -> np.ndarray:
    """Sort columns by their rows, the first row first; the last row holds counts, which equal columns add up."""
    columns = columns[:, np.lexsort(columns[-2::-1])]
    new = np.r_[True, (columns[:-1, 1:] != columns[:-1, :-1]).any(axis=0)]
    starts = np.flatnonzero(new)
    return np.vstack([columns[:-1, starts], np.add.reduceat(columns[-1], starts)[None]])


def _pack(leaves: np.ndarray) -> bytes:
    """Compressed numbers, their first bytes first: most numbers are small and the rest are zeros."""
    planes = np.ascontiguousarray(leaves).view(np.uint8).reshape(*leaves.shape, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, (LONGEST + 1) * size * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(LONGEST + 1, 8, size).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _send(shared):
    """Deal the suffixes of the texts out to their groups, equal ones counted and packed."""

    def ready(parts: list[np.ndarray]) -> pa.RecordBatch:
        leaves = _ordered_leaves(np.hstack(parts))
        firsts = np.flatnonzero(np.r_[True, leaves[0, 1:] != leaves[0, :-1]])
        bounds = np.r_[firsts, leaves.shape[1]]
        packed = [_pack(leaves[1:, a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        columns = [pa.array(leaves[0, firsts].astype(np.int64)), pa.array(np.diff(bounds)), pa.array(packed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["group", "size", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, numbering = shared.value
        waiting, n = [], 0
        for batch in batches:
            languages = batch.column(1).to_numpy().view(np.uint64)
            for words in words_of(batch.column(0), _inside, _BREAKS):
                suffixes, keys = _suffixes(words, _keys(words, languages), numbering)
                dealt, _ = groups.deal(suffixes, keys)
                waiting.append(np.vstack([dealt.astype(np.uint64)[None], suffixes, np.ones((1, len(keys)), np.uint64)]))
                n += len(keys)
                if n >= PACKED_SUFFIXES:
                    yield ready(waiting)
                    waiting, n = [], 0
        if n:
            yield ready(waiting)

    return run


def _grow(shared, least: int):
    """Build the subtree of one group: (phrase, n) of its nodes.

    Nodes shorter than the prefixes that cut out the group have leaves in other groups
    too, so their share is reported however small it is.
    """

    def build(table: pa.Table) -> pa.Table:
        leaves = _ordered_leaves(np.hstack([_unpack(p.as_py(), s.as_py()) for p, s in zip(table["packed"], table["size"], strict=True)]))
        prefix = shared.value[0].prefix_of(table["group"][0].as_py())
        new = np.zeros(leaves.shape[1], bool)
        new[0] = True
        new[1:] = leaves[0, 1:] != leaves[0, :-1]
        phrases, counts = [], []
        for depth in range(2, LONGEST + 1):
            new[1:] |= leaves[depth - 1, 1:] != leaves[depth - 1, :-1]
            starts = np.flatnonzero(new)
            totals = np.add.reduceat(leaves[-1], starts).astype(np.int64)
            kept = leaves[depth - 1, starts] != 0
            if depth >= prefix:
                kept &= totals >= least
            nodes = leaves[:depth, starts[kept]].T.astype(np.uint64).view(np.int64)
            phrases.append(pa.ListArray.from_arrays(pa.array(np.arange(0, nodes.size + 1, depth), pa.int32()), pa.array(np.ascontiguousarray(nodes).ravel())))
            counts.append(totals[kept])
        return pa.table({"phrase": pa.concat_arrays(phrases), "n": np.concatenate(counts)})

    return build


def phrase_counts(rows: DataFrame, frequent: DataFrame, numbering: Numbering, least: int, budget: int) -> DataFrame:
    """(phrase, n) for every run of 2 to LONGEST words that occurs at least ``least`` times; words are numbers."""
    groups = _vertical_partitions(rows, frequent, numbering, budget)
    shared = rows.sparkSession.sparkContext.broadcast((groups, numbering))
    sent = rows.select("text", "language").mapInArrow(_send(shared), "group long, size long, packed binary")
    nodes = sent.groupBy("group").applyInArrow(_grow(shared, least), "phrase array<long>, n long")
    return nodes.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) by the cut of each phrase that scores lowest, of equal ones the first."""
    size = F.size("phrase")
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size)})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("phrase").alias(side), F.col("n").alias(name)), side)
    score = F.expr(f"{SCALE} * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("phrase", "a").agg(lowest).select("phrase", "a", "cut.l", "cut.r", "cut.score")


def _not_covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without a longer one around them that is nearly as frequent.

    One word more is enough to look at: counts never grow with a phrase, so a covering
    phrase of two words more lies around one of one word more that covers as well.
    """
    size = F.size("phrase")
    inner = F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))).alias("phrase")
    around = phrases.where(size > 2).select(F.col("n").alias("around"), inner).groupBy("phrase").agg(F.max("around").alias("around"))
    covered = F.col("around").cast("decimal(20, 0)") * 100 >= F.col("n").cast("decimal(20, 0)") * percent
    return phrases.join(around, "phrase", "left").where(~F.coalesce(covered, F.lit(False))).select("phrase", "n")


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = LEAST_COUNT,
    covered: int = COVERED_PERCENT,
    most: int = REPORTED,
    budget: int = GROUP_SUFFIXES,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language whose words belong together most.

    A phrase is a run of 2 to 4 words that occurs ``a`` >= ``least`` times within pieces of
    text, which end at line breaks and at . , ; : ! and ?. Words are what blanks and tabs
    part, A-Z lower-cased. Cut in two, its parts occur ``l`` and ``r`` times; it scores
    2000000 * a / (l + r), rounded down, at its worst cut. A phrase inside a longer one
    with at least ``covered`` percent of its occurrences is left out. ``n`` counts all
    words of the language. Null texts are empty and a null language is ``und``. Equal
    scores go by ``a``, then by the phrase.
    """
    language = F.coalesce(F.col(lang), F.lit(NO_LANGUAGE))
    rows = docs.select(F.col(text).alias("text"), language.alias("lang"), F.xxhash64(language).alias("language"))
    words = rows.mapInArrow(_count_words, "lang string, word string, key long, n long")
    words = stored(words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
    numbering = _numbering(words.where(F.col("n") >= least))
    common = docs.sparkSession.createDataFrame(pa.table({"key": numbering.common.view(np.int64), "place": numbering.places.view(np.int64)}))
    frequent = words.where(F.col("n") >= least).join(F.broadcast(common), "key", "left")
    frequent = frequent.select("lang", "word", "key", "n", F.coalesce("place", "key").alias("number"))

    phrases = stored(phrase_counts(rows, frequent, numbering, least, budget), "phrases")
    single = frequent.select(F.array("number").alias("phrase"), "n")
    scored = _score(_not_covered(phrases, covered), phrases.unionByName(single))

    first = frequent.select("lang", F.col("number").alias("first"))
    scored = scored.withColumn("first", F.element_at("phrase", 1)).join(first, "first")
    in_order = (F.desc("score"), F.desc("a"))
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*in_order))).where(F.col("rank") <= most)
    best = stored(best.select("lang", "phrase", "a", "l", "r", "score"), "best")

    spelt = best.select("phrase", F.posexplode("phrase").alias("at", "number")).join(frequent.select("number", "word"), "number")
    spelt = spelt.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelt = spelt.select("phrase", F.concat_ws(" ", "words.word").alias("words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*in_order, "words")).cast("long")
    ranked = best.join(spelt, "phrase").withColumn("rank", place).where(F.col("rank") <= most).join(totals, "lang")
    return ranked.select("lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
