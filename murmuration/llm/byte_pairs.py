"""Byte-level BPE: texts to token ids by the ranks of a vocabulary file, and back to bytes.

A text is split by a pattern and every piece is merged on its own. Tasks merge the
pieces that they have not met yet together, as rows of padded matrices of one width:
each round merges the leftmost pair of the least rank in every row, moves the row's
rest up and drops the rows that are done. Ranks of pairs come from a hash table.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from murmuration.llm.word_runs import ragged

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_UNITS = 1 << 20
KNOWN_IDS = 1 << 22
# Pieces of more bytes than the widest matrix are merged one by one, in time that grows little faster than their length.
WIDTHS = (4, 8, 16, 32, 64, 128)

_ID_BITS = 24
_NO_TOKEN = (1 << _ID_BITS) - 1
_NO_RANK = 1 << 62


class PairTable:
    """Token ids of joined pairs, in an open hash table that answers for whole arrays."""

    def __init__(self, pairs: dict[int, int]) -> None:
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NO_RANK, np.int64)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for a slot the last one stays
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair joined, which is its rank; a huge number if the two don't join."""
        keys = left << _ID_BITS | right
        slots = self._slots(keys)
        found = self.values[slots]
        other = self.keys[slots] != keys
        found[other] = _NO_RANK
        open_ = np.nonzero(other & (self.keys[slots] != -1))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            at, wanted = slots[open_], keys[open_]
            hit = self.keys[at] == wanted
            found[tuple(x[hit] for x in open_)] = self.values[at[hit]]
            more = ~hit & (self.keys[at] != -1)
            open_ = tuple(x[more] for x in open_)
        return found


class Vocabulary:
    """The tokens of a rank file, where a token's rank is its id, and all pairs of tokens that join to one."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        missing = [i for i in range(256) if bytes([i]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single byte {missing[0]}")
        if max(ranks.values()) >= _NO_TOKEN:
            raise ValueError(f"ids must be below {_NO_TOKEN}")
        self.ranks, self.pattern = ranks, pattern
        self.pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << _ID_BITS | right] = rank

    @classmethod
    def load(cls, folder: str | None = None, file: str = RANKS_FILE, pattern: str = PATTERN) -> Vocabulary:
        """Read lines of a base64 token and its rank from ``folder``, by default the one that TOKENIZER_DIR names.

        Only the driver reads the file; tasks get the vocabulary, whose size the file bounds, by broadcast.
        """
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}, pattern)


class Encoder:
    """Encodes texts in one task; remembers the pieces it has met, within a bound."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.table = PairTable(vocabulary.pairs)
        self.split = regex.compile(vocabulary.pattern)
        self.of_byte = np.array([vocabulary.ranks[bytes([i])] for i in range(256)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Merge pieces of at most ``width`` bytes, all as rows of one matrix."""
        sizes = np.array([len(p) for p in pieces])
        inside = np.arange(width) < sizes[:, None]
        tokens = np.full((len(pieces), width + 1), _NO_TOKEN, np.int64)
        tokens[:, :width][inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.table.ranks(tokens[:, :-1], tokens[:, 1:])
        rows, done = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of the least
            every = np.arange(len(rows))
            least = ranks[every, at]
            over = least == _NO_RANK
            for row, merged in zip(rows[over], tokens[over], strict=True):
                done[row] = merged[merged != _NO_TOKEN]
            rows, tokens, ranks, at, least = (x[~over] for x in (rows, tokens, ranks, at, least))
            every = np.arange(len(rows))
            tokens[every, at] = least
            behind = np.arange(1, tokens.shape[1] - 1) > at[:, None]
            tokens[:, 1:-1][behind] = tokens[:, 2:][behind]
            ranks[:, 1:-1][behind[:, :-1]] = ranks[:, 2:][behind[:, :-1]]
            ranks[:, -1] = _NO_RANK
            ranks[every, at] = self.table.ranks(tokens[every, at], tokens[every, at + 1])
            inner = at > 0
            ranks[every[inner], at[inner] - 1] = self.table.ranks(tokens[every[inner], at[inner] - 1], tokens[every[inner], at[inner]])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one long piece: a heap holds the ranks of its pairs, the leftmost of equal ones first."""
        pairs = self.vocabulary.pairs
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

        def rank(at: int) -> int | None:
            return pairs.get(tokens[at] << _ID_BITS | tokens[after[at]]) if after[at] < len(tokens) else None

        heap = [(found, at) for at in range(len(tokens)) if (found := rank(at)) is not None]
        heapify(heap)
        while heap:
            least, at = heappop(heap)
            if tokens[at] == _NO_TOKEN or rank(at) != least:
                continue  # merged meanwhile
            gone = after[at]
            tokens[at], tokens[gone] = least, _NO_TOKEN
            after[at] = after[gone]
            if after[at] < len(tokens):
                before[after[at]] = at
            for near in (before[at], at):
                if near >= 0 and (found := rank(near)) is not None:
                    heappush(heap, (found, near))
        merged = np.array(tokens)
        return merged[merged != _NO_TOKEN]

    def _learn(self, pieces: list[str]) -> None:
        raw = [p.encode() for p in pieces]
        found: list = [self.vocabulary.ranks.get(p) for p in raw]
        found = [None if rank is None else np.array([rank]) for rank in found]
        sizes = np.array([0 if ids is not None else len(p) for ids, p in zip(found, raw, strict=True)])
        for lower, width in zip((0, *WIDTHS), WIDTHS, strict=False):
            some = np.flatnonzero((sizes > lower) & (sizes <= width))
            for first in range(0, len(some), GROUP_UNITS // width):
                rows = some[first : first + GROUP_UNITS // width]
                for row, ids in zip(rows, self._merge_rows([raw[i] for i in rows], width), strict=True):
                    found[row] = ids
        for row in np.flatnonzero(sizes > WIDTHS[-1]):
            found[row] = self._merge_long(raw[row])
        new = np.array([len(ids) for ids in found])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(new) - new]
        self.sizes = np.r_[self.sizes, new]
        self.ids = np.concatenate([self.ids, *found]).astype(np.int32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces one after the other, and how many each piece has."""
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        new = set(pieces).difference(self.known)
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        return self.ids[ragged(self.starts[at], self.sizes[at])], self.sizes[at]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        if len(texts) == 1 and len(texts[0] or "") > GROUP_UNITS:
            found = (m.group() for m in self.split.finditer(texts[0]))
            ids = np.concatenate([self._encode_pieces(list(some))[0] for some in batched(found, GROUP_UNITS // 4)])
            return ids, np.array([len(ids)])
        split = [self.split.findall(text or "") for text in texts]
        ids, sizes = self._encode_pieces(list(chain.from_iterable(split)))
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum([len(pieces) for pieces in split])]
        return ids, np.diff(ends, prepend=0)


def _groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last row of groups of about GROUP_UNITS units; a larger row is a group of its own."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GROUP_UNITS, "right")))
        yield first, last
        first = last


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """All rows and columns of ``docs`` with the token ids of each text added as an array of integers.

    The ids are those of the vocabulary's own merges, without special tokens. A null
    or empty text has none. A column already named as the new one is replaced.
    """
    docs = docs.drop(ids)
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for first, last in _groups(np.array([len(value) if value else 0 for value in batch.column(at).to_pylist()])):
                part = batch.slice(first, last - first)
                found, sizes = encoder.encode(part.column(at).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*batch.schema.names, ids])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """All rows and columns of ``encoded`` with the bytes that each row's ids stand for added.

    A null or empty array gives no bytes. An id that the vocabulary lacks is an error.
    A column already named as the new one is replaced.
    """
    encoded = encoded.drop(decoded)
    at = encoded.columns.index(ids)
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in vocabulary.ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        known = np.array(sorted(tokens))
        data = np.frombuffer(b"".join(tokens[rank] for rank in known.tolist()), np.uint8)
        sizes = np.array([len(tokens[rank]) for rank in known.tolist()])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            counts = np.asarray(batch.column(at).value_lengths().fill_null(0))
            for first, last in _groups(counts):
                part = batch.slice(first, last - first)
                wanted = np.asarray(part.column(at).flatten())
                rows = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                if (known[rows] != wanted).any():
                    raise ValueError(f"no token has the id {wanted[known[rows] != wanted][0]}")
                found = data[ragged(starts[rows], sizes[rows])]
                ends = np.r_[0, np.cumsum(sizes[rows])][np.r_[0, np.cumsum(counts[first:last])]]
                column = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*batch.schema.names, decoded])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField(decoded, BinaryType())]))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the bytes that they decode to."""
    vocabulary = Vocabulary.load()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = decode(encode(docs, vocabulary).drop("text"), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
