"""Byte-pair encoding and spelling variants against brute force, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from murmuration.llm import byte_pairs, spelling_variants, word_runs

ODD = [None, "", " ", " \n\n\t ", "\x00", "x", "İstanbul ﬃ 漢字 🙂👍🏽", "don't we'll 12345 ½ a_b", "<|endoftext|>", "   wide  spaces "]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.load(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    alphabets = ["abcde", "ab \n'1!", "é漢🙂 a", "etaoin shrdlu", "".join(map(chr, range(1, 600)))]
    return ["".join(rng.choice(letters) for _ in range(rng.choice([3, 40, 900]))) for letters in alphabets * 12]


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark, vocabulary, reference):
    texts = [*ODD, *random_texts(1), "z" * 5000, "".join(random.Random(2).choice("abcdef") for _ in range(4000)), *ODD]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    encoded = byte_pairs.encode(docs, vocabulary)
    assert encoded.columns == ["doc_id", "text", "ids"]
    rows = byte_pairs.decode(encoded, vocabulary).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: reference.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)


def test_long_texts_are_encoded_in_blocks(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP_UNITS", 512)
    monkeypatch.setattr(byte_pairs, "KNOWN_IDS", 200)
    encoder = byte_pairs.Encoder(vocabulary)
    for text in random_texts(3):
        assert encoder.encode([text])[0].tolist() == reference.encode_ordinary(text)


def test_merges_take_the_leftmost_of_the_least_pairs_in_any_vocabulary():
    rng = random.Random(4)
    ranks = {bytes([i]): i for i in range(256)}
    for _ in range(300):  # ranks in no sensible order
        token = bytes(rng.choice(b"abc") for _ in range(rng.randint(2, 6)))
        ranks.setdefault(token, len(ranks))
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(ranks))
    plain = tiktoken.Encoding("random", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 300))) for _ in range(400)]
    ids, sizes = encoder.encode(texts)
    assert ids.tolist() == [i for t in texts for i in plain.encode_ordinary(t)]
    assert sizes.tolist() == [len(plain.encode_ordinary(t)) for t in texts]


def test_empty_tables_and_unknown_ids(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert byte_pairs.decode(byte_pairs.encode(empty, vocabulary), vocabulary).count() == 0
    with pytest.raises(Exception, match="no token has the id"):
        byte_pairs.decode(spark.createDataFrame([([5, 70000],)], "ids array<int>"), vocabulary).collect()
    nothing = byte_pairs.decode(spark.createDataFrame([(None,), ([],)], "ids array<int>"), vocabulary)
    assert [bytes(r.decoded) for r in nothing.collect()] == [b"", b""]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    found = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    counts = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        most = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = most if most and counts[most] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    stems = ["letter", "better", "tests", "ÀÉÎõü", "wörter", "aaaaa", "aaaaaa", "Aaaaaaa", "colour", "organise"]
    texts: list[str | None] = [None, "", "-", "x" * 300, "÷×÷×÷ ÿÿÿÿÿ ÿÿÿÿÿ ÿÿÿÿÿ", "Ā breaks lettĀer"]
    for stem in stems:
        shapes = [stem]
        for _ in range(25):  # chains of misspellings
            word, at = rng.choice(shapes), rng.randrange(len(stem))
            shapes.append(rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abétE") + word[at:], word[:at] + rng.choice("abéo") + word[at + 1 :]]))
        for i, word in enumerate(shapes):
            texts += [f"{word}, {word.upper() if word.isascii() else word}.{word}"] * rng.choice([1, 1, 2, 5, 40 // (i + 1)])
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    want = brute_force(texts)
    assert sum(w[1] is not None for w in want) > 20
    found = spelling_variants.variants_in_documents(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == want


def test_roots_of_long_chains(spark):
    chain = ["q" * i + "r" * (12 - i) for i in range(13)]
    words = spark.createDataFrame([(w, 3 * 2**i) for i, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling_variants.variant_groups(words).collect()} == {"q" * 12}
    assert spelling_variants.variant_groups(words.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(spark, monkeypatch):
    monkeypatch.setattr(word_runs, "PART_BYTES", 64)
    column = spark.createDataFrame([("some wörds " * 400 + "x" * 500,), ("ends",)], "text string").toArrow()["text"].combine_chunks()
    found = Counter()
    for words in word_runs.words_of(column, spelling_variants.in_words, spelling_variants.BREAKS):
        found.update(words.texts(np.arange(len(words.starts))).to_pylist())
    assert found == {"some": 400, "wörds": 400, "x" * 500: 1, "ends": 1}
