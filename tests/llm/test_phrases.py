"""Collocations against counts of every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from murmuration.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    covered = {
        (lang, inner)
        for (lang, outer), n in found.items()
        for k in range(2, len(outer))
        for i in range(len(outer) - k + 1)
        if 100 * n >= 80 * counts[lang, inner := outer[i : i + k]]
    }
    scored = []
    for (lang, p), a in found.items():
        if (lang, p) not in covered:
            score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
            scored.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    out, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    common = ["the", "The", "of", "é", "new", "york", "x y"]
    rare = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(250):
        words = [rng.choice(common if rng.random() < 0.8 else rare) + rng.choice(["", "", "", "", ".", ",", "\n", "\t"]) for _ in range(rng.choice([1, 20, 60]))]
        rows.append((i, " ".join(words), rng.choice(["en", "en", "fr", None]), i, "w"))
    return [*rows, *rows[:5], (900, None, "en", 0, None), (901, "", None, 0, None), (902, " . , \n\r\x0b\x0c", "xx", 0, None), (None, "one", "only", None, None)]


@pytest.mark.parametrize(("budget", "least", "most"), [(1 << 20, 5, 2000), (40, 5, 2000), (7, 30, 3)])
def test_phrases_equal_brute_force(spark, monkeypatch, budget, least, most):
    monkeypatch.setattr(collocations, "PACKED_SUFFIXES", 500)
    monkeypatch.setattr(collocations, "SHORT_NUMBERS", 4)
    rows = texts(1)
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=least, most=most, budget=budget)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(rows, least, most)
    assert len(want) > 5
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == want


def test_texts_without_phrases(spark):
    rows = spark.createDataFrame([(1, "a b c", "en", 0, ""), (2, None, None, 0, "")], SCHEMA)
    assert collocations.collocations(rows).count() == 0
    assert collocations.collocations(rows.limit(0)).count() == 0


def test_no_group_of_suffixes_passes_twice_the_budget():
    rng = np.random.default_rng(2)
    suffixes = (rng.zipf(1.3, (4, 50_000)) % 1000 + 1).astype(np.uint64)
    keys = suffixes[0] * np.uint64(0x9E3779B97F4A7C15)
    groups, open_ = collocations.Groups(1 << 12), True
    while open_:
        if groups.of_slot:
            dealt, slots = groups.deal(suffixes, keys)
        else:
            dealt, slots = np.full(len(keys), -1), groups.slot(keys)
        open_ = groups.add(np.bincount(slots[dealt < 0], minlength=groups.slots), 300)
    dealt, _ = groups.deal(suffixes, keys)
    assert dealt.min() >= 0
    for group in np.unique(dealt):
        same = suffixes[:, dealt == group]
        # Equal suffixes are one leaf however many there are.
        assert min(same.shape[1], np.unique(same, axis=1).shape[1]) <= 600
        if groups.prefix_of(group) < 4:
            assert same.shape[1] <= 600
