"""Approximate counts, entity variant groups and learned labels against exact answers."""

from __future__ import annotations

import json
from glob import glob

from pyspark.sql import functions as F

from murmuration.operators.variants import variant_groups
from murmuration.plans.words import word_counts_daily, word_totals


def brute_force_groups(values):
    def clean(v):
        s = v.lower()
        s = s[1:] if s[:1] in "#@" else s
        for end in ("’s", "'s"):
            if s.endswith(end):
                s = s[: -len(end)]
                break
        words = s.strip().split()
        return words, "".join(words)

    info = {v: clean(v) for v in values}
    info = {v: x for v, x in info.items() if x[1]}
    parent = {v: v for v in info}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in info:
        for b in info:
            wa, ka = info[a]
            wb, kb = info[b]
            if ka == kb or (len(wa) < len(wb) and wb[len(wb) - len(wa):] == wa):
                parent[find(a)] = find(b)
    groups = {}
    for v in info:
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        gid = min(info[m][1] for m in members)
        for m in members:
            out[m] = (gid, len(members))
    return out


def test_stored_sentiment_by_location_equals_a_plain_join(spark, sf001):
    from murmuration.plans.stored import sentiment_by_location
    from murmuration.plans.tweets import tweets

    places = {r.id: r.location for r in tweets(spark, sf001, "id", "location").orderBy(F.col("location").asc_nulls_first()).collect()}
    stored = spark.read.parquet(f"{sf001}/detail_store.parquet").collect()
    want = {}
    for r in stored:
        want.setdefault(places.get(r.tweetID), []).append(r.Positive)
    found = {r.location: (r.rows, r.averagePositive) for r in sentiment_by_location(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][0] == len(v) and abs(found[k][1] - sum(v) / len(v)) < 1e-9 for k, v in want.items())


def test_lexicons_of_any_size_score_alike(spark, sf0001, monkeypatch):
    from murmuration.operators.sentiment import scorer_from_lexicon
    from murmuration.plans.tweets import tweets

    lexicon = spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet")
    texts = tweets(spark, sf0001, "text")
    inline, joined = (scorer_from_lexicon(lexicon, most)(texts) for most in (1000, 3))
    rows = lambda df: sorted(str(tuple(r)) for r in df.collect())
    assert rows(inline) == rows(joined)
