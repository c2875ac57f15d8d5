"""Sentiment scoring, the detail rows and hourly label counts.

The default scorer is a lexicon baseline. With ``p`` positive and ``n``
negative token occurrences and ``m = min(p, n)``, the weights are Positive
``2(p - m)``, Negative ``2(n - m)``, Mixed ``4m`` and Neutral ``1``; each score
is its weight over ``2(p + n) + 1`` so the four sum to 1. The label is the
largest weight, MIXED winning ties. Null text gives a null result.

A scorer is any function ``DataFrame -> DataFrame`` that adds the columns
``Positive, Negative, Neutral, Mixed`` (DOUBLE) and ``overallSentiment``
(STRING) to rows with a ``text`` column, so a caller's model can replace the
lexicon, for example a ``mapInPandas`` over batches of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import tokenize
from murmuration.functions.time import HOUR_FORMAT, SECOND_FORMAT, parse_created_at, parse_stored_date, render
from murmuration.operators.filters import more_followers_than, sampled
from murmuration.schemas import POSITION, SCORES
from murmuration.session import materialized

Scorer = Callable[[DataFrame], DataFrame]
OUTPUTS = [*SCORES, "overallSentiment"]

# Lexicons above this many distinct terms are matched with a join instead of inline sets.
MAX_INLINE_TERMS = 50_000


def lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(term, polarity)``: term trimmed and lower-cased, polarity lower-cased."""
    return lexicon.select(
        F.lower(F.trim(F.col("term"))).alias("term"),
        F.lower(F.trim(F.col("polarity"))).alias("polarity"),
    ).filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct()


def _weights_to_scores(p: Column, n: Column, present: Column) -> Column:
    m = F.least(p, n)
    wp, wn, wm = (p - m) * 2, (n - m) * 2, m * 4
    total = (p + n) * 2 + 1
    label = (
        F.when((wm >= wp) & (wm >= wn) & (wm >= 1), F.lit("MIXED"))
        .when((wp >= wn) & (wp >= 1), F.lit("POSITIVE"))
        .when(wn >= 1, F.lit("NEGATIVE"))
        .otherwise(F.lit("NEUTRAL"))
    )
    scores = F.struct(
        (wp / total).cast("double").alias("Positive"),
        (wn / total).cast("double").alias("Negative"),
        (F.lit(1) / total).cast("double").alias("Neutral"),
        (wm / total).cast("double").alias("Mixed"),
        label.alias("overallSentiment"),
    )
    return F.when(present, scores)


def lexicon_scorer(positive: Iterable[str], negative: Iterable[str]) -> Scorer:
    """A scorer over fixed term sets; token lookups compile to set membership.

    Tokens and the two hit counts are materialized as columns first, so the
    score expressions reuse them instead of re-tokenizing.
    """
    pos, neg = sorted(set(positive)), sorted(set(negative))

    def count_in(tokens: Column, terms: list[str]) -> Column:
        if not terms:
            return F.lit(0)
        return F.size(F.filter(tokens, lambda t: t.isin(*terms)))

    def score(rows: DataFrame) -> DataFrame:
        counted = (
            rows.withColumn("_tokens", tokenize(F.col("text")))
            .withColumn("_p", count_in(F.col("_tokens"), pos))
            .withColumn("_n", count_in(F.col("_tokens"), neg))
        )
        scored = counted.withColumn("_sentiment", _weights_to_scores(F.col("_p"), F.col("_n"), F.col("text").isNotNull()))
        return scored.select(*rows.columns, *[F.col(f"_sentiment.{c}").alias(c) for c in OUTPUTS])

    return score


def scorer_from_lexicon(lexicon: DataFrame, max_terms: int = MAX_INLINE_TERMS) -> Scorer:
    """A scorer for a lexicon table of any size: set membership up to ``max_terms`` terms, a join beyond.

    The join serves batches; a stream needs a lexicon that fits inline.
    """
    terms = lexicon_terms(lexicon)
    if terms.limit(max_terms + 1).count() > max_terms:
        return lambda rows: score_with_lexicon_join(materialized(rows, "texts"), lexicon)
    rows = terms.collect()
    return lexicon_scorer(
        [r.term for r in rows if r.polarity == "positive"],
        [r.term for r in rows if r.polarity == "negative"],
    )


def model_scorer(predict: Callable[[pd.Series], pd.DataFrame]) -> Scorer:
    """A scorer around a caller's model that scores a pandas Series of texts.

    ``predict`` returns a pandas DataFrame with the four score columns and
    ``overallSentiment``, one row per text. Rows travel to Python in Arrow
    batches with ``mapInPandas``, so a model is loaded once per task, not per row.
    """

    def score(rows: DataFrame) -> DataFrame:
        out_schema = rows.schema.simpleString()[len("struct<"):-1]
        schema = f"{out_schema},Positive double,Negative double,Neutral double,Mixed double,overallSentiment string"

        def apply(batches):
            for batch in batches:
                result = predict(batch["text"]).reset_index(drop=True)
                missing = batch["text"].isna().to_numpy()
                result.loc[missing, :] = None
                yield pd.concat([batch.reset_index(drop=True), result[OUTPUTS]], axis=1)

        return rows.mapInPandas(apply, schema)

    return score


def score_tweets(tweets: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the four scores and the label to rows with a ``text`` column."""
    return scorer(tweets)


def score_with_lexicon_join(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon scoring for lexicons too large to inline.

    Tokens are exploded and joined with the lexicon (broadcast by the planner
    when small, shuffled otherwise), polarity hits are summed per position and
    joined back, so no lexicon ever reaches the driver.
    """
    terms = lexicon_terms(lexicon)
    hits = (
        tweets.select(*POSITION, F.explode(tokenize(F.col("text"))).alias("term"))
        .join(terms, "term")
        .groupBy(*POSITION)
        .agg(
            F.count_if(F.col("polarity") == "positive").alias("_p"),
            F.count_if(F.col("polarity") == "negative").alias("_n"),
        )
    )
    joined = tweets.join(hits, POSITION, "left")
    p, n = F.coalesce(F.col("_p"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0))
    scored = joined.withColumn("_sentiment", _weights_to_scores(p, n, F.col("text").isNotNull()))
    return scored.select(*tweets.columns, *[F.col(f"_sentiment.{c}").alias(c) for c in OUTPUTS])


def select_for_scoring(tweets: DataFrame, min_followers: int = 1000, n: int = 1000, seed: int = 42) -> DataFrame:
    """Well-followed authors, then the seeded 1-in-N sample. Both predicates are
    deterministic, so they run in the scan stage before any scoring."""
    return tweets.filter(more_followers_than(F.col("followers_count"), min_followers)).filter(
        sampled(F.col("id"), n, seed)
    )


def detail_rows(scored: DataFrame) -> DataFrame:
    """The ten detail columns, keyed by position.

    ``scored`` has the position, ``id``, ``text``, ``created_at``,
    ``followers_count``, ``user_id`` and the scores.
    """
    return scored.select(
        *POSITION,
        *SCORES,
        "overallSentiment",
        F.col("text").alias("tweetText"),
        F.col("id").alias("tweetID"),
        F.col("followers_count").cast("bigint").alias("userFollowers"),
        F.col("user_id").cast("bigint").alias("userID"),
        render(parse_created_at(F.col("created_at")), SECOND_FORMAT).alias("date"),
    )


# Properties a caller may ask for, with their columns, in output order.
PROPERTIES = {
    "sentimentDetail": SCORES,
    "overallSentiment": ["overallSentiment"],
    "tweetText": ["tweetText"],
    "tweetID": ["tweetID"],
    "followers": ["userFollowers"],
    "userID": ["userID"],
    "date": ["date"],
}


def project_sentiment(scored: DataFrame, properties: Iterable[str], date_format: str = SECOND_FORMAT) -> DataFrame:
    """Flatten scored tweets to the requested properties, always in the fixed order.

    Repeats have no effect and an unknown name raises ``ValueError`` while the
    plan is built, before any row is produced.
    """
    wanted = list(properties)
    unknown = sorted({p for p in wanted if p not in PROPERTIES})
    if unknown:
        raise ValueError(f"unknown sentiment properties: {unknown}; known: {list(PROPERTIES)}")
    cols: list[Column] = []
    for prop, names in PROPERTIES.items():
        if prop not in wanted:
            continue
        if prop == "date":
            cols.append(render(parse_created_at(F.col("created_at")), date_format).alias("date"))
        elif prop == "followers":
            cols.append(F.col("followers_count").cast("bigint").alias("userFollowers"))
        elif prop == "tweetText":
            cols.append(F.col("text").alias("tweetText"))
        elif prop == "tweetID":
            cols.append(F.col("id").alias("tweetID"))
        elif prop == "userID":
            cols.append(F.col("user_id").cast("bigint").alias("userID"))
        else:
            cols.extend(F.col(c) for c in names)
    return scored.select(*cols)


def hourly_label_counts(rows: DataFrame, hour: Column, label_col: str = "overallSentiment") -> DataFrame:
    """``(date, overallSentiment, count)`` per UTC hour, null hours and labels left out."""
    return (
        rows.select(hour.alias("date"), F.col(label_col).alias("overallSentiment"))
        .filter(F.col("date").isNotNull() & F.col("overallSentiment").isNotNull())
        .groupBy("date", "overallSentiment")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def detail_hour(date_col: Column) -> Column:
    """The zero-padded UTC hour of a detail row's ``date``."""
    return render(parse_stored_date(date_col), HOUR_FORMAT)
