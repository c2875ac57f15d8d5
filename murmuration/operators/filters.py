"""Admission, audience and sampling filters over decoded tweets.

The predicates are plain comparisons, null where an input is null, so a filter
drops such rows and Parquet scans can take the comparison as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import tokenize

DEFAULT_TERMS = ("coronavirus",)
DEFAULT_LANGUAGES = ("en",)


def require_int(name: str, value: object, minimum: int | None = None) -> int:
    """Reject non-integer (including boolean) parameters before a job starts."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"{name} must be an integer, not {value!r}")
    if minimum is not None and value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {value}")
    return value


def tracked(lang: Column, text: Column, terms: Iterable[str] = DEFAULT_TERMS,
            languages: Iterable[str] = DEFAULT_LANGUAGES) -> Column:
    """True for a tweet in a tracked language whose tokens include a tracked term.

    Languages match exactly (case-sensitive, null never matches); terms are
    lower-cased and compared with whole tokens, so ``#Coronavirus`` matches and
    ``coronaviruses`` does not.
    """
    terms = sorted({t.lower() for t in terms})
    languages = list(languages)
    if not terms or not languages:
        return F.lit(False)
    term_array = F.array(*[F.lit(t) for t in terms])
    has_term = F.arrays_overlap(tokenize(text), term_array)
    return lang.isin(*languages) & has_term


def more_followers_than(followers: Column, min_followers: int = 1000) -> Column:
    """Strictly more followers than the limit; a null count never passes."""
    require_int("min_followers", min_followers)
    return followers > F.lit(min_followers)


def sampled(tweet_id: Column, n: int = 1000, seed: int = 42) -> Column:
    """Keep about one tweet in ``n`` by a seeded hash of its id.

    The first eight hex digits of ``md5('<seed>:<id>')``, read as an unsigned
    number, must be divisible by ``n``. The choice depends only on seed, n and
    id, so retries, reruns and repartitioning keep the same tweets.
    """
    require_int("N", n, minimum=1)
    require_int("seed", seed)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), tweet_id.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return tweet_id.isNotNull() & (bucket % F.lit(n) == 0)


def of_entity_type(type_col: Column, entity_type: str = "PERSON") -> Column:
    """Exact, case-sensitive type match; a null type never matches."""
    return type_col == F.lit(entity_type)


def filter_min_followers(tweets: DataFrame, min_followers: int = 1000,
                         followers_col: str = "followers_count") -> DataFrame:
    return tweets.filter(more_followers_than(F.col(followers_col), min_followers))


def sample_one_in_n(tweets: DataFrame, n: int = 1000, seed: int = 42, id_col: str = "id") -> DataFrame:
    return tweets.filter(sampled(F.col(id_col), n, seed))
