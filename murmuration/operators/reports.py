"""Reports over the stored detail and entity tables.

Stored rows keep their posting time as text (``2020-09-13T9:05:02Z``); the
serving views add the parsed ``tweettimestamp`` once and every report reads
through them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.entities import clean_entity
from murmuration.functions.time import epoch_seconds, parse_stored_date
from murmuration.operators.filters import of_entity_type
from murmuration.schemas import SCORES

LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")


def with_timestamp(stored: DataFrame) -> DataFrame:
    """Every stored row unchanged plus ``tweettimestamp`` (null when unreadable)."""
    return stored.withColumn("tweettimestamp", parse_stored_date(F.col("date")))


def with_time_columns(stored: DataFrame) -> DataFrame:
    """Adds ``tweettimestamp``, its UTC date ``tweetDate`` and ``timestampLong`` seconds."""
    viewed = with_timestamp(stored)
    return viewed.withColumn("tweetDate", F.to_date(F.col("tweettimestamp"))).withColumn(
        "timestampLong", epoch_seconds(F.col("tweettimestamp"))
    )


def with_clean_entity(entities: DataFrame) -> DataFrame:
    return entities.withColumn("entityCleaned", clean_entity(F.col("Entity")))


def entity_sentiment_counts(entity_view: DataFrame, entity_type: str = "PERSON") -> DataFrame:
    """Mentions per ``(entityCleaned, overallSentiment, Type, tweetDate)`` for one type.

    ``entitySentimentCount`` counts rows with a label, so a null-label group is 0.
    """
    rows = with_clean_entity(entity_view).withColumn("tweetDate", F.to_date(F.col("tweettimestamp")))
    return (
        rows.filter(of_entity_type(F.col("Type"), entity_type))
        .groupBy("entityCleaned", "overallSentiment", "Type", "tweetDate")
        .agg(F.count("overallSentiment").alias("entitySentimentCount"))
    )


def entity_total_mentions(counts: DataFrame) -> DataFrame:
    """Adds ``totalEntityCount``, the entity's sum over all its days and labels.

    The window runs over aggregated groups (at most days x labels x types per
    entity), so even the most mentioned entity is a small window partition.
    """
    w = Window.partitionBy("entityCleaned")
    return counts.withColumn("totalEntityCount", F.sum("entitySentimentCount").over(w).cast("bigint"))


def top_entity_rows(totals: DataFrame, k: int = 40) -> DataFrame:
    """First ``k`` rows by entity total, then entity, day and label, nulls first."""
    return totals.orderBy(
        F.desc("totalEntityCount"),
        F.asc_nulls_first("entityCleaned"),
        F.asc_nulls_first("tweetDate"),
        F.asc_nulls_first("overallSentiment"),
    ).limit(k)


def rolling_means(rows: DataFrame, t_col: str = "t", window_seconds: int = 3600) -> DataFrame:
    """Adds ``averagePositive/Negative/Mixed/Neutral`` over rows with time in ``[t - w, t]``.

    Instead of one global ordered window (a single task), rows are reduced to
    per-second sums and counts, and each second is copied into its own
    ``w``-second bucket and the next. The last ``w`` seconds before ``t`` are then
    the start of its own bucket up to ``t`` and the end of the bucket before, from
    the same place on. Both are running sums, so each second is added once and
    not once for every later second within reach. The per-second means are
    joined back on ``t``. Null scores are skipped and a mean of no values is null.
    """
    per_second = rows.groupBy(t_col).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in SCORES],
        *[F.count(c).alias(f"_n_{c}") for c in SCORES],
    )
    home = F.floor(F.col(t_col) / window_seconds)
    copies = per_second.withColumn("_home", home).select(
        "*",
        (F.col(t_col) - F.col("_home") * window_seconds).alias("_place"),
        F.explode(F.array(F.col("_home"), F.col("_home") + 1)).alias("_bucket"),
    )
    own = F.col("_home") == F.col("_bucket")
    bucket = Window.partitionBy("_bucket").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    up_to_place, from_place_on = bucket.orderBy("_place"), bucket.orderBy(F.desc("_place"))

    def in_reach(column: str) -> Column:
        same = F.sum(F.when(own, F.col(column))).over(up_to_place)
        before = F.sum(F.when(~own, F.col(column))).over(from_place_on)
        return F.coalesce(same, F.lit(0)) + F.coalesce(before, F.lit(0))

    totals = copies.select(t_col, own.alias("_own"), *[in_reach(f"_{k}_{c}").alias(f"_{k}_{c}") for c in SCORES for k in "sn"])
    averages = totals.filter("_own").select(t_col, *[
        (F.col(f"_s_{c}") / F.when(F.col(f"_n_{c}") > 0, F.col(f"_n_{c}"))).alias(f"average{c}")
        for c in ["Positive", "Negative", "Mixed", "Neutral"]
    ])
    return rows.join(averages, t_col, "left")


def label_counts_and_means(rows: DataFrame, group: Column, name: str) -> DataFrame:
    """Rows, exact-label counts and mean scores per group."""
    return rows.groupBy(group.alias(name)).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("overallSentiment") == lab).alias(lab.lower()) for lab in LABELS],
        *[F.avg(c).alias(f"average{c}") for c in SCORES],
    )


def follower_digits(followers: Column) -> Column:
    """Decimal digits of a follower count (0 has one digit); null stays null."""
    return F.length(F.abs(followers).cast("string")).cast("int")


def entity_sentiment_trend(entity_view: DataFrame, entities: Iterable[str] | None = None) -> DataFrame:
    """Mentions and mean scores per ``(entityCleaned, Type, tweetDate)`` for chosen entities."""
    rows = with_clean_entity(entity_view).withColumn("tweetDate", F.to_date(F.col("tweettimestamp")))
    if entities is not None:
        cleaned = sorted({e.lower()[1:] if e.lower().startswith("#") else e.lower() for e in entities})
        rows = rows.filter(F.col("entityCleaned").isin(cleaned))
    return rows.groupBy("entityCleaned", "Type", "tweetDate").agg(
        F.count(F.lit(1)).alias("mentions"),
        *[F.avg(c).alias(f"average{c}") for c in SCORES],
    )


def daily_sentiment_share(detail_view: DataFrame) -> DataFrame:
    """Each label's count and share of the day's dated, labelled rows."""
    rows = detail_view.select(
        F.to_date(F.col("tweettimestamp")).alias("tweetDate"), "overallSentiment"
    ).filter(F.col("tweetDate").isNotNull() & F.col("overallSentiment").isNotNull())
    counts = rows.groupBy("tweetDate", "overallSentiment").agg(F.count(F.lit(1)).alias("count"))
    day = Window.partitionBy("tweetDate")
    return counts.withColumn("share", (F.col("count") / F.sum("count").over(day)).cast("double"))


def reprocessed_tweets(detail: DataFrame, key: list[str]) -> DataFrame:
    """Tweets stored at more than one key, and whether the copies differ outside the key.

    Each row is reduced to a digest of its non-key values written as JSON
    (nulls equal to nulls, doubles written exactly), so a group carries a
    count and two digests, never the rows themselves.
    """
    values = [c for c in detail.columns if c not in key]
    exact = F.sha2(F.to_json(F.struct(*[F.col(c) for c in values])), 256)
    return (
        detail.filter(F.col("tweetID").isNotNull())
        .select("tweetID", exact.alias("_x"))
        .groupBy("tweetID")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("_x") != F.max("_x")).alias("differing"),
        )
        .filter(F.col("copies") > 1)
        .select("tweetID", "copies", "differing")
    )
