"""Grouping entity spellings that name the same thing.

A spelling is cleaned (lower case, one leading ``#`` or ``@`` and one trailing
possessive dropped, trimmed), split into words at runs of spaces, and keyed by
its words joined without spaces. Spellings link when their keys are equal or
when one's words are a proper ending of the other's (``quince`` and ``marlow
quince``). Groups are the connected components of the links, found by
label propagation over keys: every key takes the smallest label among its
neighbours until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.session import checkpoint_root


def cleaned_spellings(entities: DataFrame) -> DataFrame:
    """``Entity, words (space-joined), key`` per distinct non-empty spelling."""
    lowered = F.lower(F.col("Entity"))
    no_prefix = F.regexp_replace(lowered, "^[#@]", "")
    no_possessive = F.regexp_replace(no_prefix, "(’s|'s)$", "")
    words = F.split(F.trim(no_possessive), " +")
    return (
        entities.select("Entity").filter(F.col("Entity").isNotNull()).distinct()
        .select("Entity", words.alias("_words"))
        .select("Entity", F.array_join("_words", " ").alias("words"), F.array_join("_words", "").alias("key"),
                "_words")
        .filter(F.col("key") != "")
    )


def _suffix_links(spellings: DataFrame) -> DataFrame:
    """``(a, b)`` key pairs where a spelling's words are a proper ending of another's."""
    endings = spellings.select(
        F.col("key").alias("long_key"),
        F.explode(
            F.transform(
                F.sequence(F.lit(2), F.greatest(F.size("_words"), F.lit(2))),
                lambda i: F.array_join(F.slice("_words", i, 1 << 20), " "),
            )
        ).alias("ending"),
        F.size("_words").alias("n"),
    ).filter((F.col("n") > 1) & (F.col("ending") != ""))
    shorts = spellings.select(F.col("words").alias("ending"), F.col("key").alias("short_key")).distinct()
    return endings.join(shorts, "ending").select(F.col("long_key").alias("a"), F.col("short_key").alias("b"))


def connected_keys(keys: DataFrame, links: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``key, group_id``: the smallest key of each connected component.

    Each round joins labels along both directions of every link and keeps the
    minimum; rounds stop when no label changes. The labels are checkpointed
    each round to keep the plan short.
    """
    if checkpoint:
        checkpoint_root(links.sparkSession)
    edges = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter(
        F.col("a") != F.col("b")
    ).distinct()
    labels = keys.select("key", F.col("key").alias("label")).distinct()
    while True:
        offered = edges.join(labels.withColumnRenamed("key", "b").withColumnRenamed("label", "offer"), "b").select(
            F.col("a").alias("key"), "offer"
        )
        best = offered.groupBy("key").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "key", "left").select(
            "key", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("_changed"),
        )
        updated = updated.checkpoint() if checkpoint else updated.cache()
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def variant_groups(entities: DataFrame) -> DataFrame:
    """``Entity, group_id, group_size`` for every spelling of the given entity rows."""
    spellings = cleaned_spellings(entities)
    groups = connected_keys(spellings.select("key"), _suffix_links(spellings))
    labelled = spellings.join(groups, "key")
    sizes = labelled.groupBy("group_id").agg(F.countDistinct("Entity").alias("group_size"))
    return labelled.join(sizes, "group_id").select("Entity", "group_id", F.col("group_size").cast("bigint"))
