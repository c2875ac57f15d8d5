"""Mixing a corpus to target token shares by soft domain membership, in DataFrame expressions only.

1. A naive Bayes classifier over hashed words, learned from a labelled table,
   gives every document a posterior for each domain.
2. A document's rate says how often to sample it. The expected tokens of a
   domain are the sum over documents of rate * tokens * posterior. Starting from
   rate 1 everywhere, gradient steps of the least-squares distance to the target
   totals move the rates, which are projected to zero or more. Each step is one
   aggregation over a narrow table; only sums by domain reach the driver.

All steps move a document's rate along its own posterior, so the rates are
``max(0, 1 - posterior . steps)``: the gradients add up in one small vector and
the projection is applied to their sum. Among all rates that meet the targets
these change the corpus least.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.workspace import document_key, stored

WORD_BUCKETS = 1 << 14
TEMPERATURE = 4.0
MOST_STEPS = 40
TOLERANCE = 1e-6


def _words(text: str) -> Column:
    """All words of a text, in lower case; null for a null text."""
    return F.array_remove(F.split(F.lower(text), r"[\t-\r ]+"), "")


def _bucket(word: Column) -> Column:
    """The word's bucket in two bytes; null for no word."""
    return F.when(word.isNotNull(), F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("short"))


def learn_domains(docs: DataFrame, labelled: DataFrame, text: str = "text", doc_id: str = "doc_id") -> tuple[list[str], list[float], DataFrame]:
    """Domain names, log priors, and a table of each word bucket's log probability by domain.

    ``labelled`` has ``doc_id`` and ``domain``; rows with a null in either are
    left out and a document with several domains counts for each.
    """
    known = labelled.select(F.col("doc_id").alias("__id"), "domain").dropna().distinct()
    # Labels grow with the corpus, so both sides are shuffled, and documents move as buckets instead of text.
    rows = docs.select(F.col(doc_id).alias("__id"), F.transform(_words(text), _bucket).alias("buckets")).join(known.hint("merge"), "__id")
    # A plain explode would first filter documents by their number of words, and so hash every text twice.
    words = rows.select("domain", F.explode_outer("buckets").alias("bucket"))
    counts = stored(words.groupBy("domain", "bucket").agg(F.count("*").alias("n")), "domain-words")
    sizes = {r.domain: r.n for r in known.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains = sorted(sizes)
    if not domains:
        return [], [], docs.sparkSession.createDataFrame([], "bucket int")
    total = sum(sizes.values())
    priors = [float(np.log(sizes[d] / total)) for d in domains]
    by_domain = counts.where("bucket IS NOT NULL")
    sums = {r.domain: r.n for r in by_domain.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    every = docs.sparkSession.range(WORD_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    named = [F.sum(F.when(F.col("domain") == d, F.col("n"))).alias(f"w{i}") for i, d in enumerate(domains)]
    wide = every.join(by_domain.groupBy("bucket").agg(*named), "bucket", "left")
    logs = [F.log((F.coalesce(f"w{i}", F.lit(0)) + 0.5) / (sums.get(d, 0) + 0.5 * WORD_BUCKETS)).alias(f"w{i}") for i, d in enumerate(domains)]
    return domains, priors, stored(wide.select("bucket", *logs), "domain-model")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, text: str = "text", doc_id: str = "doc_id") -> tuple[list[str], DataFrame]:
    """Domain names, and (key, id, tokens, posteriors) with one row per document.

    Rows that repeat an id are one document holding all their words. A document
    without words has the domains' prior shares.
    """
    domains, priors, model = learn_domains(docs, labelled, text, doc_id)
    key = document_key(F.col(doc_id), F.col(text)).alias("key")
    words = docs.select(key, F.col(doc_id).cast("long").alias("id"), F.explode_outer(_words(text)).alias("word"))
    # The model has a fixed number of rows, whatever the corpus.
    scored = words.select("key", "id", _bucket(F.col("word")).alias("bucket")).join(F.broadcast(model), "bucket", "left").groupBy("key").agg(
        F.first("id").alias("id"), F.count("bucket").alias("tokens"), *[F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"w{i}") for i in range(len(domains))]
    )
    logits = [F.col(f"w{i}") / TEMPERATURE + prior for i, prior in enumerate(priors)]
    if not domains:
        return domains, scored.select("key", "id", "tokens", F.array().cast("array<double>").alias("posteriors"))
    top = F.greatest(*logits) if len(logits) > 1 else logits[0]
    odds = scored.select("key", "id", "tokens", F.array(*[F.exp(x - top) for x in logits]).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return domains, odds.select("key", "id", "tokens", F.transform("odds", lambda x: x / total).alias("posteriors"))


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """``members`` with a ``rate`` of zero or more, such that expected domain tokens meet the targets.

    ``targets`` are shares of all tokens, in the order of ``posteriors``. A domain
    that no document belongs to cannot be met; its target is then missed and the
    others still hold. Without tokens or domains all rates are 1.
    """
    k = len(targets)
    share = [F.col("posteriors")[i] for i in range(k)]
    steps = np.zeros(k)

    def rate() -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((share[i] * float(steps[i]) for i in range(k)), F.lit(0.0)))

    total = members.agg(F.sum("tokens").alias("n")).first().n or 0
    if not (total and k):
        return members.withColumn("rate", F.lit(1.0))
    best, least = steps.copy(), np.inf
    for _ in range(MOST_STEPS):
        now = rate()
        reached = [F.sum(now * F.col("tokens") * share[i]).alias(f"t{i}") for i in range(k)]
        moved = F.col("tokens") * (now > 0).cast("int")
        curved = [F.sum(moved * share[i] * share[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
        sums = members.agg(*reached, *curved).first()
        gap = np.array([sums[f"t{i}"] / total - targets[i] for i in range(k)])
        error = float(np.abs(gap).max())
        if error < least:
            best, least = steps.copy(), error
        if error < TOLERANCE:
            break
        # The gradient, scaled by the curvature over the documents that can still move.
        curvature = np.array([[sums[f"c{min(i, j)}_{max(i, j)}"] / total for j in range(k)] for i in range(k)])
        steps = steps + np.linalg.pinv(curvature, rcond=1e-9) @ gap
    steps = best
    return members.withColumn("rate", rate())


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text: str = "text", doc_id: str = "doc_id") -> tuple[list[str], DataFrame]:
    """Domain names, and (key, id, tokens, posteriors, rate) for every document.

    ``targets`` gives the wanted share of tokens by domain. Domains without a
    target get 0; shares are scaled to add up to 1.
    """
    domains, members = domain_posteriors(docs, labelled, text, doc_id)
    wanted = [max(0.0, float(targets.get(d, 0.0))) for d in domains]
    total = sum(wanted)
    return domains, fit_rates(stored(members, "memberships"), [w / total for w in wanted] if total else [])


# Documents judged toxic, otherwise poor, otherwise sound, and the wanted share of each in the mix.
LABEL_DOMAIN = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'poor' WHEN quality = 1 THEN 'sound' END AS domain"
TARGETS = {"sound": 0.93, "poor": 0.05, "toxic": 0.02}


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, domain posteriors and sampling rate of every document, mixed to the target shares."""
    labelled = spark.read.parquet(f"{tables_dir}/labels.parquet").selectExpr("doc_id", LABEL_DOMAIN)
    domains, mixed = mix_to_targets(spark.read.parquet(f"{tables_dir}/documents.parquet"), labelled, TARGETS)
    return mixed.select(F.col("id").alias("doc_id"), "tokens", *[F.col("posteriors")[i].alias(f"p_{d}") for i, d in enumerate(domains)], "rate")


def with_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All documents with all their columns and their sampling ``rate``."""
    _, mixed = mix_to_targets(docs, labelled, targets, text, doc_id)
    rates = stored(mixed.select(F.col("key").alias("__key"), F.col("rate").alias("__rate")), "rates")
    keyed = docs.drop("rate").withColumn("__key", document_key(F.col(doc_id), F.col(text)))
    return keyed.join(rates, "__key").withColumnRenamed("__rate", "rate").drop("__key")
