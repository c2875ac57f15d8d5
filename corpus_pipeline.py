"""The corpus pipeline: raw documents in, a clean and weighted training corpus out.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet and reads it back as the next one's documents, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import decontamination, language, mixing, near_duplicates, secrets
from murmuration.llm.workspace import stored


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; other languages, letter junk and texts without a letter go."""
    model = language.recognise_on_documents(spark, docs)
    return language.predict(spark, docs, model).where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies (shingles of five words, similarity 0.8)."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the rate at which to sample each, so that domains meet their target shares."""
    labelled = spark.read.parquet(f"{tables_dir}/labels.parquet").selectExpr("doc_id", mixing.LABEL_DOMAIN)
    return mixing.with_rates(docs, labelled, mixing.TARGETS)


STAGES = [
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
