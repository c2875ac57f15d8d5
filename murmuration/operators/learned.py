"""Sentiment labels learned from the hosted service's stored results.

The sentiment classifier is a Spark ML pipeline: the text's lexicon hit
counts and hashed TF-IDF of its tokens feed a multinomial logistic
regression. Training, evaluation and labelling are distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import tokenize

LABELS = ["NEUTRAL", "POSITIVE", "NEGATIVE", "MIXED"]


def text_features(rows: DataFrame, positive: list[str], negative: list[str]) -> DataFrame:
    """Adds ``tokens`` and the lexicon hit counts ``pos_hits`` and ``neg_hits``."""
    tokens = tokenize(F.col("text"))
    with_tokens = rows.withColumn("tokens", F.coalesce(tokens, F.array().cast("array<string>")))
    return with_tokens.withColumn(
        "pos_hits", F.size(F.filter("tokens", lambda t: t.isin(*positive))).cast("double") if positive else F.lit(0.0)
    ).withColumn(
        "neg_hits", F.size(F.filter("tokens", lambda t: t.isin(*negative))).cast("double") if negative else F.lit(0.0)
    )


def sentiment_pipeline(num_features: int = 1 << 16, reg: float = 0.02) -> Pipeline:
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc",
                            handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1)
    assemble = VectorAssembler(inputCols=["pos_hits", "neg_hits", "tfidf"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                            maxIter=200, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, tf, idf, assemble, lr])


def label_names(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predictedSentiment`` to featurized rows."""
    names = label_names(model)
    scored = model.transform(rows.withColumn("label", F.lit(names[0])))
    to_name = IndexToString(inputCol="prediction", outputCol="predictedSentiment", labels=names)
    return to_name.transform(scored)
