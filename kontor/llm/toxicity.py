"""Toxic documents, found by a subword classifier that is trained on the labelled ones (see ``subword_model``)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.subword_model import Model, score, train

THRESHOLD = 0.3
#: The model is fitted on at most so many labelled documents of each label, and so many different words of each document.
SAMPLE_DOCUMENTS = {1: 1_500, 0: 3_000}
SAMPLE_WORDS = 3_000


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _sampled_words(text: Column) -> Column:
    """Different words of a text, at most ``SAMPLE_WORDS``, drawn evenly from the whole text."""
    words = F.transform(F.array_distinct(F.split(F.lower(text), r"\s+")), lambda w: F.struct(F.xxhash64(w).alias("hash"), w.alias("word")))
    return F.array_join(F.transform(F.slice(F.array_sort(words), 1, SAMPLE_WORDS), lambda w: w["word"]), " ")


def train_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on a bounded sample of the documents with a label.

    Of rows with one id, one counts: the smallest text, toxic if any label says so.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = docs.select("doc_id").distinct().join(known, "doc_id")
    chosen = None
    for label, n in SAMPLE_DOCUMENTS.items():
        part = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    texts = texts.select("doc_id", "toxic", _sampled_words(F.col("text")).alias("text"))
    rows = sorted(texts.collect(), key=lambda r: r["doc_id"])  # as many as the sample
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], dtype=np.int64))


def with_score(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """``docs`` with all columns and the toxicity of each whole text, from 0 to 1, in column ``name``.

    Null and empty texts get the score of a text without any telling word.
    """
    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(score(model, texts.tolist()))

    return docs.withColumn(name, toxicity("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; all of them if the labels teach nothing."""
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return with_score(docs, train_model(docs, labels), name).filter(F.col(name) < threshold).drop(name)


def score_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels of those that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = with_score(docs, train_model(docs, read_table(spark, base_dir, "labels")), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
