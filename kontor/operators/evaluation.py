"""Scoring predicted matches against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(n: F.Column) -> F.Column:
    return (n.cast("bigint") * (n.cast("bigint") - 1) / 2).cast("bigint")


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def _f1() -> F.Column:
    p, r = F.col("precision"), F.col("recall")
    return F.when((p + r) > 0, 2 * p * r / (p + r)).cast("double")


def evaluate_matches(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Pairwise precision, recall and F1 of predicted entities against true persons.

    ``predicted``: (source, customer_id, entity_id); ``truth``: (source, customer_id, master_id).  Pair
    counts come from group sizes (n(n-1)/2 per group) of the entity, person and entity-person
    contingency groups, so no pair is ever materialised.  An identifier missing on one side is a
    singleton there.
    """
    ids = ["source", "customer_id"]
    p = predicted.select(*ids, "entity_id").distinct()
    t = truth.select(*ids, "master_id").distinct()
    both = p.join(t, ids, "full_outer").select(
        *ids,
        F.coalesce("entity_id", F.concat(F.lit("\u0000p:"), "source", F.lit(":"), "customer_id")).alias("e"),
        F.coalesce("master_id", F.concat(F.lit("\u0000t:"), "source", F.lit(":"), "customer_id")).alias("m"))
    cells = both.groupBy("e", "m").agg(F.count(F.lit(1)).alias("n"))
    contributions = (cells.select(F.lit("correct").alias("kind"), "n")
                     .unionByName(cells.groupBy("e").agg(F.sum("n").alias("n")).select(F.lit("pred").alias("kind"), "n"))
                     .unionByName(cells.groupBy("m").agg(F.sum("n").alias("n")).select(F.lit("true").alias("kind"), "n")))
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, _pairs(F.col("n")))), F.lit(0)).cast("bigint")
    out = contributions.agg(total("true").alias("true_pairs"), total("pred").alias("predicted_pairs"),
                            total("correct").alias("correct_pairs"))
    out = out.withColumn("precision", _ratio("correct_pairs", "predicted_pairs")).withColumn(
        "recall", _ratio("correct_pairs", "true_pairs"))
    return out.withColumn("f1", _f1())


def evaluate_schema_matches(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Per concept and overall: true, predicted and correct (table, column, concept) triples and ratios."""
    key = ["table_name", "column_name", "concept"]
    p = predicted.select(*key).distinct().withColumn("_p", F.lit(1))
    t = truth.select(*key).distinct().withColumn("_t", F.lit(1))
    both = p.join(t, key, "full_outer")
    aggs = [F.count_if(F.col("_t").isNotNull()).alias("n_true"), F.count_if(F.col("_p").isNotNull()).alias("n_predicted"),
            F.count_if(F.col("_p").isNotNull() & F.col("_t").isNotNull()).alias("n_correct")]
    per = both.groupBy("concept").agg(*aggs)
    total = both.agg(*aggs).select(F.lit("all").alias("concept"), "n_true", "n_predicted", "n_correct")
    out = per.unionByName(total).select("concept", *[F.col(c).cast("bigint") for c in ["n_true", "n_predicted", "n_correct"]])
    out = out.withColumn("precision", _ratio("n_correct", "n_predicted")).withColumn(
        "recall", _ratio("n_correct", "n_true"))
    return out.withColumn("f1", _f1())
