"""A supervised match classifier on candidate-pair features (Spark ML logistic regression)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOOL_FEATURES = ["first_equal", "postal_equal", "email_equal"]
DISTANCE_FEATURES = ["last_distance", "street_distance", "city_distance"]


def feature_columns(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric model inputs: each feature's value (0 when missing) plus a missing indicator."""
    cols, names = [], []
    for c in BOOL_FEATURES:
        cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x_{c}"),
                 F.col(c).isNull().cast("double").alias(f"m_{c}")]
        names += [f"x_{c}", f"m_{c}"]
    for c in DISTANCE_FEATURES:
        cols += [F.coalesce(F.log1p(F.col(c)), F.lit(0.0)).alias(f"x_{c}"),
                 F.col(c).isNull().cast("double").alias(f"m_{c}")]
        names += [f"x_{c}", f"m_{c}"]
    return features.select("*", *cols), names


def train(labelled: DataFrame, label_col: str = "label") -> PipelineModel:
    prepared, names = feature_columns(labelled)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="_y", maxIter=30, regParam=1e-4),
    ])
    return pipeline.fit(prepared.withColumn("_y", F.col(label_col).cast("double")))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``score`` (probability of a match) and ``predicted`` (the model's decision)."""
    prepared, _ = feature_columns(features)
    scored = model.transform(prepared)
    return scored.withColumn("score", vector_to_array("probability")[1]).withColumn(
        "predicted", F.col("prediction") == 1.0)


def binary_metrics(scored: DataFrame, label_col: str = "label", pred_col: str = "predicted") -> DataFrame:
    c = scored.agg(F.count_if(F.col(pred_col) & F.col(label_col)).alias("tp"),
                   F.count_if(F.col(pred_col)).alias("pp"), F.count_if(F.col(label_col)).alias("ap"))
    p = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp"))
    r = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap"))
    return c.select(p.alias("precision"), r.alias("recall")).withColumn(
        "f1", F.when((F.col("precision") + F.col("recall")) > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
