"""Telling wanted from unwanted web pages by their addresses alone, with built-in functions and Spark's logistic regression.

An address is cut into host and path, and both into overlapping runs of characters.  A logistic regression over the hashed
runs learns from a small table of labelled addresses, so unknown hosts are judged by the parts that they share with known
ones.  Rules for hosts and paths that are given by hand come first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16
REGULARISATION = 0.01


class Rule(NamedTuple):
    """What happens to the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none or the address is null."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The host, with A to Z in lower case, and whatever else stands before the path."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def with_features(pages: DataFrame, url: Column) -> DataFrame:
    """Add ``_grams``: all runs of characters of host and path, told apart by a prefix.

    The host stands between marks, so that runs at the start and the end of its names are runs of their own.
    """
    def grams(text: Column, prefix: str) -> Column:
        runs = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAM_SIZES]
        return F.transform(F.concat(*runs), lambda g: F.concat(F.lit(prefix), g))

    host = F.concat(F.lit("."), url_host(url), F.lit("."))
    return pages.withColumn("_grams", F.concat(grams(host, "h"), grams(url_path(url), "p")))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """A model of the addresses in ``labelled`` (``url``, ``unwanted`` 0 or 1); rows without a label are left out."""
    rows = with_features(labelled.filter(F.col("unwanted").isNotNull()), F.col("url"))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="_features", labelCol="unwanted", probabilityCol="_probability",
                                    rawPredictionCol="_raw", predictionCol="_prediction", regParam=REGULARISATION)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``text, verdict`` of the longest rule that fits, else null.  Rules are part of the plan: have hundreds at most."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(r.host + r.path).alias("text"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<text: string, verdict: string>")


def judge_pages(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, unwanted`` for each row of ``pages`` (``page_id, url``).

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, else ``block`` from a probability
    ``unwanted`` of ``threshold`` on.  Addresses that are null or have no ``://`` have an empty host and path, and get the
    probability of an address about which nothing is known.
    """
    url = F.col("url")
    rows = with_features(pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url), url)
    scored = train_url_model(labelled).transform(rows.drop("url"))
    scored = scored.withColumn("unwanted", vector_to_array("_probability")[1])
    scored = scored.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    learnt = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("_rule.text").alias("rule"),
                         F.coalesce("_rule.verdict", learnt).alias("verdict"), "unwanted")
