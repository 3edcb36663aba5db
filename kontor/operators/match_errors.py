"""Why entity resolution joined or separated the wrong records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators.pairs import block_pairs
from kontor.operators.resolution import ID_COLS, PAIR_KEY, block_candidates, representative_keys
from kontor.storage import saved

COMPARED_KEYS = ["city_key", "date_of_birth", "first_key", "last_key", "postal_code", "street_key"]


def _pairs_within(records: DataFrame, group: str) -> DataFrame:
    """All pairs of records with the same ``group``."""
    pairs = block_pairs(records.select(*ID_COLS, group).distinct(), [group], ID_COLS)
    return pairs.select(F.col("l_source").alias("left_source"), F.col("l_customer_id").alias("left_id"),
                        F.col("r_source").alias("right_source"), F.col("r_customer_id").alias("right_id"))


def _candidates_among(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """The candidate pairs of the records in ``pairs``.  All candidates would grow with the square of the population."""
    sides = [pairs.select(F.col(f"{side}_source").alias("source"), F.col(f"{side}_id").alias("customer_id")) for side in ("left", "right")]
    return block_candidates(keys.join(sides[0].unionByName(sides[1]), ID_COLS, "left_semi")).select(*PAIR_KEY)


def explain_match_errors(entities: DataFrame, truth: DataFrame, edges: DataFrame, keys: DataFrame) -> DataFrame:
    """``left_*, right_*, error, cause, differing`` for each pair on which ``entities`` and ``truth`` disagree.

    A ``missed`` pair is one person in truth: a record is unknown (``no_record``), the two were never compared
    (``not_blocked``) or were found to differ (``rejected``).  A ``false`` pair is two people: the two were found to match
    (``linked``), or only through others (``chained``).  ``differing`` names the match keys that both have and that differ.
    """
    real, predicted = _pairs_within(truth, "master_id"), _pairs_within(entities, "entity_id")
    wrong = (real.join(predicted, PAIR_KEY, "left_anti").withColumn("error", F.lit("missed"))
             .unionByName(predicted.join(real, PAIR_KEY, "left_anti").withColumn("error", F.lit("false"))))
    wrong = saved(wrong, "wrong-pairs")
    candidates = _candidates_among(wrong.filter("error = 'missed'"), keys)
    records = representative_keys(keys)
    for side in ("left", "right"):
        own = records.select(F.col("source").alias(f"{side}_source"), F.col("customer_id").alias(f"{side}_id"),
                             F.struct(*COMPARED_KEYS).alias(f"_{side}"))
        wrong = wrong.join(own, [f"{side}_source", f"{side}_id"], "left")
    wrong = (wrong.join(candidates.withColumn("_compared", F.lit(True)), PAIR_KEY, "left")
             .join(edges.select(*PAIR_KEY).distinct().withColumn("_linked", F.lit(True)), PAIR_KEY, "left"))
    cause = (F.when(F.col("error") == "false", F.when(F.col("_linked"), "linked").otherwise("chained"))
             .when(F.col("_left").isNull() | F.col("_right").isNull(), "no_record")
             .when(F.col("_compared"), "rejected").otherwise("not_blocked"))
    differing = F.array_compact(F.array(*[F.when(F.col(f"_left.{k}") != F.col(f"_right.{k}"), F.lit(k)) for k in COMPARED_KEYS]))
    return wrong.select(*PAIR_KEY, "error", cause.alias("cause"), differing.alias("differing"))
