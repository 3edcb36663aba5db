"""Entity resolution: blocking, pair features, match decisions, connected components.

Records are identified by ``(source, customer_id)``; the comparison keys come from
``cleaning.match_keys``.  Ground-truth labels never feed any decision here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators.pairs import DEFAULT_MAX_BLOCK, block_pairs
from kontor.operators.repeats import split_by_repeats

PAIR_KEY = ["left_source", "left_id", "right_source", "right_id"]
ID_COLS = ["source", "customer_id"]


def _rows_to_pair(keys: DataFrame, repeated: DataFrame | None) -> DataFrame:
    """The distinct rows of ``keys`` with a birth date, their ``name`` block, and the keys ``_<key>`` that their record is compared by.

    Those are the keys of its greatest row, as in ``representative_keys``.
    """
    rest = [c for c in keys.columns if c not in ID_COLS]
    name = F.when((F.col("first_key") != "") & (F.col("last_key") != ""), F.struct("first_key", F.substring("last_key", 1, 1)))
    once, several = split_by_repeats(keys, ID_COLS, repeated)
    greatest = F.max(F.struct(*rest)).over(Window.partitionBy("customer_id", "source"))
    rows = (once.withColumn("_greatest", F.struct(*rest))
            .unionByName(several.repartition(*ID_COLS).distinct().withColumn("_greatest", greatest))
            .filter(F.col("date_of_birth").isNotNull()))
    return rows.select(*ID_COLS, "date_of_birth", "postal_code", name.alias("name"), *[F.col(f"_greatest.{c}").alias(f"_{c}") for c in rest])


def compared_candidates(keys: DataFrame, agree: list[str], max_block: int = DEFAULT_MAX_BLOCK,
                        repeated: DataFrame | None = None) -> DataFrame:
    """The pairs of ``block_candidates`` that agree, with the keys by which they are compared as ``l_<key>`` and ``r_<key>``.

    The keys travel with the records, so no pair has to look them up.  A pair comes once for each combination of spellings that
    makes it a candidate.  ``repeated`` names the records with several rows, if they are known already.
    """
    rows = _rows_to_pair(keys, repeated)
    compared = [c for c in rows.columns if c.startswith("_")]
    block = {f"same_{c}": F.col(f"_{c}") for c in agree}
    pairs = block_pairs(rows.withColumns(block), ["date_of_birth", *block], ID_COLS, ["postal_code", "name", *compared], max_block)
    same = {flag: F.coalesce(F.col(f"l_{c}") == F.col(f"r_{c}"), F.lit(False)).alias(flag)
            for flag, c in (("by_postal", "postal_code"), ("by_name", "name"))}
    return pairs.select(F.col("l_source").alias("left_source"), F.col("l_customer_id").alias("left_id"),
                        F.col("r_source").alias("right_source"), F.col("r_customer_id").alias("right_id"), *same.values(),
                        *[F.col(f"{side}_{c}").alias(f"{side}{c}") for side in "lr" for c in compared]).filter("by_postal OR by_name")


def _pairs_with_flag(records: DataFrame, key_cols: list[str], flag: str, max_block: int) -> DataFrame:
    p = block_pairs(records.select(*ID_COLS, *key_cols).distinct(), key_cols, ID_COLS, max_block=max_block)
    return p.select(F.col("l_source").alias("left_source"), F.col("l_customer_id").alias("left_id"),
                    F.col("r_source").alias("right_source"), F.col("r_customer_id").alias("right_id"),
                    F.lit(flag == "by_postal").alias("by_postal"), F.lit(flag == "by_name").alias("by_name"))


def block_candidates(keys: DataFrame, max_block: int = DEFAULT_MAX_BLOCK, agree: list[str] | None = None) -> DataFrame:
    """Candidate pairs sharing a birth date plus a postal code, or a first name and last-name initial.

    Every qualifying pair appears once with both rule flags; large blocks are tiled, never capped.  ``agree`` names keys that
    a later decision needs to be equal, as ``pair_features`` compares them: then only such pairs are brought together.  Pairs
    that share birth date and name alone grow with the square of the population.
    """
    if agree:
        return (compared_candidates(keys, agree, max_block).groupBy(*PAIR_KEY)
                .agg(F.bool_or("by_postal").alias("by_postal"), F.bool_or("by_name").alias("by_name")))
    base = keys.filter(F.col("date_of_birth").isNotNull())
    by_postal = base.select(*ID_COLS, "date_of_birth", "postal_code")
    by_name = (base.filter((F.col("first_key") != "") & (F.col("last_key") != ""))
               .select(*ID_COLS, "date_of_birth", "first_key", F.substring("last_key", 1, 1).alias("last_initial")))
    pairs = (_pairs_with_flag(by_postal, ["date_of_birth", "postal_code"], "by_postal", max_block)
             .unionByName(_pairs_with_flag(by_name, ["date_of_birth", "first_key", "last_initial"], "by_name",
                                           max_block)))
    return pairs.groupBy(*PAIR_KEY).agg(F.bool_or("by_postal").alias("by_postal"),
                                        F.bool_or("by_name").alias("by_name"))


def representative_keys(keys: DataFrame) -> DataFrame:
    """One key row per identifier: the greatest row in column order when an identifier has several."""
    rest = [c for c in keys.columns if c not in ID_COLS]
    return (keys.groupBy("customer_id", "source").agg(F.max(F.struct(*rest)).alias("_r"))
            .select(*ID_COLS, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def _with_both_keys(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """``pairs`` with their records' compared keys ``l_<key>`` and ``r_<key>``."""
    reps = representative_keys(keys)
    cols = [c for c in reps.columns if c not in ID_COLS]
    left = reps.select(F.col("source").alias("left_source"), F.col("customer_id").alias("left_id"),
                       *[F.col(c).alias(f"l_{c}") for c in cols])
    right = reps.select(F.col("source").alias("right_source"), F.col("customer_id").alias("right_id"),
                        *[F.col(c).alias(f"r_{c}") for c in cols])
    return (pairs.select(*PAIR_KEY).join(left, ["left_source", "left_id"])
            .join(right, ["right_source", "right_id"]))


def pair_features(pairs: DataFrame, keys_with_email: DataFrame) -> DataFrame:
    """Null-aware similarities per candidate pair; a feature is NULL when either side lacks the field.

    Pairs that come with their records' keys, as from ``compared_candidates``, are compared as they are.
    """
    joined = pairs if "l_email" in pairs.columns else _with_both_keys(pairs, keys_with_email)
    email = lambda side: F.lower(F.trim(F.col(f"{side}_email")))
    return joined.select(
        *PAIR_KEY,
        (F.col("l_first_key") == F.col("r_first_key")).alias("first_equal"),
        (F.col("l_postal_code") == F.col("r_postal_code")).alias("postal_equal"),
        (email("l") == email("r")).alias("email_equal"),
        F.levenshtein("l_last_key", "r_last_key").cast("int").alias("last_distance"),
        F.levenshtein("l_street_key", "r_street_key").cast("int").alias("street_distance"),
        F.levenshtein("l_city_key", "r_city_key").cast("int").alias("city_distance"))


def match_rule(features: DataFrame) -> F.Column:
    """Unsupervised decision: names agree (first name equal, last name within two edits) and at least one
    place or contact field agrees; a missing field is neither evidence for nor against."""
    last_close = F.col("last_distance") <= 2
    first_ok = F.coalesce(F.col("first_equal"), F.lit(False))
    place = (F.coalesce(F.col("postal_equal"), F.lit(False))
             | F.coalesce(F.col("city_distance") <= 1, F.lit(False))
             | F.coalesce(F.col("street_distance") <= 2, F.lit(False))
             | F.coalesce(F.col("email_equal"), F.lit(False)))
    return F.coalesce(last_close & first_ok & place, F.lit(False))


#: Keys that are equal in every pair that ``match_rule`` accepts.
MATCH_KEYS = ["first_key"]


def classify_pairs(features: DataFrame) -> DataFrame:
    return features.select(*PAIR_KEY, match_rule(features).alias("is_match"))


#: Keys that are equal in every pair that ``cluster_edges_rule`` keeps.
CLUSTER_KEYS = ["postal_code", "first_key"]


def cluster_edges_rule(features: DataFrame) -> DataFrame:
    """The fixed edge rule for clustering: same postal code, same first name, last name within two edits."""
    cond = (F.col("postal_equal") & F.col("first_equal") & (F.col("last_distance") <= 2))
    return features.filter(F.coalesce(cond, F.lit(False))).select(*PAIR_KEY)


def node_id(source: F.Column, customer_id: F.Column) -> F.Column:
    return F.concat(source, F.lit(":"), customer_id)
