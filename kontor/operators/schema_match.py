"""Schema matching: which raw columns of different sources carry the same concept.

Each column is described by its set of value tokens (values folded to lower case, dates and amounts
rewritten to one spelling, then split into words), its detected type and its name.  A column pair scores by
token-set Jaccard, name similarity and type agreement.  Each column's tokens are kept as a Theta sketch of bounded size, which
partitions build on their own and merge, so no token is shuffled; up to ``2 ** SKETCH_BITS`` distinct tokens, the similarity is
exact.  One column may hold several concepts (a full address, a full name), which token overlap captures: ``Adresse`` shares
tokens with ``plz``, ``ort`` and ``strasse``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.amounts import parse_amount_de
from kontor.functions.dates import parse_date_dmy, parse_date_iso
from kontor.operators.profiling import profile_table

WEIGHTS = {"tokens": 0.6, "name": 0.25, "type": 0.15}
SKETCH_BITS = 14


def _canonical_value(v: F.Column) -> F.Column:
    as_date = F.coalesce(parse_date_dmy(F.trim(v), "null"), parse_date_iso(F.trim(v), "null"))
    as_amount = F.coalesce(parse_amount_de(v),
                           F.when(F.trim(v).rlike(r"^-?[0-9]+\.[0-9]+$"), F.trim(v).try_cast("decimal(18,2)")))
    return F.coalesce(as_date.cast("string"), as_amount.cast("string"), F.lower(F.trim(v)))


def column_tokens(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, token) of each word in each column of ``df``."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns
    ])).alias("e")).select("e.*")
    tokens = cells.select("column_name", F.explode(F.split(_canonical_value(F.col("value")), r"[\s,;]+")).alias("token"))
    return tokens.filter(F.length("token") > 0).select(F.lit(table).alias("table_name"), "column_name", "token")


def _name_key(c: F.Column) -> F.Column:
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def match_schemas(tables: dict[str, DataFrame], pairs: list[tuple[str, str]]) -> DataFrame:
    """Score and rank column pairs for each (left table, right table) in ``pairs``.

    Output: left_table, left_column, right_table, right_column, token_jaccard, name_similarity, type_match,
    score, rank (1 = best left column for each right column).
    """
    used = sorted({t for p in pairs for t in p})
    sketches = reduce(DataFrame.unionByName, [
        column_tokens(tables[t], t).groupBy("table_name", "column_name").agg(F.theta_sketch_agg("token", SKETCH_BITS).alias("tokens"))
        for t in used])
    types = reduce(DataFrame.unionByName, [profile_table(tables[t], t) for t in used]).select(
        "table_name", "column_name", "detected_type")
    pair_df = tables[used[0]].sparkSession.createDataFrame(pairs, "left_table string, right_table string")
    cols = types.join(sketches, ["table_name", "column_name"])
    side = lambda name: cols.toDF(f"{name}_table", f"{name}_column", f"{name}_type", f"{name}_tokens")
    scored = side("left").join(pair_df, "left_table").join(side("right"), "right_table")
    shared = F.theta_sketch_estimate(F.theta_intersection("left_tokens", "right_tokens"))
    either = F.theta_sketch_estimate(F.theta_union("left_tokens", "right_tokens", SKETCH_BITS))
    lk, rk = _name_key(F.col("left_column")), _name_key(F.col("right_column"))
    name_sim = 1 - F.levenshtein(lk, rk) / F.greatest(F.length(lk), F.length(rk), F.lit(1))
    out = scored.select(
        "left_table", "left_column", "right_table", "right_column",
        (shared / either).cast("double").alias("token_jaccard"),
        name_sim.cast("double").alias("name_similarity"),
        (F.col("left_type") == F.col("right_type")).alias("type_match"))
    score = (WEIGHTS["tokens"] * F.col("token_jaccard") + WEIGHTS["name"] * F.col("name_similarity")
             + WEIGHTS["type"] * F.col("type_match").cast("double"))
    w = Window.partitionBy("right_table", "right_column", "left_table").orderBy(F.desc("score"), "left_column")
    return out.withColumn("score", score).withColumn("rank", F.row_number().over(w))
