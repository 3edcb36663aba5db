"""Exact deduplication by content-defined chunk recipes, with built-in SQL functions only.

A text without its white space is cut where its own content says so: after a sentence end that one of a few capital
letters follows.  Equal passages therefore give equal chunks wherever they stand.  A chunk's identifier is a 64-bit
hash, verified over the whole corpus: an identifier that two different chunks share is found from their SHA-256
digests, and documents holding it are compared by digests instead.  Documents are equal when their ordered
identifier lists are.  Only identifiers and digests are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.row_keys import by_id, keyed, without_rows
from kontor.llm.storage import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MAX_CHUNK = 4096
#: The shortest run up to a cut point or the end; without one, a run of the greatest length.
CHUNK = rf"(?s).{{1,{MAX_CHUNK}}}?(?:(?<=[.!?])(?=[A-H])|\z)|.{{{MAX_CHUNK}}}"


def without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_chars, text_sha256, chunks``: the ordered chunks as (identifier, digest) pairs."""
    plain = docs.select(F.col(id_col).alias("doc_id"), F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
                        without_space(F.col(text_col)).alias("plain"))
    pair = lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
    return plain.select("doc_id", "n_chars", F.sha2("plain", 256).alias("text_sha256"),
                        F.transform(F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)), pair).alias("chunks"))


def shared_identifiers(recipes: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk text: column ``id``, as a rule without rows."""
    chunks = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    return chunks.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space; null counts as empty, so all empty texts form one
    group.  Of a group, the text with the most characters stays, then the smallest id.  Repeated ids count as rows of
    their own; other columns are ignored.
    """
    recipes = saved(chunk_recipes(docs, id_col, text_col), "chunk-recipes")
    doubtful = (recipes.select("doc_id", F.explode("chunks.id").alias("id")).join(shared_identifiers(recipes), "id")
                .select(F.col("doc_id").alias("_doubtful")).distinct())
    listed = (recipes.join(doubtful, F.col("doc_id").eqNullSafe(F.col("_doubtful")), "left")
              .select("doc_id", "n_chars", "text_sha256", F.col("chunks.id").alias("recipe"),
                      F.when(F.col("_doubtful").isNotNull(), F.col("chunks.digest")).alias("digests")))
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").alias("keep_id")))
    groups = saved(listed.groupBy(F.col("recipe").alias("_recipe"), F.col("digests").alias("_digests"))
                   .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best")), "chunk-recipe-groups")
    same = (F.col("recipe") == F.col("_recipe")) & F.col("digests").eqNullSafe(F.col("_digests"))
    return listed.join(groups, same).select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; ids may repeat or be null, and one row of each group stays."""
    rows = keyed(docs)
    found = exact_duplicates(rows.select(by_id(id_col).alias("row"), F.col(text_col).alias("text")), "row")
    return without_rows(rows, found.filter("not kept").select("doc_id.key"), docs.columns)


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
