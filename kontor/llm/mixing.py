"""Mixing sources to target weights, with built-in SQL functions only.

Each source gets a budget of words.  Its documents are put in a random but repeatable order, their sizes are summed up
along it, and the mix takes whole passes over the source and then documents up to the exact word at which the budget
is used up.  Only ids, sources and sizes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.row_keys import ROW_KEY, keyed
from kontor.llm.running import sum_before, unit_hash
from kontor.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_no, source_size, target`` for rows of ``source, size``.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all words.  A source
    gives at most ``max_epochs`` times its words; what is over goes to the others by weight.  So there is one level at
    which every source gets the smaller of its limit and level times weight: sources are sorted by limit over weight,
    and the level is the first one that the next source's limit does not undercut.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", (F.row_number().over(by_name) - 1).cast("bigint")))
    choice = F.array(*[F.lit(float(w)) for w in weights])
    totals = (totals.withColumn("weight", F.element_at(choice, (F.col("source_no") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    ordered = Window.orderBy("ratio", "source_no")
    done = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share
             - F.coalesce(F.sum("cap").over(done), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = totals.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_no", "level"))).over(everything)
    target = F.least("cap", F.coalesce(reached["level"] * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``taken`` counts the words that the mix takes from the document, repeats included: first words first, whole
    passes before a partial one.  Null texts have no words; null is a source of its own; the order depends on
    ``seed`` and the ids alone, so reruns agree.  Row keys, if ``docs`` has them, are kept and order rows of equal ids.
    """
    key = [ROW_KEY] if ROW_KEY in docs.columns else []
    sizes = saved(docs.select("doc_id", *key, "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = saved(source_targets(sizes, weights, share, max_epochs), "mix-targets")
    named = targets.withColumnRenamed("source", "_source")
    rows = (sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
            .withColumn("place", unit_hash(F.lit(seed), F.col("doc_id"), *[F.when(F.col("doc_id").isNull(), F.col(k)) for k in key])))
    summed = sum_before(rows, "source_no", "place", ["doc_id", "size", *key], "size", "before")
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    left = budget - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("before")))
    return summed.select("doc_id", *key, "size", "source_size", "target",
                         (passes * F.col("size") + last).cast("bigint").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to its ``n``-th word, white space as it was."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps only its first words.

    Ids may repeat or be null; all columns are kept.
    """
    rows = keyed(docs)
    mix = (mix_sources(rows, **options).filter("taken > 0")
           .select(F.col(ROW_KEY).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken")))
    copies = F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1)
    mix = mix.select("_id", "_size", "_taken", F.explode(copies).alias("_copy"))
    words = F.least(F.col("_size"), F.col("_taken") - F.col("_copy") * F.col("_size"))
    text = F.col("row.text")
    rows = rows.select(ROW_KEY, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(mix, F.col(ROW_KEY) == F.col("_id"))
    return rows.select(F.col("row").withField(
        "text", F.when(words < F.col("_size"), first_words(text, words)).otherwise(text)).alias("row")).select("row.*")


def mix_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all ``documents`` by source."""
    return mix_sources(read_table(spark, base_dir, "documents"))
