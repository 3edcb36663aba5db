"""Dropping lines that recur across documents, such as licence notes, menus and log lines with changing fields.

Lines are parsed by a tree of fixed depth, as log parsers do: first by their number of words, then by their first two
words, in which all words with digits, such as request ids, stand for each other.  Within such a leaf, a word that far fewer documents have at its place than
the line's other words is a variable field, however many documents there are.  What remains is the line's template, and
lines whose template recurs in enough documents are dropped.
Documents with equal texts count once, so copies of a document do not empty each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.storage import saved

MIN_DOCUMENTS = 10
MIN_CONSTANT = 0.5
LEADING_WORDS = 2

_WORDS = r"[^\x20\x09-\x0D]+"


def _leaf(words: Column) -> Column:
    """The leaf of the parse tree that a line of these words falls into."""
    lead = F.transform(F.slice(words, 1, LEADING_WORDS), lambda w: F.when(w.rlike("[0-9]"), "0").otherwise(w))
    return F.xxhash64(F.size(words), lead)


def _documents(parts: DataFrame, several: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n``: in how many documents each part of the lines occurs.

    The documents of all lines are added up.  Documents with several lines in a leaf, the rows of ``several``, are then taken
    off as often as they were counted again.
    """
    again = (parts.drop("n").join(several, ["leaf", "line"]).groupBy(*keys, "body").agg((1 - F.count(F.lit(1))).alias("n"))
             .filter("n < 0"))
    return parts.select(*keys, "n").unionByName(again.select(*keys, "n")).groupBy(*keys).agg(F.sum("n").alias("n"))


def _templates(lines: DataFrame, min_documents: int, min_constant: float) -> DataFrame:
    """``leaf, line, n, template, needed``: the templates that a line may have, for the levels of its common words by place.

    Each level of the line's words is tried as the least one of a constant word.  The template must then recur in more
    documents than the words that it leaves open, so ``needed`` grows with their level.  Where it leaves common words open,
    most words after the leading ones must be constant or hold digits, or else phrases of running text would count.
    """
    levels = F.transform("words", lambda w, i: F.named_struct(
        F.lit("word"), w, F.lit("place"), i, F.lit("level"), F.coalesce(F.try_element_at("common", i), F.lit(-1))))
    tried = (lines.filter(F.size("common") >= min_constant * F.size("words"))
             .select("leaf", "line", "n", levels.alias("words"), F.explode(F.array_distinct(F.map_values("common"))).alias("least")))
    constant = lambda w: w["level"] >= F.col("least")
    number = lambda test: F.size(F.filter("words", test))
    later = lambda w: w["place"] >= LEADING_WORDS
    still_open = number(lambda w: later(w) & ~constant(w) & ~w["word"].rlike("[0-9]"))
    highest = F.array_max(F.transform("words", lambda w: F.when(constant(w), -1).otherwise(w["level"])))
    return (tried.filter(number(constant) >= min_constant * F.size("words")).withColumn("open", highest)
            .filter((F.col("open") < 0) | (still_open == 0) | (still_open < number(lambda w: later(w) & constant(w))))
            .select("leaf", "line", "n", F.array_join(F.transform("words", lambda w: F.when(constant(w), w["word"]).otherwise("<*>")), " ")
                    .alias("template"), (min_documents * F.pow(F.lit(2.0), F.col("open") + 1)).alias("needed")))


def _line_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``leaf, line, n, words`` of each line in ``found``, read from one document that has it."""
    wanted = (found.groupBy(F.col("at.doc_id").alias("_id"), F.col("at.body").alias("_body"))
              .agg(F.collect_list(F.struct("leaf", "line", "n", "at.line_no")).alias("wanted")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("body"))
    lines = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("body") == F.col("_body")))
             .select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("w")))
    return (lines.select("w.leaf", "w.line", "w.n", F.regexp_extract_all(F.col("all")[F.col("w.line_no")], F.lit(_WORDS), F.lit(0)).alias("words"))
            .dropDuplicates(["leaf", "line"]))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_constant: float = MIN_CONSTANT) -> DataFrame:
    """``doc_id, body, line_no, template`` of each line to drop; variable fields read ``<*>``.

    ``body`` is the 64-bit hash of the text, which tells rows with the same id apart.
    """
    # Lines go by a hash of their words within their leaf.  Only one copy of each line's text is ever moved.
    lines = (docs.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("doc_id", "body", "line_no", F.regexp_extract_all("line", F.lit(_WORDS), F.lit(0)).alias("words"))
             .filter(F.size("words") > 0))
    lines = saved(lines.select("doc_id", "body", "line_no", _leaf(F.col("words")).alias("leaf"), F.xxhash64("words").alias("line")),
                  "line-leaves")
    busy = (lines.select("leaf", "body").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_documents).select("leaf"))
    found = saved(lines.join(saved(busy, "busy-leaves"), "leaf"), "busy-lines")
    held = saved(found.groupBy("leaf", "line", "body").agg(F.min(F.struct("doc_id", "body", "line_no")).alias("at")), "held-lines")
    distinct = held.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at"))
    distinct = saved(_line_words(docs, distinct), "distinct-lines")
    several = held.groupBy("leaf", "body").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 1").select("leaf", "body")
    several = saved(held.select("leaf", "line", "body").join(several, ["leaf", "body"]), "lines-of-one-document")
    words = distinct.select("leaf", "line", "n", F.posexplode("words").alias("place", "word"))
    counts = _documents(words, several, ["leaf", "place", "word"]).filter(F.col("n") >= min_documents)
    common = saved(counts.select("leaf", "place", "word", F.floor(F.log2(F.col("n") / min_documents)).cast("int").alias("level")),
                   "common-words")
    places = (words.join(common, ["leaf", "place", "word"]).groupBy("leaf", "line")
              .agg(F.map_from_entries(F.collect_list(F.struct("place", "level"))).alias("common")))
    templates = saved(_templates(distinct.join(places, ["leaf", "line"]), min_documents, min_constant), "line-templates")
    often = (_documents(templates, several, ["leaf", "template"]).withColumnRenamed("n", "documents")
             .filter(F.col("documents") >= min_documents))
    dropped = saved(templates.join(often, ["leaf", "template"]).filter(F.col("documents") >= F.col("needed"))
                    .groupBy("leaf", "line").agg(F.max(F.struct("documents", "template"))["template"].alias("template")),
                    "recurring-templates")
    return found.join(dropped, ["leaf", "line"]).select("doc_id", "body", "line_no", "template")


def drop_recurring_lines(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: every document without its recurring lines.

    Empty lines stay.  A null text stays null and has no lines.  Each row is judged by its own text, also where ids repeat or are
    missing; other columns are ignored.
    """
    gone = saved(recurring_lines(docs, **options).groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body"))
                 .agg(F.collect_set("line_no").alias("gone")), "lines-to-drop")
    lines = F.split("text", "\n")
    keep = F.filter(lines, lambda line, i: ~F.array_contains("gone", i))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_body"))
    return (docs.select("doc_id", "text").join(gone, same, "left")
            .select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                    F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(keep, "\n")).alias("text")))


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, base_dir, "documents"))
