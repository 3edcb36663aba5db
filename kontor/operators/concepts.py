"""Which concepts an unmapped column carries, learnt from the labelled columns of other tables.

Columns are compared within their kind of table (customers or contracts).  The same name decides first; text columns then go
by the words they hold, weighted by how often they occur; columns of numbers, dates or codes go by their type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.nulls import SOURCE_NULL_TOKENS
from kontor.operators.profiling import profile_columns

#: A text column matches another that holds at least one in so many of its words.
SHARED_ONE_IN = 5

# Types that hold the same kind of value in different spellings.
SAME_TYPE = {"date_dmy": "date_iso", "amount_de": "number"}


def _present_values(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """``table_name, column_name, value, n``: how often each present value occurs in the given columns."""
    parts = []
    for table, df in tables.items():
        own = [c for t, c in columns if t == table]
        if own:
            cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                                        for c in own]))
            parts.append(df.select(F.lit(table).alias("table_name"), cells.alias("cell")).select("table_name", "cell.*"))
    present = F.col("value").isNotNull() & ~F.trim("value").isin(SOURCE_NULL_TOKENS)
    return (reduce(DataFrame.unionByName, parts).filter(present)
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def value_terms(value: Column) -> Column:
    """A value's different words in lower case, and its letters and digits without anything between them."""
    lower = F.lower(value)
    joined = F.regexp_replace(lower, r"[^\p{L}\p{N}]", "")
    terms = F.array_distinct(F.concat(F.split(lower, r"[\s,]+"), F.array(joined)))
    return F.filter(terms, lambda t: t != "")


def _text_matches(tables: dict[str, DataFrame], columns: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each text column the labelled ones that hold the largest share of its terms."""
    texts = columns.filter("type = 'text'")
    names = [(r["table_name"], r["column_name"]) for r in texts.collect()]  # columns, not rows
    if not names:
        return columns.select("table_name", "column_name", F.col("table_name").alias("y_table"), F.col("column_name").alias("y_column")).limit(0)
    values = _present_values(tables, names)
    terms = (values.select("table_name", "column_name", "n", F.explode(value_terms(F.col("value"))).alias("term"))
             .groupBy("table_name", "column_name", "term").agg(F.sum("n").alias("n")).join(texts, ["table_name", "column_name"]))
    terms = terms.select("kind", "table_name", "column_name", "term", "n").checkpoint()
    total = terms.groupBy("table_name", "column_name").agg(F.sum("n").alias("total"))
    other = terms.join(labelled.select("y_table", "y_column"), (F.col("table_name") == F.col("y_table"))
                       & (F.col("column_name") == F.col("y_column"))).select("kind", "y_table", "y_column", "term")
    shared = (terms.join(other, ["kind", "term"]).filter(F.col("table_name") != F.col("y_table"))
              .groupBy("table_name", "column_name", "y_table", "y_column").agg(F.sum("n").alias("shared")))
    most = shared.groupBy("table_name", "column_name").agg(F.max("shared").alias("most"))
    return (shared.join(most, ["table_name", "column_name"]).join(total, ["table_name", "column_name"])
            .filter((F.col("shared") == F.col("most")) & (SHARED_ONE_IN * F.col("shared") >= F.col("total")))
            .select("table_name", "column_name", "y_table", "y_column"))


def schema_concepts(kinds: dict[str, dict[str, DataFrame]], labels: DataFrame) -> DataFrame:
    """``table_name, column_name, concepts`` for each column of all tables.

    ``kinds`` holds the tables of each kind by name, ``labels`` rows of ``table_name, column_name, concept``.  A column never
    learns from labels of its own table.  ``concepts`` are those that most of its matches carry, in order; none without a
    match.
    """
    tables = {name: df for group in kinds.values() for name, df in group.items()}
    spark = labels.sparkSession
    kind_of = spark.createDataFrame([(name, kind) for kind, group in kinds.items() for name in group], "table_name string, kind string")
    profile = profile_columns(tables, approx=True).select("table_name", "column_name", F.col("detected_type").alias("type")).checkpoint()
    ids = [(r["table_name"], r["column_name"]) for r in profile.filter("type = 'source_id'").collect()]
    columns = profile.join(kind_of, "table_name")
    if ids:
        smallest = _present_values(tables, ids).groupBy("table_name", "column_name").agg(F.min(F.trim("value")).alias("value"))
        letters = F.length(F.regexp_extract("value", "^([A-Za-z]*)-", 1))
        columns = columns.join(smallest.select("table_name", "column_name", letters.alias("letters")), ["table_name", "column_name"], "left")
    else:
        columns = columns.withColumn("letters", F.lit(None).cast("int"))
    columns = columns.checkpoint()

    known = labels.select("table_name", "column_name").distinct()
    y = columns.join(known, ["table_name", "column_name"]).select("kind", *[
        F.col(c).alias(f"y_{n}") for c, n in (("table_name", "table"), ("column_name", "column"), ("type", "type"), ("letters", "letters"))])
    pairs = columns.join(y, "kind").filter(F.col("table_name") != F.col("y_table"))
    key, match = ["table_name", "column_name"], ["table_name", "column_name", "y_table", "y_column"]

    by_name = pairs.filter(F.lower("column_name") == F.lower("y_column")).select(*match)
    unnamed = pairs.join(by_name.select(*key).distinct(), key, "left_anti")

    def plain(column: str) -> Column:
        return F.coalesce(*[F.when(F.col(column) == a, b) for a, b in SAME_TYPE.items()], F.col(column))

    by_type = unnamed.filter((F.col("type") != "text") & (plain("type") == plain("y_type"))
                             & ((F.col("type") != "source_id") | (F.col("letters") == F.col("y_letters")))).select(*match)
    by_words = _text_matches(tables, columns, y.filter("y_type = 'text'")).join(by_name.select(*key).distinct(), key, "left_anti")

    matches = by_name.unionByName(by_type).unionByName(by_words)
    concepts = labels.select(F.col("table_name").alias("y_table"), F.col("column_name").alias("y_column"), "concept").distinct()
    votes = matches.join(concepts, ["y_table", "y_column"]).groupBy(*key, "concept").agg(F.count(F.lit(1)).alias("votes"))
    ballots = votes.groupBy(*key).agg(F.max("votes").alias("most"), F.collect_list(F.struct("concept", "votes")).alias("all"))
    winners = F.sort_array(F.transform(F.filter("all", lambda v: v["votes"] == F.col("most")), lambda v: v["concept"]))
    return (columns.select(*key).join(ballots.select(*key, winners.alias("concepts")), key, "left")
            .select(*key, F.coalesce("concepts", F.array().cast("array<string>")).alias("concepts")))
