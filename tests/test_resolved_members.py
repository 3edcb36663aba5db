"""People are resolved and consolidated from customers that are staged once, and only shared records are brought together."""

import pytest

from kontor.functions import names
from kontor.operators.components import linked_nodes
from kontor.operators.repeats import split_by_repeats
from pyspark.sql import functions as F


def test_rows_are_split_by_repeated_ids(spark):
    rows = [("a", "1", 1), ("a", "2", 2), ("a", "2", 2), ("b", "2", 3), ("a", None, 4), ("b", None, 5), ("b", None, 6)]
    once, several = split_by_repeats(spark.createDataFrame(rows, "source string, id string, n int"), ["source", "id"])
    assert sorted(r.n for r in once.collect()) == [1, 3, 4]
    assert sorted(r.n for r in several.collect()) == [2, 2, 5, 6]


def test_only_linked_nodes_have_a_component(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "d"), ("y", "x"), ("x", "y")], "u string, v string")
    assert sorted(map(tuple, linked_nodes(edges).collect())) == [("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")]


def test_last_names_keep_their_particles(spark):
    # Made-up names.
    cases = {"Karl von der Heide": "von der Heide", "Ada  Ost": "Ost", "von der": "von der", "Ost": "Ost", "Ida Ost zu": "Ost zu",
             "A B\nC": "B\nC", "vonder Ost": "Ost", "Ida ": None, "": None}
    df = spark.createDataFrame([(n,) for n in cases], "n string").select("n", F.expr(names.last_name_sql("n")))
    assert dict(map(tuple, df.collect())) == cases
