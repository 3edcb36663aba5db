"""Predicted concepts of columns, compared with a plain reading of the rules over small and stored tables."""

import re
from collections import Counter, defaultdict
from kontor.operators.concepts import schema_concepts

LABELS = "table_name string, column_name string, concept string"


def _terms(value):
    words = {w for w in re.split(r"[\s,]+", value.lower()) if w}
    return words | ({j} if (j := "".join(c for c in value.lower() if c.isalnum())) else set())


def _expected(kinds, labels, types):
    """``kinds``: columns with their values by table and kind; ``types``: detected type by table and column."""
    concepts = defaultdict(set)
    for table, column, concept in labels:
        concepts[table, column].add(concept)
    out = {}
    for tables in kinds.values():
        present = {(t, c): [v for v in values if v is not None and v.strip(" ") not in ("", "n/a")]
                   for t, columns in tables.items() for c, values in columns.items()}
        known = {y: set().union(*map(_terms, present[y])) if types[y] == "text" else set() for y in concepts if y in present}
        for x, values in present.items():
            others = [y for y in known if y[0] != x[0]]
            matches = [y for y in others if y[1].lower() == x[1].lower()]
            if not matches and types[x] == "text":
                terms = Counter(t for v in values for t in _terms(v))
                shares = {y: sum(n for t, n in terms.items() if t in known[y]) for y in others if types[y] == "text"}
                most = max(shares.values(), default=0)
                matches = [y for y, n in shares.items() if n == most and n and 5 * n >= terms.total()]
            elif not matches:
                plain = lambda t: {"date_dmy": "date_iso", "amount_de": "number"}.get(t, t)
                letters = lambda c: len(min(v.strip(" ") for v in present[c]).split("-")[0])
                matches = [y for y in others if plain(types[y]) == plain(types[x])
                           and (types[x] != "source_id" or letters(y) == letters(x))]
            votes = Counter(c for y in matches for c in concepts[y])
            out[x] = sorted(c for c, n in votes.items() if n == max(votes.values()))
    return out


def test_ties_empty_columns_and_columns_without_a_match(spark):
    one = spark.createDataFrame([("Ada Ost", "A-1", None, "x y z u v w"), ("Bo", "A-2", None, "a")], "who string, id string, none string, odd string")
    two = spark.createDataFrame([("ada", "ost", "AB-1", None)], "first string, last string, code string, empty string")
    labels = spark.createDataFrame([("two", "first", "name"), ("two", "last", "name"), ("two", "last", "family"), ("two", "code", "id"),
                                    ("two", "empty", "nothing"), ("one", "who", "own")], LABELS)
    got = {(r["table_name"], r["column_name"]): r["concepts"] for r in schema_concepts({"k": {"one": one, "two": two}}, labels).collect()}
    assert got == {("one", "who"): ["name"], ("one", "id"): [], ("one", "none"): ["nothing"], ("one", "odd"): [],
                   ("two", "first"): ["own"], ("two", "last"): ["own"], ("two", "code"): [], ("two", "empty"): []}
