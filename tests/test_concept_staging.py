"""Rows staged by the concepts of their columns."""

from collections import Counter
from datetime import date
from decimal import Decimal

from kontor.operators.concept_staging import CONCEPT_TYPES, stage_by_concepts


def test_values_of_several_columns(spark):
    people = spark.createDataFrame([(" Ida ", "Berg", "31.02.1980", "1980-03-01"), ("n/a", "", None, "7.3.1981"), ("n/a", "", None, "7.3.1981")],
                                   "first string, last string, born string, checked string")
    deals = spark.createDataFrame([(0.125, "1.234,50"), (None, "2,00 EUR"), (float("nan"), "two")], "net double, gross string")
    predicted = {("people", "last"): ["name"], ("people", "first"): ["name"], ("people", "born"): ["date_of_birth"],
                 ("people", "checked"): ["date_of_birth"], ("deals", "net"): ["contract_amount"], ("deals", "gross"): ["contract_amount"]}
    out = stage_by_concepts({"people": people, "deals": deals}, predicted, {("deals", "net")})
    assert out.columns == ["table_name", *CONCEPT_TYPES]
    got = Counter(tuple(r) for r in out.select("table_name", "name", "date_of_birth", "contract_amount").collect())
    assert got == {("people", "Ida Berg", date(1980, 3, 1), None): 1, ("people", None, date(1981, 3, 7), None): 2,
                   ("deals", None, None, Decimal("0.13")): 1, ("deals", None, None, Decimal("2.00")): 1, ("deals", None, None, None): 1}
