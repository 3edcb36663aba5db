"""Edge cases of the column functions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontor.functions import addresses, amounts, codes, dates, names, text


def values(spark, col_fn, inputs, schema="s string"):
    df = spark.createDataFrame([(x,) for x in inputs], schema)
    return [r[0] for r in df.select(col_fn(F.col("s"))).collect()]


NAME_CASES = [
    ("Anna Weber", "Anna", "Weber"), ("Hans Peter Weber", "Hans Peter", "Weber"),
    ("Karl von der Heide", "Karl", "von der Heide"), ("Eva Koch van", "Eva", "Koch van"),
    ("Eva Von Berg", "Eva Von", "Berg"), ("Eva vna der Dussen", "Eva vna", "der Dussen"),
    ("Eva Koch II", "Eva Koch", "II"), ("von Berg", "", "von Berg"), ("Weber", "", "Weber"),
    ("Eva Weber ", None, None), ("", None, None), (None, None, None),
]


def test_free_text_names(spark):
    inputs = [c[0] for c in NAME_CASES]
    assert values(spark, lambda c: F.expr(names.first_name_sql("s")), inputs) == [c[1] for c in NAME_CASES]
    assert values(spark, lambda c: F.expr(names.last_name_sql("s")), inputs) == [c[2] for c in NAME_CASES]


def test_comma_names(spark):
    inputs = ["Weber, Anna, Dr.", "Weber", "Weber,Anna", None]
    assert values(spark, names.split_name_comma_last, inputs) == ["Weber", "Weber", "Weber,Anna", None]
    assert values(spark, names.split_name_comma_first, inputs) == ["Anna", "", "", None]


ADDRESS_CASES = [
    ("Lindenstr. 12, 04109 Bad Tölz", "Lindenstr. 12", "04109", "Bad Tölz"),
    ("Ring 1, Haus B, 50667 Köln", "Ring 1", "50667", "Köln"),
    ("Ring 1, 5066 Köln", "Ring 1", None, None), ("Ring 1, 50667", "Ring 1", None, None),
    ("Ring 1, 50667 ", "Ring 1", "50667", ""), ("Ring 1", "Ring 1", None, None), (None, None, None, None),
]


def test_addresses(spark):
    inputs = [c[0] for c in ADDRESS_CASES]
    assert values(spark, addresses.extract_street, inputs) == [c[1] for c in ADDRESS_CASES]
    assert values(spark, addresses.extract_postal_code, inputs) == [c[2] for c in ADDRESS_CASES]
    assert values(spark, addresses.extract_city, inputs) == [c[3] for c in ADDRESS_CASES]


def test_day_first_dates(spark):
    import datetime as dt
    got = values(spark, lambda c: dates.parse_date_dmy(c, "null"), ["07.03.1981", "7.3.1981", "31.02.2020", "1981", None])
    assert got == [dt.date(1981, 3, 7), dt.date(1981, 3, 7), None, None, None]
    with pytest.raises(Exception):
        values(spark, dates.parse_date_dmy, ["31.02.2020"])


def test_amounts(spark):
    got = values(spark, amounts.parse_amount_de, ["1.234.567,89", "150,00", "1.234.56", "2.480,10 EUR", " -5,00 ",
                                                  "1234,56", "12.34,00", None])
    assert got == [Decimal("1234567.89"), Decimal("150.00"), None, Decimal("2480.10"), Decimal("-5.00"),
                   Decimal("1234.56"), None, None]
    fmt = values(spark, amounts.format_amount_de, [150.0, 1234.5, 1234567.89, 2.675], "s double")
    assert fmt == ["150,00", "1.234,50", "1.234.567,89", "2,68"]


def test_mojibake_and_keys(spark):
    inputs = ["Jäger", "Łukasz", "JÃ¤ger", "abc", None, ""]
    assert values(spark, text.repair_mojibake, inputs) == ["Jäger", "Łukasz", "Jäger", "abc", None, ""]
    assert values(spark, text.to_mojibake, ["Jäger", "Weber"]) == ["JÃ¤ger", "Weber"]
    keys = values(spark, text.street_key, ["Lindenstraße 12", "Lindenstr. 12", "Lindenstrasse 12", "LINDEN-STRASSE  12 "])
    assert keys == ["lindenstr 12", "lindenstr 12", "lindenstr 12", "linden str 12"]
    assert values(spark, text.fold_text, ["Ayşe Çelik", "Łukasz", "Müller-Lüdenscheidt"]) == [
        "ayse celik", "lukasz", "mueller luedenscheidt"]


def test_codes(spark):
    got = values(spark, lambda c: codes.normalize_category(c, "source_a"), ["Typ A", " typ b ", "TYPA", None, "n/a"])
    assert got == ["Typ A", "Typ B", None, None, None]
    with pytest.raises(Exception):
        values(spark, lambda c: codes.recode_values(c, {"TYPA": "Typ A"}), ["TYPX"])
