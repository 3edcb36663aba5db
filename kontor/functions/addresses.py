"""Splitting a free-text address ``street no, plz city`` into parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSTAL_PATTERN = r", ([0-9]{5}) "
CITY_PATTERN = r"(?s)^.*?, [0-9]{5} (.*)\z"


def extract_street(col: Column) -> Column:
    """Text before the first ``', '`` (all of it if none), house number included."""
    return F.split_part(col, F.lit(", "), F.lit(1))


def extract_postal_code(col: Column) -> Column:
    """The five digits of the first ``', ddddd '``; NULL if there is none."""
    return F.when(col.rlike(POSTAL_PATTERN), F.regexp_extract(col, POSTAL_PATTERN, 1))


def extract_city(col: Column) -> Column:
    """Everything after that postal code, possibly ``''``; NULL if there is no postal code."""
    return F.when(col.rlike(POSTAL_PATTERN), F.regexp_extract(col, CITY_PATTERN, 1))


def compose_address(street: Column, house_number: Column, postal_code: Column, city: Column) -> Column:
    """``street no, plz city``; NULL when any part is NULL."""
    return F.concat(street, F.lit(" "), house_number.cast("string"), F.lit(", "), postal_code, F.lit(" "), city)
