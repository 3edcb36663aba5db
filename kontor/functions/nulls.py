"""Missing-value spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.functions.space import strip_space

# Field values that a pandas-style CSV reader turns into NULL by default.
CSV_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                   "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# The spellings of "missing" that the three sources use: an empty field and the literal 'n/a'.
SOURCE_NULL_TOKENS = ["", "n/a"]


def null_if_token(col: Column, tokens: list[str] = CSV_NULL_TOKENS) -> Column:
    """NULL when the exact value is one of ``tokens``."""
    return F.when(~col.isin(tokens), col)


def null_if_trimmed_token(col: Column, tokens: list[str] = SOURCE_NULL_TOKENS) -> Column:
    """NULL when the value with surrounding white space removed equals a token exactly."""
    return F.when(~strip_space(col).isin(tokens), col)


def is_missing(col: Column, tokens: list[str] = SOURCE_NULL_TOKENS) -> Column:
    return col.isNull() | strip_space(col).isin(tokens)
