"""Bringing tables that nobody has mapped by hand into one schema, by the predicted concepts of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.amounts import AMOUNT_TYPE, parse_amount_de
from kontor.functions.dates import parse_date_dmy, parse_date_iso
from kontor.functions.nulls import null_if_trimmed_token
from kontor.functions.space import strip_space

# The columns of the common schema with their types.
CONCEPT_TYPES = {
    "customer_id": "string", "name": "string", "date_of_birth": "date", "address": "string", "contract_id": "string",
    "contract_customer_ref": "string", "contract_start_date": "date", "contract_category": "string",
    "contract_amount": AMOUNT_TYPE, "contract_status": "string",
}


def _text(column: str) -> Column:
    """The trimmed value, NULL if missing."""
    return strip_space(null_if_trimmed_token(F.col(f"`{column}`").cast("string")))


def _date(column: str) -> Column:
    return F.coalesce(parse_date_dmy(_text(column), "null"), parse_date_iso(_text(column), "null"))


def _amount(column: str, is_number: bool) -> Column:
    """Rounded to cents, halves away from zero."""
    if not is_number:
        return parse_amount_de(_text(column))
    return F.round(F.col(f"`{column}`").try_cast("decimal(38,10)"), 2).try_cast(AMOUNT_TYPE)


def stage_by_concepts(tables: dict[str, DataFrame], predicted: dict[tuple[str, str], list[str]],
                      numbers: set[tuple[str, str]]) -> DataFrame:
    """One row per row of all ``tables``: ``table_name`` and a column for each concept.

    ``predicted`` gives the concepts of each (table, column), ``numbers`` the columns that hold plain numbers.  A text concept
    joins the present values of its columns; a date or an amount is the first value that is one.  Without any it is NULL.
    """
    parts = []
    for table, df in tables.items():
        staged = []
        for concept, kind in CONCEPT_TYPES.items():
            columns = [c for c in df.columns if concept in predicted.get((table, c), [])]
            if kind == "string":
                value = F.nullif(F.concat_ws(" ", *map(_text, columns)), F.lit(""))
            elif kind == "date":
                value = F.coalesce(F.lit(None), *map(_date, columns))
            else:
                value = F.coalesce(F.lit(None), *[_amount(c, (table, c) in numbers) for c in columns])
            staged.append(value.cast(kind).alias(concept))
        parts.append(df.select(F.lit(table).alias("table_name"), *staged))
    return reduce(DataFrame.unionByName, parts)
