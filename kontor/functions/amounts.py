"""German money text: ``1.234,56`` or ``1.234,56 EUR`` <-> DECIMAL(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.functions.space import strip_space

# Optional minus, digits ungrouped or in dot-separated groups of three, comma, two decimals, optional unit.
AMOUNT_DE_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}( EUR)?$"
AMOUNT_TYPE = "decimal(18,2)"


def is_amount_de(col: Column) -> Column:
    return strip_space(col).rlike(AMOUNT_DE_PATTERN)


def parse_amount_de(col: Column) -> Column:
    """Well-formed German amount -> decimal; anything else (and NULL) -> NULL."""
    text = strip_space(col)
    number = F.replace(F.replace(F.replace(text, F.lit(" EUR"), F.lit("")), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(AMOUNT_DE_PATTERN), number.try_cast(AMOUNT_TYPE))


def round_to_cents(col: Column) -> Column:
    """A double rounded to cents, halves away from zero, as DECIMAL(18,2)."""
    return F.round(col.cast("decimal(38,10)"), 2).cast(AMOUNT_TYPE)


def format_amount_de(col: Column, unit: str | None = None) -> Column:
    """Number -> ``1.234,56`` (cents, thousands dots, decimal comma), with an optional unit suffix."""
    text = F.translate(F.format_number(round_to_cents(col), 2), ",.", ".,")
    return F.concat(text, F.lit(f" {unit}")) if unit else text
