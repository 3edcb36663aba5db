"""Splitting person names.

Source B writes ``Last, First``; source C writes free text ``First Last`` where the last name may carry
lower-case particles (``Karl von der Heide``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case name particles that belong to the last name.
NAME_PARTICLES = ["von", "van", "de", "der", "zu", "ter", "vom"]


def last_name_sql(name: str) -> str:
    """SQL for the last name in the text column ``name``: its last word that is no particle, with the particles around it.

    So it starts after the last but one word that is no particle.  NULL if the text is empty or ends with a space.
    """
    particle = f"(?:{'|'.join(NAME_PARTICLES)})"
    pattern = f"(?:^| )((?:{particle} )*[^ ]*(?: {particle})*)\\z"
    return f"CASE WHEN right({name}, 1) NOT IN ('', ' ') THEN regexp_extract({name}, r'{pattern}', 1) END"


def first_name_sql(name: str) -> str:
    """SQL for what stands before the last name, trimmed; NULL without a last name."""
    return f"trim(left({name}, length({name}) - length({last_name_sql(name)})))"


def split_name_comma_last(col: Column) -> Column:
    """Text up to the first ``', '``, or all of it."""
    return F.split_part(col, F.lit(", "), F.lit(1))


def split_name_comma_first(col: Column) -> Column:
    """Text between the first and second ``', '``; ``''`` when there is none."""
    return F.split_part(col, F.lit(", "), F.lit(2))
