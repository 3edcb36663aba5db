"""Telling rows whose id occurs once from the few whose id is repeated.

Most delivered ids are unique.  Only repeated ones need their rows brought together, so the others are spared being
moved and sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.storage import saved


def repeated_ids(rows: DataFrame, ids: list[str]) -> DataFrame:
    """The ``ids`` that several ``rows`` have, as a stored table.  Missing ids are equal to each other."""
    counts = rows.groupBy(*ids).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    # Stored, so that its size is known when rows are looked up in it: a small table is then sent to them.
    return saved(counts.select(*ids), "repeated-ids")


def split_by_repeats(rows: DataFrame, ids: list[str], repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``ids`` no other row has, and all others.  ``repeated`` is the table of ``repeated_ids`` if there is one."""
    repeated = (repeated_ids(rows, ids) if repeated is None else repeated).select(*[F.col(c).alias(f"_{c}") for c in ids])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ids]
    return rows.join(repeated, same, "left_anti"), rows.join(repeated, same, "left_semi")
