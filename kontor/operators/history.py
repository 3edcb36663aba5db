"""The latest state of a record, and all its states over time with the period in which each held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_history(base: DataFrame, updates: DataFrame, key: str, columns: list[str], order: list[str]) -> DataFrame:
    """``key, valid_from, valid_to, is_current`` and the other ``columns`` for each state of each key.

    ``base`` holds the states before all ``updates``; of several for one key the greatest in column order counts.  ``updates``
    have the ``day`` from which they hold; of several on one day the last by ``order`` counts.  A state like the one before
    is none of its own.  Periods follow the days, not the order of arrival, so a late update corrects those around it.
    """
    values = [c for c in columns if c != key]
    row = F.struct(*columns)
    first = base.groupBy(key).agg(F.max(row).alias("row")).select(
        F.lit(0).alias("_tier"), F.lit(None).cast("date").alias("day"), "row")
    later = updates.groupBy(key, "day").agg(F.max_by(row, F.struct(*order, row)).alias("row")).select(
        F.lit(1).alias("_tier"), "day", "row")
    states = first.unionByName(later).select("_tier", "day", "row.*")

    by_day = Window.partitionBy(key).orderBy("_tier", "day")
    before = F.lag(F.struct(*values)).over(by_day)
    changed = states.withColumn("_before", before).filter(~F.struct(*values).eqNullSafe(F.col("_before"))).drop("_before")
    following = F.lead(F.struct("day")).over(by_day)
    return changed.withColumn("_next", following).select(
        key, F.col("day").alias("valid_from"), F.col("_next.day").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"), *values)


def latest_state(base: DataFrame, updates: DataFrame, key: str, columns: list[str], order: list[str]) -> DataFrame:
    """One row of ``columns`` for each key: the last of its ``updates`` by ``order``, else the greatest of its ``base`` rows."""
    row = F.struct(*columns)
    first = base.groupBy(key).agg(F.max(row).alias("row")).withColumn("_tier", F.lit(0))
    last = updates.groupBy(key).agg(F.max_by(row, F.struct(*order, row)).alias("row")).withColumn("_tier", F.lit(1))
    return first.unionByName(last).groupBy(key).agg(F.max_by("row", "_tier").alias("row")).select("row.*")
