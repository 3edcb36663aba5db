"""Running sums over rows of one group that may be far larger than a task.

A group's rows are cut into buckets by an evenly spread position in [0, 1).  Buckets are summed first, their
totals added up in order, and rows then only add up what comes before them in their own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def unit_hash(*cols: str | Column) -> Column:
    """An evenly spread number in [0, 1), the same for the same values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(2**53))


def sum_before(rows: DataFrame, group: str, spread: str, order: list[str], value: str, out: str,
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that come before a row.

    Rows are ordered by ``spread``, a number in [0, 1), then by ``order``.  ``rows`` is read three times and should
    be a stored table.  ``group`` must not be null.
    """
    counts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / rows_per_bucket).alias("_buckets"))
    placed = rows.join(counts, group).withColumn("_bucket", F.floor(F.col(spread) * F.col("_buckets")))
    totals = placed.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    before = (Window.partitionBy(group, "_bucket").orderBy(spread, *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.join(starts, [group, "_bucket"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(before), F.lit(0)))
            .drop("_start", "_bucket", "_buckets"))
