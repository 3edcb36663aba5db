"""Dense global positions without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row to one partition.  Instead, rows are cut into
buckets that are ordered consistently with the sort order, counted per bucket (a small table), and numbered
within each bucket; a row's global position is its bucket's offset plus its position in the bucket.

* For an order led by a 32-bit hash ``h`` the bucket is the high bits of ``h``: uniform and monotone.
* Otherwise the rows are range-partitioned on the sort key and the bucket is the partition.

The bucket-offset table has at most ``n_buckets`` rows, which bounds the broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HASH_BITS = 12


def _with_offsets(df: DataFrame, bucket_col: str, order: list[Column], rank_col: str) -> DataFrame:
    counts = df.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        bucket_col,
        (F.coalesce(F.sum("_n").over(Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("_offset"))
    within = Window.partitionBy(bucket_col).orderBy(*order)
    return (df.join(F.broadcast(offsets), bucket_col)
            .withColumn(rank_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_offset", bucket_col))


def hash_rank(df: DataFrame, hash_col: str, tie_cols: list[str], rank_col: str = "rank",
              bits: int = DEFAULT_HASH_BITS) -> DataFrame:
    """0-based position by ``(hash_col, *tie_cols)`` ascending, where ``hash_col`` is a 32-bit hash."""
    first = -(2**bits) - 1  # below all others, as NULL sorts first
    bucketed = df.withColumn("_bucket", F.coalesce(F.shiftright(F.col(hash_col), 32 - bits), F.lit(first)))
    order = [F.col(hash_col)] + [F.col(c) for c in tie_cols]
    return _with_offsets(bucketed, "_bucket", order, rank_col)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", n_buckets: int | None = None) -> DataFrame:
    """0-based position by an arbitrary sort order, via range partitioning on the order.

    Range boundaries come from a sample, so the partitioned rows are checkpointed before they are counted and numbered.
    """
    n = n_buckets or max(1, df.sparkSession.sparkContext.defaultParallelism)
    parted = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    return _with_offsets(parted, "_bucket", order, rank_col)
