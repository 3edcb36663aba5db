"""All pairs of records that share a key, without letting one hot key land in one task.

A block of ``n`` records holds ``n(n-1)/2`` pairs; all of them are wanted, so the output itself cannot
shrink.  What must not happen is one task producing them all.  Blocks larger than ``max_block`` are cut into
``s = ceil(n / max_block)`` chunks by a hash of the record id, and every pair of chunks ``(a, b)`` with
``a <= b`` becomes its own join key: a record of chunk ``c`` is sent to the tiles ``(min(c, x), max(c, x))``
for every ``x``.  Each pair of records meets in exactly one tile, and every tile holds at most
``2 * max_block`` records.  Small blocks (``s = 1``) are a plain equi-join.  Records move once to be counted, and only those
with a partner move on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_BLOCK = 2_000


def block_pairs(records: DataFrame, key_cols: list[str], id_cols: list[str], carry: list[str] | None = None,
                max_block: int = DEFAULT_MAX_BLOCK) -> DataFrame:
    """Unordered pairs of distinct ids sharing ``key_cols`` (NULL keys never pair).

    Output columns: ``l_<id>`` and ``r_<id>`` for each id column (left the smaller id), plus ``l_``/``r_``
    copies of ``carry``.  A pair sharing several keys rows appears once per shared key row.
    """
    carry = carry or []
    if set(carry) & set(key_cols + id_cols):
        raise ValueError("carried columns must differ from key and id columns")
    # Numbers are sorted faster than keys of several texts.  The keys are still compared in the end.
    keyed = records.select(*key_cols, *id_cols, *carry).dropna(subset=key_cols).withColumn("_key", F.xxhash64(*key_cols))
    with_chunks = (keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_key"))).filter(F.col("_n") > 1)
                   .withColumn("_s", F.ceil(F.col("_n") / F.lit(max_block)).cast("int"))
                   .withColumn("_chunk", F.pmod(F.xxhash64(*id_cols), F.col("_s")).cast("int"))
                   .withColumn("_x", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
                   .withColumn("_lo", F.least("_chunk", "_x"))
                   .withColumn("_hi", F.greatest("_chunk", "_x")))
    join_cols = ["_key", "_lo", "_hi"]
    left = with_chunks.filter(F.col("_chunk") == F.col("_lo")).select(
        *join_cols, *[F.col(c).alias(f"a_{c}") for c in key_cols + id_cols + carry])
    right = with_chunks.filter(F.col("_chunk") == F.col("_hi")).select(
        *join_cols, *[F.col(c).alias(f"b_{c}") for c in key_cols + id_cols + carry])
    joined = left.join(right, join_cols).filter(" AND ".join(f"a_{c} = b_{c}" for c in key_cols))
    a_id = F.struct(*[F.col(f"a_{c}") for c in id_cols])
    b_id = F.struct(*[F.col(f"b_{c}") for c in id_cols])
    same_chunk = F.col("_lo") == F.col("_hi")
    joined = joined.filter((same_chunk & (a_id < b_id)) | (~same_chunk & (a_id != b_id)))
    a_first = a_id < b_id
    out = []
    for c in id_cols + carry:
        out.append(F.when(a_first, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(f"l_{c}"))
        out.append(F.when(a_first, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(f"r_{c}"))
    return joined.select(*out)
