"""Exact-size sampling, id assignment and batching with repeatable, partition-independent order.

Rows are ordered by ``(h(tag, key), key)`` where ``h`` is the keyed 32-bit hash of
``kontor.functions.hashing``; positions come from ``ranking.hash_rank``, which never gathers all rows in one
task.  The row counts that fix slice sizes are computed once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.hashing import h, u
from kontor.operators.ranking import hash_rank

# Reference sizes of the three sources and their overlaps, per 4,500 people.
POOL_UNIT = 4500
SOURCE_SIZES = {"a": 2500, "b": 1800, "c": 700}
OVERLAP_SIZES = {"ab": 600, "ac": 120, "bc": 0}


def ranked(df: DataFrame, tag: str, key: str, seed: int = 42, rank_col: str = "rank") -> DataFrame:
    return hash_rank(df.withColumn("_h", h(tag, key, seed)), "_h", [key], rank_col).drop("_h")


def overlap_slices(n: int, sizes: dict[str, int] | None = None, overlaps: dict[str, int] | None = None,
                   unit: int = POOL_UNIT) -> list[tuple[list[str], int]]:
    """Slice lengths in order only-A, only-B, only-C, AB, AC, BC for a pool of ``n``."""
    sizes = sizes or SOURCE_SIZES
    overlaps = overlaps or OVERLAP_SIZES
    a, b, c = (n * sizes[s] // unit for s in "abc")
    ab, ac, bc = (n * overlaps[s] // unit for s in ("ab", "ac", "bc"))
    slices = [(["source_a"], a - ab - ac), (["source_b"], b - ab - bc), (["source_c"], c - ac - bc),
              (["source_a", "source_b"], ab), (["source_a", "source_c"], ac), (["source_b", "source_c"], bc)]
    if any(length < 0 for _, length in slices):
        raise ValueError(f"negative slice for a pool of {n}: {slices}")
    if sum(length for _, length in slices) > n:
        raise ValueError(f"pool of {n} is too small for {slices}")
    return slices


def split_with_overlap(people: DataFrame, key: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """(key, source) memberships: three samples of exact size with exact pairwise overlaps."""
    n = people.count() if n is None else n
    slices = overlap_slices(n)
    r = ranked(people.select(key), "split", key, seed)
    start = 0
    cases = None
    for sources, length in slices:
        cond = (F.col("rank") >= start) & (F.col("rank") < start + length)
        arr = F.array(*[F.lit(s) for s in sources])
        cases = F.when(cond, arr) if cases is None else cases.when(cond, arr)
        start += length
    member = cases.otherwise(F.lit(None).cast("array<string>"))
    return r.select(key, F.explode(member).alias("source"))


def inject_duplicates(df: DataFrame, key: str, fraction: float, seed: int = 42, n: int | None = None) -> DataFrame:
    """Replace ``floor(fraction * n)`` rows by copies of donor rows, keeping ``key`` and the row count.

    The donor of a replaced row is the row at position ``h('donor', key) mod n``, read from the unmodified
    input.  Adds ``donor_id`` (own key when not replaced) and ``replaced``.
    """
    n = df.count() if n is None else n
    k = int(n * fraction)
    r = ranked(df, "dup", key, seed, "_rank")
    others = [c for c in df.columns if c != key]
    replaced = (r.filter(F.col("_rank") < k)
                .select(key, F.pmod(h("donor", key, seed), F.lit(n)).alias("_donor_rank")))
    donors = r.select(F.col("_rank").alias("_donor_rank"), F.col(key).alias("donor_id"),
                      *[F.col(c).alias(f"_d_{c}") for c in others])
    swapped = replaced.join(donors, "_donor_rank").select(
        key, "donor_id", F.lit(True).alias("replaced"), *[F.col(f"_d_{c}").alias(c) for c in others])
    kept = r.filter(F.col("_rank") >= k).select(key, F.col(key).alias("donor_id"), F.lit(False).alias("replaced"),
                                                 *others)
    return kept.unionByName(swapped)


def format_source_id(prefix: str, rank: F.Column) -> F.Column:
    """``B-00042``: zero-padded to at least five digits, never cut."""
    return F.format_string(f"{prefix}-%05d", rank)


def assign_source_ids(df: DataFrame, key: str, prefix: str, seed: int = 42, id_col: str = "new_id") -> DataFrame:
    r = ranked(df, "id", key, seed, "_rank")
    return r.withColumn(id_col, format_source_id(prefix, F.col("_rank"))).drop("_rank")


# Copies per parent key: 0 below 0.20, 1 below 0.85, else 2.
FANOUT_CUTS = (0.20, 0.85)


def resample_keys(keys: DataFrame, key: str, total: int, seed: int = 42) -> DataFrame:
    """``total`` rows ``(seq, key)`` spread over the distinct keys: most once, some never, some twice."""
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    draw = u("fanout", key, seed)
    copies = F.when(draw < FANOUT_CUTS[0], 0).when(draw < FANOUT_CUTS[1], 1).otherwise(2)
    exploded = (distinct.withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(2))))
                .filter(F.col("_c") <= copies))
    with_h = exploded.withColumn("_h", h("order", F.concat(F.col(key), F.lit("#"), F.col("_c").cast("string")), seed))
    r = hash_rank(with_h, "_h", [key, "_c"], "seq")
    kept = r.filter(F.col("seq") < total).select(F.col("seq").cast("bigint"), key)
    n_copies = exploded.count()
    deficit = total - min(n_copies, total)
    if deficit <= 0:
        return kept
    n_keys = distinct.count()
    key_ranked = ranked(distinct, "key", key, seed, "_pos")
    spark = keys.sparkSession
    top = (spark.range(deficit).select(F.col("id").alias("_j"))
           .withColumn("_pos", F.floor(u("topup", F.col("_j"), seed) * n_keys).cast("bigint")))
    topped = top.join(key_ranked, "_pos").select((F.lit(min(n_copies, total)) + F.col("_j")).cast("bigint").alias("seq"), key)
    return kept.unionByName(topped)


def assign_daily_batches(df: DataFrame, key: str, n_batches: int, seed: int = 42, n: int | None = None) -> DataFrame:
    """Batch 1..N of equal size ``max(1, n // N)`` in hash order; the last batch takes the remainder."""
    n = df.count() if n is None else n
    size = max(1, n // n_batches)
    r = ranked(df, "batch", key, seed, "_rank")
    batch = (F.least(F.floor(F.col("_rank") / size), F.lit(n_batches - 1)) + 1).cast("int")
    return r.withColumn("batch", batch).drop("_rank")
