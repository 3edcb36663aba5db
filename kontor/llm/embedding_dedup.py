"""Near-duplicate vectors by lattice hashing.

Each of several tables projects the vectors at random to twice eight dimensions and decodes both halves to points of
the E8 lattice; the two points name a cell.  A vector is filed under its own cell and looked for there and in the
neighbouring cells that it is closest to.  Pairs that meet are compared by cosine in double precision.  For a cosine
of 0.95, one table finds about half of the pairs and all tables together more than 99.9%.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm import lattice
from kontor.llm.storage import saved
from kontor.llm.words import mix
from kontor.operators.components import connected_components

MIN_COSINE = 0.95
TABLES = 12
NEIGHBOURS = 4
#: Standard deviation of a unit vector's projections, in units of the lattice.
SCALE = 0.5
#: Vectors at a cosine of 0.95 differ in 13 of 128 random signs on average, and in over 32 with odds under 1e-6.
MAX_SIGNS = 32


def _keys(points: np.ndarray, table: int, dimensions: int) -> np.ndarray:
    """One 64-bit key for each row of sixteen lattice coordinates, which are multiples of one half."""
    key = np.full(len(points), table * 1_000_003 + dimensions, dtype=np.uint64)
    for column in np.rint(2 * points).astype(np.int64).astype(np.uint64).T:
        key = mix(key * np.uint64(31) + column)
    return key.view(np.int64)


def _cells(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Each vector's own cell and the cells to look in (``own`` false), with 128 signs of random projections."""
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        sizes = np.diff(vectors.offsets.to_numpy())
        flat, edges = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
        for d in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == d)
            for part in np.array_split(rows, len(rows) // 2_000 + 1):
                x = flat[edges[part][:, None] + np.arange(d)].astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                random = np.random.default_rng([seed, d])
                signs = np.packbits(x @ random.normal(size=(d, 128)) > 0, axis=1).view(np.int64)
                keys, own = [], []
                for table in range(TABLES):
                    y = x @ random.normal(scale=SCALE, size=(d, 16))
                    halves = [lattice.nearest(y[:, :8]), lattice.nearest(y[:, 8:])]
                    near = [lattice.neighbours(y[:, :8], halves[0], NEIGHBOURS),
                            lattice.neighbours(y[:, 8:], halves[1], NEIGHBOURS)]
                    keys.append(_keys(np.hstack(halves), table, d))
                    for i in range(NEIGHBOURS):
                        keys.append(_keys(np.hstack([near[0][:, i], halves[1]]), table, d))
                        keys.append(_keys(np.hstack([halves[0], near[1][:, i]]), table, d))
                    own += [True] + [False] * (2 * NEIGHBOURS)
                n = len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(ids[part], n)), pa.array(np.concatenate(keys)), pa.array(np.repeat(own, len(part))),
                     pa.array(np.tile(signs[:, 0], n)), pa.array(np.tile(signs[:, 1], n))],
                    names=["vec", "cell", "own", "signs_1", "signs_2"])


def _similar(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(len(batch), dtype=bool)
        for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
            x, y = (v.values.to_numpy(zero_copy_only=False).astype(np.float64) for v in (a, b))
            if len(x) == len(y):
                x, y = x / np.abs(x).max(), y / np.abs(y).max()
                keep[i] = x @ y / np.sqrt((x @ x) * (y @ y)) >= min_cosine
        yield batch.select([0, 1]).filter(pa.array(keep))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, seed: int = 29) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked when their cosine is at least ``min_cosine``; the tables' parameters suit 0.95 and above.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id that links lead to, and
    the vector with that id is kept.  Vectors that are null, empty, zero or hold a null or non-finite number link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared once and counted as often as they occur.
    ``vec_id`` must be unique; other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("embedding")
    usable = F.coalesce(F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", v)
    groups = saved(rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec"),
                                                                F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    cells = saved(groups.select("vec", "embedding").mapInArrow(
        partial(_cells, seed=seed), "vec long, cell long, own boolean, signs_1 long, signs_2 long"), "lattice-cells")
    a, b = cells.filter("own").alias("a"), cells.alias("b")
    alike = F.expr(f"bit_count(a.signs_1 ^ b.signs_1) + bit_count(a.signs_2 ^ b.signs_2) <= {MAX_SIGNS}")
    met = (a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.vec") != F.col("b.vec")) & alike)
           .select(F.least("a.vec", "b.vec").alias("u"), F.greatest("a.vec", "b.vec").alias("v")).distinct())
    whole = groups.select("vec", "embedding")
    pairs = (met.join(whole.toDF("u", "left"), "u").join(whole.toDF("v", "right"), "v")
             .select("u", "v", "left", "right"))
    links = saved(pairs.mapInArrow(partial(_similar, min_cosine=min_cosine), "u long, v long"), "vector-links")
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    others = (both.join(groups.select(F.col("vec").alias("v"), "copies"), "v")
              .groupBy(F.col("u").alias("vec")).agg(F.sum("copies").alias("others")))
    parts = connected_components(groups.select(F.col("vec").alias("node")), links).toDF("vec", "component_id")
    of_group = saved(groups.join(others, "vec", "left").join(parts, "vec")
                     .select(F.col("embedding").alias("_embedding"), "component_id",
                             (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "vector-groups")
    component = F.coalesce("component_id", F.col("vec_id"))
    return (rows.withColumn("_key", F.when(usable, v)).join(of_group, F.col("_key") == F.col("_embedding"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def deduplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings``, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
