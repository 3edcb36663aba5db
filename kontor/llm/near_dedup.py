"""Near-duplicate documents: ProbMinHash signatures of five-word shingles, banding, and exact verification.

Documents with the same words are compared once.  The others meet where a band of their signatures agrees.  In each
such bucket all documents are first compared with one of them, which joins a large group of copies by as many pairs as
it has members.  Then only documents of one bucket that are still apart are compared with each other: pair by pair in
small buckets, and in large ones tile by tile with matrix products, of which only the groups found come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.row_keys import ROW_KEY, by_id, keyed, without_rows
from kontor.llm.storage import saved
from kontor.llm.weighted_minhash import signature
from kontor.llm.words import Words, mix, window_hashes, word_hashes, words_of
from kontor.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: At a similarity of 0.8, a pair meets in at least one band with a probability above 0.9999.
BANDS, ROWS = 25, 5
SIGNATURE = 128
#: One bit of each component: at a similarity of 0.8 they differ in 13 of 128 on average, and in over 30 with odds of about 1e-5
#: if the smaller text has ``SKETCHED_SHINGLES`` or more.  Texts with fewer vary more, and are always compared.
MAX_BITS, SKETCHED_SHINGLES = 30, 200
#: Buckets with more documents are compared in tiles of about ``TILE`` documents.
SMALL_BUCKET, TILE = 16, 256
COLUMNS_AT_ONCE = 8_192


def _shingles(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, word hashes and shingle hashes of each text that has words; a short text is one shingle."""
    hashes = word_hashes(words)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b - a >= SHINGLE_WORDS:
            yield words.first_row + i, hashes[a:b], windows[a: b - SHINGLE_WORDS + 1]
        elif b > a:
            yield words.first_row + i, hashes[a:b], window_hashes(hashes[a:b], b - a)


def _fingerprint(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits for a sequence of words."""
    place = np.arange(1, 2 * len(hashes), 2, dtype=np.uint64)
    one = mix(hashes ^ (place * np.uint64(0xD6E8FEB86659FD93))).sum(dtype=np.uint64)
    two = mix(hashes + (place * np.uint64(0xA0761D6478BD642F))).sum(dtype=np.uint64)
    return int(one.view(np.int64)), int(two.view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        rows = []
        for words in words_of(batch.column(1)):
            for row, hashes, shingles in _shingles(words):
                elements = np.unique(shingles)
                won = signature(elements, np.ones(len(elements)), SIGNATURE)  # equal weights, as in the comparison
                keys = band
                for column in won[: BANDS * ROWS].reshape(BANDS, ROWS).T:
                    keys = mix(keys * np.uint64(31) + column)
                bits = np.packbits((mix(won) & np.uint64(1)).astype(bool)).view(np.int64)
                rows.append((row, *_fingerprint(hashes), len(elements), keys.view(np.int64), *bits.tolist()))
        if rows:
            row, print_1, print_2, n, keys, bits_1, bits_2 = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(print_1), pa.array(print_2), pa.array(n, pa.int64()),
                 pa.array(list(keys), pa.list_(pa.int64())), pa.array(bits_1), pa.array(bits_2)],
                names=["doc_id", "print_1", "print_2", "n", "bands", "bits_1", "bits_2"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1)):
            found = [(row, np.unique(shingles).view(np.int64)) for row, _, shingles in _shingles(words)]
            if found:
                row, sets = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)),
                                                  pa.array(list(sets), pa.list_(pa.int64()))], names=["doc", "shingles"])


def _linked(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``u, v`` whose shingle sets have at least the given Jaccard similarity."""
    both = pairs.join(sets.toDF("u", "left"), "u").join(sets.toDF("v", "right"), "v")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return both.filter(common >= min_similarity * union).select("u", "v")


def _tile_groups(tile: pa.Table, min_similarity: float) -> pa.Table:
    """Joins each document of a tile to the first one that links lead to."""
    docs, sets = tile.column("doc").to_numpy(), tile.column("shingles").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(docs)), sizes)[times[column] > 1]
    _, column = np.unique(column[times[column] > 1], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(docs), len(docs)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(docs), COLUMNS_AT_ONCE), dtype=np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = common >= min_similarity * (sizes[:, None] + sizes[None, :] - common)
    first = np.full(len(docs), -1)
    for i in range(len(docs)):
        reached = np.zeros(len(docs), dtype=bool)
        reached[i] = first[i] < 0
        new = reached.copy()
        while new.any():
            new = linked[new].any(axis=0) & ~reached
            reached |= new
        first[reached] = i
    at = np.flatnonzero(first != np.arange(len(docs)))
    return pa.table({"u": docs[first[at]], "v": docs[at]})


def _linked_in_tiles(members: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``u, v`` that join the linked documents of each bucket, for rows of ``bucket, doc, members, strays, stray``.

    Only the ``strays`` need partners: the other documents of a bucket are in one group already.  So every tile of strays is
    laid together once with every tile of the bucket.
    """
    def tiles(n: str) -> Column:
        return F.ceil(F.col(n) / TILE).cast("int")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("doc"), tiles(n)).cast("int")

    rows = members.filter("stray").select("bucket", "doc", own("strays").alias("i"), F.explode(F.sequence(F.lit(0), tiles("members") - 1)).alias("j"))
    columns = members.select("bucket", "doc", F.explode(F.sequence(F.lit(0), tiles("strays") - 1)).alias("i"), own("members").alias("j"))
    laid = rows.unionByName(columns).distinct()
    return laid.join(sets, "doc").groupBy("bucket", "i", "j").applyInArrow(
        lambda tile: _tile_groups(tile, min_similarity), "u long, v long")


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, group_id, group_size, kept``.

    Two documents are linked when at least ``min_similarity`` of their distinct five-word shingles are common to both,
    however often a text repeats them.  ``group_id`` is the smallest id that links lead to, and that
    document is kept.  Words are taken as they are.  Texts of fewer than five words are one shingle; null and empty texts
    are alone in their groups.  Rows that share an id are in one group, the smallest that any of their texts belongs to.  Other
    columns are ignored.
    """
    signed = saved(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, print_1 long, print_2 long, n long, bands array<long>, bits_1 long, bits_2 long"),
        "document-signatures")
    same = ["print_1", "print_2", "n"]
    texts = saved(signed.groupBy(*same).agg(F.min("doc_id").alias("doc")), "distinct-texts")
    filed = signed.join(texts.select("doc"), F.col("doc_id") == F.col("doc"), "left_semi").select(
        F.explode("bands").alias("bucket"), F.col("doc_id").alias("doc"), "n", "bits_1", "bits_2")
    firsts = filed.groupBy("bucket").agg(F.min("doc").alias("centre"), F.count(F.lit(1)).alias("members"))
    buckets = saved(filed.join(firsts.filter("members > 1"), "bucket"), "document-buckets")
    needed = buckets.select(F.col("doc").alias("doc_id")).distinct()
    sets = saved(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi")
                 .mapInArrow(_shingle_sets, "doc long, shingles array<long>"), "shingle-sets")

    star = buckets.filter("doc > centre").select(F.col("centre").alias("u"), F.col("doc").alias("v")).distinct()
    links = saved(_linked(star, sets, min_similarity), "document-links")
    nodes = needed.toDF("node")
    parts = saved(connected_components(nodes, links).toDF("doc", "part"), "document-parts")

    placed = buckets.drop("centre", "members").join(parts, "doc")
    by_part = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    apart = (by_part.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("largest"), F.sum("n").alias("members"))
             .filter(F.col("members") > F.col("largest.n"))
             .select("bucket", "members", (F.col("members") - F.col("largest.n")).alias("strays"), F.col("largest.part").alias("main")))
    placed = saved(placed.join(apart, "bucket"), "buckets-apart")
    small = placed.filter(F.col("members") <= SMALL_BUCKET)
    close = F.expr(f"a.bucket = b.bucket and a.part < b.part and least(a.n, b.n) >= {min_similarity} * greatest(a.n, b.n)"
                   f" and (least(a.n, b.n) < {SKETCHED_SHINGLES}"
                   f" or bit_count(a.bits_1 ^ b.bits_1) + bit_count(a.bits_2 ^ b.bits_2) <= {MAX_BITS})")
    rest = (small.alias("a").join(small.alias("b"), close)
            .select(F.least("a.doc", "b.doc").alias("u"), F.greatest("a.doc", "b.doc").alias("v")).distinct()
            .join(star, ["u", "v"], "left_anti"))
    large = placed.filter(F.col("members") > SMALL_BUCKET).select(
        "bucket", "doc", "members", "strays", (F.col("part") != F.col("main")).alias("stray"))
    more = saved(_linked(rest, sets, min_similarity).unionByName(_linked_in_tiles(large, sets, min_similarity)),
                 "more-document-links")
    found = parts.select(F.col("doc").alias("u"), F.col("part").alias("v"))
    parts = connected_components(nodes, found.unionByName(more)).toDF("_doc", "part")

    grouped = saved(texts.join(parts, F.col("doc") == F.col("_doc"), "left")
                    .select(*same, F.coalesce("part", "doc").alias("group_id")), "text-groups")
    members = signed.select("doc_id", *same).join(grouped, same).groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    members = saved(docs.select("doc_id").join(members.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"),
                                               "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id")),
                    "document-groups")
    sizes = members.groupBy(F.col("group_id").alias("_group")).agg(F.count(F.lit(1)).alias("group_size"))
    return (members.join(sizes, F.col("group_id") == F.col("_group"), "left")
            .select("doc_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents that are kept, with all their columns; ids may repeat or be null, and one row of each group stays."""
    rows = keyed(docs)
    groups = (near_duplicates(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), **options).filter("group_size > 1")
              .select(F.col("doc_id").alias("_key"), "group_id"))
    members = saved(rows.select(by_id().alias("row")).join(groups, F.col("row.key") == F.col("_key"))
                    .select("row", "group_id"), "near-copies")
    kept = members.groupBy("group_id").agg(F.min("row")["key"].alias("_kept"))
    gone = members.join(kept.select("_kept"), F.col("row.key") == F.col("_kept"), "left_anti")
    return without_rows(rows, gone.select("row.key"), docs.columns)


def deduplicate_near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates in the ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
