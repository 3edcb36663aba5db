"""Phrases of two to five words that occur together more often than their parts suggest, by language.

Every word starts one window: itself and the four words after it, padded where the piece of text ends.  Only these longest
windows are counted; ``ROLLUP`` then adds them up over shorter and shorter beginnings, which gives the number of occurrences of
every phrase of every length at once.

A phrase cannot be more frequent than a pair of neighbours in it.  So pairs are counted first, by hash, and windows end before
a pair that is too rare to matter.  The frequent pairs travel as a bitmap of fixed size: another pair on the same bit makes a
window longer than it need be, never a count wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.storage import saved, step_settings
from kontor.llm.words import LOWER, Words, mix, word_hashes, words_of

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2_000

#: Bits of the map of frequent pairs: 8 MB.
PAIR_BITS = 1 << 26
#: A language's phrases are ranked in so many parts first.
_RANKING_PARTS = 64

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_GAPS = _BREAKS.copy()
_GAPS[[9, 32]] = True


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased words of a batch's texts, their hashes, the hashes of the pairs they start, and which pairs are none.

    A pair is none if a break or the end of the text lies between its words.  Hashes depend on the language.
    """
    langs = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
    for words in words_of(batch.column(2), _GAPS):
        if not len(words.starts):
            continue
        words = words._replace(data=LOWER[words.data])
        rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        hashes = mix(word_hashes(words) ^ langs[words.first_row + rows])
        breaks = np.cumsum(_BREAKS[words.data])[words.starts]
        apart = np.ones(len(hashes), dtype=bool)
        apart[:-1] = (breaks[1:] != breaks[:-1]) | (rows[1:] != rows[:-1])
        pairs = hashes.copy()
        pairs[:-1] = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
        yield words, hashes, pairs, apart


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, pairs, apart in _slices(batch):
            found, n = np.unique(pairs[~apart], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["pair", "n"])


def frequent_pairs(texts: DataFrame, min_count: int) -> bytes:
    """A map of ``PAIR_BITS`` bits; those of all pairs that occur at least ``min_count`` times are set."""
    bit = F.col("pair").bitwiseAND(PAIR_BITS - 1) + 1  # Spark's bitmaps count from 1
    with step_settings(texts.sparkSession):
        pairs = texts.mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        parts = (pairs.filter(F.col("n") >= min_count).groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))).collect()  # at most PAIR_BITS in all
    bits = bytearray(PAIR_BITS // 8)
    for row in parts:
        bits[(row["bucket"] - 1) * 4096: row["bucket"] * 4096] = row["bits"]
    return bytes(bits)


def _windows(batches: Iterator[pa.RecordBatch], frequent: Broadcast, max_words: int) -> Iterator[pa.RecordBatch]:
    bits = np.frombuffer(frequent.value, np.uint8)
    for batch in batches:
        for words, hashes, pairs, apart in _slices(batch):
            bit = (pairs & np.uint64(PAIR_BITS - 1)).astype(np.int64)
            goes_on = ~apart & ((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)
            length, alive, key = np.ones(len(hashes), np.int64), goes_on.copy(), hashes.copy()
            for k in range(1, max_words):
                at = np.flatnonzero(alive)
                length[at] += 1
                key[at] = mix(key[at] * np.uint64(5) + hashes[at + k])
                alive[at] = goes_on[at + k]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            # Words and the gaps before them in turn, as one string array over the texts' bytes.
            ends = np.column_stack([words.starts, words.ends]).ravel()
            offsets = np.concatenate([[0], ends]).astype(np.int64)
            strings = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(words.data))
            columns = [batch.column(0).take(pa.array(
                words.first_row + np.searchsorted(words.bounds, first, side="right") - 1))]
            for k in range(max_words):
                places = pa.array(2 * (first + k) + 1, mask=length[first] <= k)
                columns.append(strings.take(places).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)],
                                             names=["lang", *[f"w{k + 1}" for k in range(max_words)], "n"])


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, phrase, n`` for all phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    The row with ``words`` 0 counts all words of the language.  Phrases lie within a piece of text between the marks
    ``. , ; : ! ?`` and line ends; A to Z count as a to z.  Documents without a language are of the language ``und``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, min_count))
    columns = [f"w{k + 1}" for k in range(max_words)]
    windows = texts.mapInArrow(partial(_windows, frequent=frequent, max_words=max_words),
                               f"lang string, {', '.join(f'{c} string' for c in columns)}, n long")
    # A window that ends early is counted at its own length, not again as a longer one.
    level = F.grouping_id()
    words = F.lit(None).cast("int")
    for k in range(max_words + 1):
        there = F.lit(True) if k == 0 else F.col(columns[k - 1]).isNotNull()
        words = F.when((F.col("level") == 2 ** (max_words - k) - 1) & there, k).otherwise(words)
    return (windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), level.alias("level"))
            .withColumn("words", words).filter(F.col("words").isNotNull())
            .filter((F.col("words") == 0) | (F.col("n") >= min_count))
            .select("lang", "words", F.concat_ws(" ", *columns).alias("phrase"), "n"))


def _part(first: int | Column, last: int | Column) -> Column:
    """Words ``first`` to ``last`` of the phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 absorbed_percent: int = 100) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words.  The score is 1,000 times the phrase's count over
    what it would be if the parts met by chance, rounded down, for the cut at which it is lowest.  A phrase is left out if
    a longer one that contains it is at least ``absorbed_percent`` percent as frequent.  Null and empty texts have no words.
    """
    counts = saved(phrase_counts(docs, max_words, min_count), "phrase-counts")
    total = counts.filter("words = 0").select("lang", F.col("n").alias("total"))
    parts = counts.filter("words > 0").select("lang", "phrase", "n")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    # If any longer phrase is as frequent, one that is longer by a single word is, too.
    longer = phrases.filter("words > 2")
    inside = (longer.select("lang", _part(F.lit(1), F.col("words") - 1).alias("phrase"), "a")
              .unionByName(longer.select("lang", _part(F.lit(2), F.col("words")).alias("phrase"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = (phrases.join(inside, ["lang", "phrase"], "left")
           .filter(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))).drop("longer"))

    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"),
                       _part(F.col("cut") + 1, F.col("words")).alias("right"))
    side = {s: parts.select("lang", F.col("phrase").alias(s), F.col("n").alias(s[0])) for s in ("left", "right")}
    scored = cuts.join(side["left"], ["lang", "left"]).join(side["right"], ["lang", "right"]).join(total, "lang")
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r", "total")}
    score = F.call_function("div", 1000 * wide["a"] * wide["total"], wide["l"] * wide["r"])
    best = (scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTS))
    near = best.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (near.filter(F.col("_rank") <= top).withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collocations of all ``documents``."""
    return collocations(read_table(spark, base_dir, "documents"))
