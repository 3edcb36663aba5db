"""Removing passages that repeat within or across documents.

A window is a run of twenty words of one document, known by its Rabin-Karp hash.  Every word is removed that lies in a
window whose words already started earlier: in a document with a smaller id, or earlier in the same one.  So the first
occurrence of each passage stays whole, and overlapping windows merge into one removed stretch.

Most windows occur once, and are ruled out by a few anchors: of the thirteen runs of eight words in a window, the one
with the smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a corpus has
about seven times fewer anchors than windows.  Only windows whose anchor occurs in several documents are counted.
Documents with exactly the words of an earlier one are set aside first, as all of their windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.storage import saved
from kontor.llm.words import IS_SPACE, Words, mix, window_hashes, word_hashes, words_of

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


def _smallest_of(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values."""
    length = 1
    while 2 * length <= n:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - (n - length)], values[n - length:]) if n > length else values


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window."""
    return _smallest_of(window_hashes(hashes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)


def _documents(words: Words) -> Iterator[tuple[int, int, int]]:
    """Row, first word and end of each text."""
    return zip(range(words.first_row, words.first_row + len(words.bounds)), words.bounds[:-1].tolist(),
               words.bounds[1:].tolist())


def _outline(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1)):
            hashes = word_hashes(words)
            anchors = _anchors(hashes, window) if len(hashes) >= window else hashes
            place = np.arange(1, 2 * len(hashes) + 1, 2, dtype=np.uint64)
            rows, prints, found = [], [], []
            for row, a, b in _documents(words):
                if b - a >= window:
                    rows.append(row)
                    at = place[: b - a]
                    prints.append((mix(hashes[a:b] ^ at * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64),
                                   mix(hashes[a:b] + at * np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64)))
                    found.append(np.unique(anchors[a: b - window + 1]).view(np.int64))
            if rows:
                one, two = np.array(prints, dtype=np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(one), pa.array(two),
                     pa.array(found, pa.list_(pa.int64()))], names=["doc", "print_1", "print_2", "anchors"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each distinct window whose anchor is listed."""
    for batch in batches:
        listed = batch.column(2)
        for words in words_of(batch.column(1)):
            hashes, others = word_hashes(words), word_hashes(words, seed=1)
            anchors, first, second = _anchors(hashes, window), window_hashes(hashes, window), window_hashes(others, window)
            rows, found = [], []
            for row, a, b in _documents(words):
                b -= window - 1
                if b > a:
                    wanted = listed[row].values.to_numpy().view(np.uint64)
                    at = a + np.flatnonzero(np.isin(anchors[a:b], wanted))
                    at = at[np.unique(first[at], return_index=True)[1]]
                    rows.append(np.full(len(at), row))
                    found.append(at)
            if rows:
                at = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(first[at].view(np.int64)),
                     pa.array(second[at].view(np.int64))], names=["doc", "hash_1", "hash_2"])


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    numbers = np.flatnonzero(keep)
    of = np.searchsorted(words.bounds, numbers, side="right")
    space = np.zeros(len(numbers), dtype=np.int64)
    space[:-1] = of[:-1] == of[1:]  # white space follows each word but a text's last
    change = np.zeros(len(words.data) + 2, dtype=np.int8)
    change[words.starts[numbers]] += 1
    np.subtract.at(change, words.ends[numbers] + space, 1)
    inside = np.cumsum(change[: len(words.data)], dtype=np.int8) > 0
    data = words.data[inside]
    data[IS_SPACE[data]] = 32
    sizes = np.bincount(of - 1, weights=words.ends[numbers] - words.starts[numbers] + space,
                        minlength=len(words.bounds) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _clean(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copies, repeats = batch.column(2).to_pylist(), batch.column(3)
        for words in words_of(batch.column(1)):
            hashes = window_hashes(word_hashes(words), window)
            change = np.zeros(len(words.starts) + 1, dtype=np.int64)
            for row, a, b in _documents(words):
                if b - a < window:
                    continue
                if copies[row]:
                    change[a] += 1
                    change[b] -= 1
                    continue
                own = hashes[a: b - window + 1]
                again = np.ones(len(own), dtype=bool)
                again[np.unique(own, return_index=True)[1]] = False
                if repeats[row].is_valid:
                    again |= np.isin(own, repeats[row].values.to_numpy().view(np.uint64))
                at = a + np.flatnonzero(again)
                change[at] += 1
                change[at + window] -= 1
            keep = np.cumsum(change[:-1]) == 0
            total = np.concatenate([[0], np.cumsum(~keep)])
            n = len(words.bounds) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first_row, n), pa.array(np.diff(words.bounds).astype(np.int64)),
                 pa.array(np.diff(total[words.bounds]).astype(np.int64)), _joined(words, keep)],
                names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every document with the words that stay, joined by single spaces.

    Null and empty texts have no words; texts shorter than the window lose none.  ``doc_id`` must be unique and not
    null, as it says which occurrence is the first; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    outline = saved(texts.mapInArrow(partial(_outline, window=window),
                                     "doc long, print_1 long, print_2 long, anchors array<long>"), "passage-anchors")
    same = ["print_1", "print_2"]
    groups = outline.groupBy(*same).agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = saved(outline.select("doc", *same).join(groups, same).filter("doc > first").select("doc"), "same-words")
    anchors = outline.join(copies, "doc", "left_anti").select("doc", F.explode("anchors").alias("anchor"))
    shared = saved(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared-anchors")
    wanted = (anchors.join(shared, "anchor").groupBy(F.col("doc").alias("doc_id"))
              .agg(F.collect_list("anchor").alias("anchors")))
    windows = saved(texts.join(wanted, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        partial(_windows, window=window), "doc long, hash_1 long, hash_2 long"), "passage-windows")
    key = ["hash_1", "hash_2"]
    firsts = saved(windows.groupBy(*key).agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1").drop("n"), "repeated-windows")
    repeats = (windows.join(firsts, key).filter("doc > first").groupBy("doc")
               .agg(F.collect_list("hash_1").alias("repeats")).select("doc", F.lit(False).alias("copy"), "repeats"))
    known = repeats.unionByName(copies.select("doc", F.lit(True).alias("copy"), F.lit(None).cast("array<long>").alias("repeats")))
    return (texts.join(known, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "copy", "repeats")
            .mapInArrow(partial(_clean, window=window), "doc_id long, n_words long, n_removed long, text string"))


def clean_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages in all ``documents``: counts, and a digest of the text that stays."""
    return (remove_repeated_passages(read_table(spark, base_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
