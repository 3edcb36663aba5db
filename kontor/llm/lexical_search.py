"""Ranked search: the documents that share the most telling words with each of a set of queries.

Documents are reduced to the query terms that they hold.  A task then answers all queries for its documents, term by term,
rarest first.  A document gets an accumulator when a term first adds to its score.  Once the terms still to come cannot
lift a new document to the lowest score that counts, no more accumulators are made, and only the present ones are kept
up to date.  So frequent terms, which most documents hold, are looked up for few of them, and the scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.storage import saved
from kontor.llm.words import LOWER, word_hashes, words_of

TOP = 20
#: Queries are answered in blocks of about so many, as a block's terms travel to every task.
QUERIES_PER_BLOCK = 2_000

#: Terms are runs of digits, letters and all characters beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
_GAPS[128:] = False
_GAPS[[ord(c) for c in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = False

_NO_ID = 2**63 - 1


class Query(NamedTuple):
    """Terms of one query, rarest first."""

    terms: np.ndarray    # their numbers
    weights: np.ndarray  # weight of each, times its number of occurrences in the query


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, hashes of the terms, and their bounds by text, slice by slice."""
    for words in words_of(texts, _GAPS):
        yield words.first_row, word_hashes(words._replace(data=LOWER[words.data])), words.bounds


def _postings(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, and the numbers of the ``known`` ones with their frequencies."""
    for batch in batches:
        for row, hashes, bounds in _terms(batch.column(1)):
            n = len(bounds) - 1
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[place] == hashes) if len(known) else np.empty(0, np.int64)
            doc = np.searchsorted(bounds, hit, side="right") - 1
            pairs, tf = np.unique(doc * max(len(known), 1) + place[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(n + 1) * max(len(known), 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(offsets, pa.array((pairs % max(len(known), 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(tf.astype(np.int32)))], names=["doc_id", "n", "terms", "tf"])


def _best(docs: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:top]
    return docs[order], scores[order]


def _answer(query: Query, starts: np.ndarray, docs: np.ndarray, impact: np.ndarray, highest: np.ndarray, n_docs: int,
            top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents, as places in the batch, that may be among the ``top`` and their whole scores; ``least`` is known to be reached.

    The postings of term ``t`` are ``starts[t]:starts[t + 1]``, in the order of documents.
    """
    to_come = np.append(np.cumsum((query.weights * highest[query.terms])[::-1])[::-1], 0)
    scores = np.zeros(n_docs, np.int64)
    for i, (term, weight) in enumerate(zip(query.terms.tolist(), query.weights.tolist())):
        if to_come[i] < least:
            break
        held = slice(starts[term], starts[term + 1])
        scores[docs[held]] += weight * impact[held]
        if n_docs > top:
            least = max(least, int(np.partition(scores, n_docs - top)[n_docs - top]))
    else:
        i = len(query.terms)
    alive = np.flatnonzero(scores)
    scores = scores[alive]
    for i in range(i, len(query.terms)):
        a, b = starts[query.terms[i]], starts[query.terms[i] + 1]
        place = a + np.searchsorted(docs[a:b], alive)
        found = np.flatnonzero(place < b)
        found = found[docs[place[found]] == alive[found]]
        scores[found] += query.weights[i] * impact[place[found]]
    return alive, scores


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
    for batch in batches:
        ids, length = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        term, tf = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
        doc = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(term, kind="stable")
        term, doc = term[order], doc[order]
        impact = (1_000_000_000 * tf[order]) // (1_000 * tf[order] + 12 * length[doc])
        starts = np.searchsorted(term, np.arange(n_terms + 1))
        highest = np.zeros(n_terms, np.int64)
        np.maximum.at(highest, term, impact)
        for q, query in enumerate(queries):
            held, scores = best[q]
            found, new = _answer(query, starts, doc, impact, highest, len(ids), top, int(scores[-1]) if len(scores) == top else 0)
            if len(found):
                best[q] = _best(np.concatenate([held, ids[found]]), np.concatenate([scores, new]), top)
    number = np.repeat(np.arange(len(queries)), [len(docs) for docs, _ in best])
    docs, scores = (np.concatenate([b[k] for b in best]) for k in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(docs), pa.array(scores)], names=["query", "doc_id", "score"])


def _search_block(docs: DataFrame, rows: list, top: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of every task for each of ``rows``; ``query`` is the place in it."""
    hashes = [np.concatenate([h for _, h, _ in _terms(pa.array([r["text"]], pa.string()))] or [np.empty(0, np.uint64)])
              for r in rows]
    known = np.unique(np.concatenate(hashes))
    postings = saved(docs.select("doc_id", "text").mapInArrow(
        partial(_postings, known=known), "doc_id long, n long, terms array<int>, tf array<int>"), "postings")
    total = postings.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 0
    df = np.zeros(len(known), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries = []
    for own in hashes:
        counts = Counter(np.searchsorted(known, own).tolist())
        terms = np.array(sorted(counts, key=lambda t: (df[t], t)), np.int64)
        queries.append(Query(terms, weight[terms] * np.array([counts[t] for t in terms.tolist()], np.int64)))
    length = F.expr(f"75 + (25 * n * {n_docs}L) div {max(n_terms, 1)}L")
    held = postings.filter(F.size("terms") > 0).select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"),
                                                       length.alias("length"), "terms", "tf")
    return held.mapInArrow(partial(_search, queries=queries, n_terms=len(known), top=top), "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for each row of ``queries`` (``item_id, text``).

    A term counts the more, the fewer documents hold it, the more often the document repeats it and the shorter the document
    is.  Equal scores are ranked by id, documents without one last.  Texts that are null or have no terms are never found
    and find nothing; queries that are repeated exactly are answered once.  Terms are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    items = queries.select("item_id", "text").distinct()
    blocks = -(-items.count() // QUERIES_PER_BLOCK) or 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # one block
        if not rows:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "query long, item_id long")
        part = _search_block(docs, rows, top).withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
        part = part.filter(F.col("rank") <= top).join(F.broadcast(names), "query")  # as many rows as a block
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def search_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents closest to each text of ``benchmark``."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
