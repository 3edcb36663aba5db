"""Corpora as files of packed token ids, in ascending order of document ids.

A file is a Parquet file whose rows are frames: runs of whole documents with about 64,000 ids together, coded in
patched frame-of-reference blocks (see ``integer_blocks``), with the block index beside the payload.  Files lie in
ranges of document ids, and each frame says how many ids of its range come before it.  So any store that Spark
reaches can hold them, files are read in parallel, and a frame can be found and read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.integer_blocks import Packed, pack, unpack
from kontor.llm.tokenizing import default_tokenizer, shared_tokenizer
from kontor.session import work_dir

FRAME_IDS = 65_536
END_ID = 2

FRAME = ("part int, first long, doc_ids array<long>, lengths array<int>, n int, minimum binary, width binary, "
         "exceptions binary, block_starts binary, payload binary")


def _frames(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = shared_tokenizer(tokenizer_json).encode
    part, first = TaskContext.get().partitionId(), 0
    end = np.array([end_id], dtype="<u4")
    doc_ids, texts, waiting = [], [], 0

    def frame() -> pa.RecordBatch:
        p = pack(np.concatenate(texts))
        row = [part, first, doc_ids, [len(t) for t in texts], p.n, p.minimum.tobytes(), p.width.tobytes(),
               p.exceptions.tobytes(), p.starts.tobytes(), p.payload]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32()] + [pa.binary()] * 5
        names = [c.split()[0] for c in FRAME.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts.append(np.concatenate([encode(text.as_py()), end]))
            doc_ids.append(doc_id)
            waiting += len(texts[-1])
            if waiting >= FRAME_IDS:
                yield frame()
                first += waiting
                doc_ids, texts, waiting = [], [], 0
    if texts:
        yield frame()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every whole text, each document followed by ``end_id``.

    Documents come in ascending order of ``doc_id``; null ids come first, and null texts count as empty.  Rows that
    share an id stand together, in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = partial(_frames, tokenizer_json=f.read(), end_id=end_id)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FRAME).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(Packed(row["n"], np.frombuffer(row["minimum"], np.uint32), np.frombuffer(row["width"], np.uint8),
                                np.frombuffer(row["exceptions"], np.uint8),
                                np.frombuffer(row["block_starts"], np.int64), row["payload"]))
            edges = np.cumsum([0, *row["lengths"]])
            pieces = [ids[a:b].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(pieces), pa.int32()), pa.array(row["first"] + edges[:-1], pa.int64()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                 pa.array([zlib.crc32(p) for p in pieces], pa.int64()), pa.array(pieces if with_ids else [None] * len(pieces), pa.binary())],
                names=["part", "first", "doc_id", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids_crc32`` and ``ids`` (little-endian unsigned 32-bit).

    ``start`` is the number of ids in all documents before it.
    """
    frames = spark.read.schema(FRAME).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = (frames.groupBy("part").agg(F.sum("n").alias("n"))
             .select(F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    docs = frames.mapInArrow(partial(_documents, with_ids=with_ids),
                             "part int, first long, doc_id long, n_tokens long, ids_crc32 long, ids binary")
    columns = ["doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"]
    return (docs if with_ids else docs.drop("ids")).join(parts, F.col("part") == F.col("_part")).select(
        *columns, *["ids"] * with_ids)


def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all ``documents`` as token files and read them back, with a checksum of each document's ids."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, default_tokenizer())
    return read_token_files(spark, path, with_ids=False)
