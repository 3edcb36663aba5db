"""Packing documents into training sequences of a fixed number of tokens, with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  Lengths are rounded up to multiples of eight
tokens, and their counts, at most 128 rows for sequences of 1024, go to a cutting-stock solver (see
``cutting_stock``).  Pieces are ranked among those of their length, and the rank says which slot of the plan they fill.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.catalog import read_table
from kontor.llm.cutting_stock import Slots, locate, plan
from kontor.llm.running import sum_before, unit_hash
from kontor.llm.storage import saved
from kontor.llm.tokenizing import default_tokenizer, shared_tokenizer

SEQUENCE_TOKENS = 1024
GRAIN = 8
END_ID = 0
PAD_ID = 0

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, short_ids binary"
PLACED = "piece long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, place long"


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    fields = [c.split() for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for v, (_, k) in zip(columns, fields)],
                                      names=[n for n, _ in fields])


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = shared_tokenizer(tokenizer_json).encode
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
            for start in range(0, len(ids), size):
                piece = ids[start: start + size]
                short = piece.astype("<u2") if piece.max() < 2**16 else piece
                rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), short.tobytes()))
            if len(rows) >= 2_000:
                yield _batch(list(zip(*rows)), PIECE)
                rows = []
        if rows:
            yield _batch(list(zip(*rows)), PIECE)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The ids of every whole text and ``end_id``, in pieces of at most ``size``; null counts as empty.

    ``short_ids`` holds little-endian unsigned integers of 16 bits if all ids of the piece fit, else of 32.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        cut = partial(_pieces, tokenizer_json=f.read(), size=size, end_id=end_id)
    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def _place(batches: Iterator[pa.RecordBatch], slots: Slots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grains, rank = (batch.column(name).to_numpy() for name in ("grains", "rank"))
        yield _batch([*(batch.column(i) for i in range(6)), *locate(slots, grains, rank)], PLACED)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every row of the stored ``pieces``, without its ids, with its ``sequence_id`` and ``offset``."""
    columns = ["piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    rows = pieces.select(*columns, F.ceil(F.col("length") / GRAIN).alias("grains"), F.lit(1).alias("one"),
                         unit_hash("doc_id", "start").alias("spread"))
    counts = {r["grains"]: r["count"] for r in rows.groupBy("grains").count().collect()}  # at most size / GRAIN rows
    ranked = sum_before(rows, "grains", "spread", ["doc_id", "start", "ids_crc32", "piece"], "one", "rank")
    placed = ranked.select(*columns, "grains", "rank").mapInArrow(
        partial(_place, slots=plan(counts, size // GRAIN)), PLACED)
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def _hex_ids(short_ids: Column, length: Column) -> Column:
    """The ids as little-endian unsigned 32-bit integers in hexadecimal digits."""
    digits = F.hex(short_ids)
    return F.when(F.length(digits) == 8 * length, digits).otherwise(F.regexp_replace(digits, "(.{4})", "$10000"))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> tuple[DataFrame, DataFrame]:
    """The stored pieces with their ids, and the place of each in the sequences; ``piece`` is the key of both.

    ``ids`` are little-endian unsigned 32-bit integers.
    A document with a null or empty text is a piece of one end id.  Repeated ids are packed as documents of their own.
    """
    pieces = token_pieces(docs, tokenizer_file, size, end_id).withColumn("piece", F.monotonically_increasing_id())
    pieces = saved(pieces, "token-pieces")
    ids = F.unhex(_hex_ids(F.col("short_ids"), F.col("length")))
    return pieces.withColumn("ids", ids), place_pieces(pieces, size)


def sequences(pieces: DataFrame, placed: DataFrame, size: int = SEQUENCE_TOKENS, pad_id: int = PAD_ID) -> DataFrame:
    """``sequence_id, ids``: the packed sequences as little-endian unsigned 32-bit integers.

    Those whose length is no power of two are filled up to ``size`` with ``pad_id``.
    """
    parts = placed.select("piece", "sequence_id", "offset").join(pieces.select("piece", "length", "short_ids"), "piece")
    in_order = F.sort_array(F.collect_list(F.struct("offset", "length", "short_ids")))
    ids = F.unhex(F.array_join(F.transform("parts", lambda p: _hex_ids(p["short_ids"], p["length"])), ""))
    joined = parts.groupBy("sequence_id").agg(in_order.alias("parts")).select("sequence_id", ids.alias("ids"))
    padded = F.rpad("ids", F.lit(4 * size), F.lit(pad_id.to_bytes(4, "little")))
    is_power = F.bit_count((F.octet_length("ids") / 4).cast("int")) == 1
    return joined.select("sequence_id", F.when(is_power, F.col("ids")).otherwise(padded).alias("ids"))


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all ``documents``: one row for each piece with its place."""
    return pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer())[1].drop("piece")
