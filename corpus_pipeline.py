"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that the one before it kept.  ``run`` writes
each stage's result to the session's shared checkpoint folder and reads it back, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.catalog import read_table
from kontor.llm.exact_dedup import drop_exact_duplicates
from kontor.llm.mixing import mixed_documents
from kontor.llm.near_dedup import drop_near_duplicates
from kontor.llm.packing import pack_documents, sequences
from kontor.llm.row_keys import ROW_KEY, with_row_key
from kontor.llm.storage import saved
from kontor.llm.tokenizing import default_tokenizer
from kontor.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the ``labels`` table, finds toxic go.

    The others get row keys, by which the later stages tell them apart, as ids may repeat or be missing.
    """
    return with_row_key(drop_toxic(docs, read_table(spark, base_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, the longest stays."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id stays."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixed_documents(docs).drop(ROW_KEY)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training sequences: the token ids of all documents, packed."""
    return sequences(*pack_documents(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact deduplication", remove_copies),
    ("near deduplication", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
