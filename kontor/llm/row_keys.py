"""A key for each row of a document table, whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.storage import saved

ROW_KEY = "_row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row; it is fixed only once the result is written."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys that stay: their own ones, or new ones in a written table."""
    return docs if ROW_KEY in docs.columns else saved(with_row_key(docs), "keyed-documents")


def by_id(id_col: str = "doc_id") -> Column:
    """Rows in the order of their ids, those without one last, and of equal ids by key."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(ROW_KEY).alias("key"))


def without_rows(rows: DataFrame, gone: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of all ``rows`` but those whose keys are in the column ``key`` of ``gone``."""
    left = rows.join(gone.select(F.col("key").alias("_gone")), F.col(ROW_KEY) == F.col("_gone"), "left_anti")
    return left if ROW_KEY in columns else left.drop(ROW_KEY)
