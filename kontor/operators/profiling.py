"""Column profiles: null share, cardinality and a rule-based detected type.

All columns of a table are unpivoted into ``(column_name, value)`` and profiled in one aggregation, so a
table is scanned once whatever its width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from kontor.functions.amounts import AMOUNT_DE_PATTERN
from kontor.functions.nulls import SOURCE_NULL_TOKENS

# Detected types in order of preference, with the pattern a trimmed present value must match.
TYPE_PATTERNS = [
    ("date_dmy", r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
    ("date_iso", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("postal_code", r"^[0-9]{5}$"),
    ("source_id", r"^[A-Z]+-[0-9]+$"),
    ("amount_de", AMOUNT_DE_PATTERN),
    ("number", r"^-?[0-9]+(\.[0-9]+)?$"),
    ("email", r"^[^\s@]*@[^\s@]*\.[^\s@]*$"),
]
TYPE_SHARE = 0.95


def _unpivot(df: DataFrame, table: str) -> DataFrame:
    entries = []
    for f in df.schema.fields:
        is_double = isinstance(f.dataType, (DoubleType, FloatType))
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(is_double).alias("is_double"),
                                F.col(f"`{f.name}`").cast("string").alias("value")))
    return df.select(F.explode(F.array(*entries)).alias("e")).select(F.lit(table).alias("table_name"), "e.*")


def profile_table(df: DataFrame, table: str, approx: bool = False, rsd: float = 0.005) -> DataFrame:
    cells = _unpivot(df, table)
    value = F.col("value")
    trimmed = F.trim(value)
    present = value.isNotNull() & (F.col("is_double") | ~trimmed.isin(SOURCE_NULL_TOKENS))
    distinct = (F.approx_count_distinct(F.when(present, value), rsd) if approx
                else F.count_distinct(F.when(present, value)))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(~present).alias("n_null"), distinct.alias("n_distinct"),
            F.count_if(present).alias("_n_present"), F.max(F.col("is_double").cast("int")).alias("_is_double")]
    for name, pattern in TYPE_PATTERNS:
        aggs.append(F.count_if(present & trimmed.rlike(pattern)).alias(f"_t_{name}"))
    prof = cells.groupBy("table_name", "column_name").agg(*aggs)
    detected = F.when(F.col("_n_present") == 0, F.lit("empty"))
    for name, _ in TYPE_PATTERNS:
        share = F.col(f"_t_{name}") / F.col("_n_present")
        cond = (share >= TYPE_SHARE) | (F.col("_is_double") == 1) if name == "number" else share >= TYPE_SHARE
        detected = detected.when(cond, F.lit(name))
    detected = detected.otherwise(F.lit("text"))
    return prof.select("table_name", "column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
                       F.col("n_distinct").cast("bigint"), detected.alias("detected_type"))


def profile_columns(tables: dict[str, DataFrame], approx: bool = False) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, name, approx) for name, df in tables.items()])
