"""Repairs and normalisation applied after staging: null spellings, codes, mojibake, comparison keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.codes import normalize_category, normalize_status
from kontor.functions.nulls import SOURCE_NULL_TOKENS, null_if_trimmed_token
from kontor.functions.text import fold_text, repair_mojibake, street_key
from kontor.operators.staging import CONTRACT_LAYOUTS, union_customers

MATCH_KEY_COLUMNS = ["source", "customer_id", "first_key", "last_key", "street_key", "postal_code", "city_key",
                     "date_of_birth"]


def normalize_nulls(df: DataFrame, columns: list[str] | None = None,
                    tokens: list[str] = SOURCE_NULL_TOKENS) -> DataFrame:
    """Values equal to a token after trimming become NULL in the text ``columns`` (default: all text)."""
    text_cols = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.select(*[(null_if_trimmed_token(F.col(f"`{c}`"), tokens) if c in text_cols else F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def normalize_codes(raw_contracts: dict[str, DataFrame]) -> DataFrame:
    """(source, contract_id, category, status) with each source's own codes mapped to canonical values."""
    parts = []
    for source, df in raw_contracts.items():
        cid, _, _, cat, _, status = CONTRACT_LAYOUTS[source]
        parts.append(df.select(F.lit(source).alias("source"), F.col(cid).alias("contract_id"),
                               normalize_category(F.col(cat), source).alias("category"),
                               normalize_status(F.col(status), source).alias("status")))
    return reduce(DataFrame.unionByName, parts)


def repair_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[(repair_mojibake(F.col(c)) if c in columns else F.col(c)).alias(c) for c in df.columns])


def match_keys(customers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Comparison keys of union-customer rows; one output row per input row (plus ``keep`` columns)."""
    return customers.select(
        "source", "customer_id",
        fold_text(F.col("first_name")).alias("first_key"),
        fold_text(F.col("last_name")).alias("last_key"),
        street_key(F.col("street")).alias("street_key"),
        "postal_code",
        fold_text(F.col("city")).alias("city_key"),
        "date_of_birth", *(keep or []))


def normalize_match_keys(raw_customers: dict[str, DataFrame]) -> DataFrame:
    return match_keys(union_customers(raw_customers))
